"""Front coding and LCP-aware loser tree merging for sorted runs of short strings (LCP: longest common prefix).

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (IPDPS 2020).
"""

import numpy as np

from tillworks.llm.arrays import lengths_to_offsets

# Sentinel LCP values: an exhausted run loses every comparison, and a node's initial placeholder always wins.
_EXHAUSTED, _VACANT = -1, 1 << 20


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the LCP length between each row of a byte matrix and the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def argsort_rows(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix lexicographically."""
    return np.argsort(
        np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable"
    )


def front_code(
    rows: np.ndarray, lengths: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's LCP length with its predecessor in the run, and the concatenated remaining suffixes.

    String i is the first `lengths[i]` bytes of `rows[i]`. `run_offsets` delimits the sorted runs.
    """
    lcps = np.minimum(
        common_prefix_lengths(rows), np.minimum(lengths, np.roll(lengths, 1))
    )
    lcps[run_offsets[:-1]] = 0
    positions = np.arange(rows.shape[1], dtype=np.uint8)
    return (
        lcps,
        rows[
            (positions >= lcps.astype(np.uint8)[:, None])
            & (positions < lengths[:, None])
        ],
    )


def merge_runs(
    lcps: np.ndarray, lengths: np.ndarray, suffixes: bytes, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs and return the sort indices and the LCP array of the merged order.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner. The next string
    in a run is only compared with strings that lost to its predecessor, and front coding already gives its LCP
    with that predecessor. The longer LCP wins without reading any bytes. Ties compare only the bytes after the
    common prefix, so the runs are never decoded.
    """
    ends = lengths_to_offsets(lengths - lcps)[1:]
    base_offsets = (ends - lengths).tolist()
    ends = ends.tolist()
    lcps = lcps.tolist()
    num_runs = len(run_offsets) - 1
    cursors = run_offsets[:-1].tolist()
    run_ends = run_offsets[1:].tolist()
    run_ids = np.repeat(np.arange(num_runs), np.diff(run_offsets)).tolist()
    paths = [
        [leaf >> level for level in range(1, leaf.bit_length())]
        for leaf in range(num_runs, 2 * num_runs)
    ]
    losers = [0] * num_runs
    loser_lcps = [_VACANT] * num_runs
    order, merged_lcps, run = [], [], 0

    for _ in range(num_runs - 1 + len(run_ids)):
        winner = cursors[run]
        cursors[run] = winner + 1
        winner_lcp = lcps[winner] if winner < run_ends[run] else _EXHAUSTED
        for node in paths[run]:
            loser_lcp = loser_lcps[node]
            if winner_lcp > loser_lcp:
                continue
            loser = losers[node]
            if winner_lcp < loser_lcp:
                losers[node], loser_lcps[node], winner, winner_lcp = (
                    winner,
                    winner_lcp,
                    loser,
                    loser_lcp,
                )
            elif _EXHAUSTED < winner_lcp < _VACANT:
                winner_suffix = suffixes[
                    base_offsets[winner] + winner_lcp : ends[winner]
                ]
                loser_suffix = suffixes[base_offsets[loser] + winner_lcp : ends[loser]]
                if winner_suffix == loser_suffix:
                    loser_lcps[node] = winner_lcp + len(winner_suffix)
                    continue
                for winner_byte, loser_byte in zip(winner_suffix, loser_suffix):
                    if winner_byte != loser_byte:
                        break
                    loser_lcp += 1
                loser_lcps[node] = loser_lcp
                if winner_suffix > loser_suffix:
                    losers[node], winner = winner, loser
        if winner_lcp == _VACANT:
            run += 1
        else:
            order.append(winner)
            merged_lcps.append(winner_lcp)
            run = run_ids[winner]
    return np.array(order, np.int64), np.array(merged_lcps, np.uint8)
