"""Exact substring deduplication against earlier documents, using a distributed sparse suffix array.

A *window* is a substring of `min_bytes` bytes. Its *anchor* (minimizer) is the short substring with the smallest hash,
so equal windows have equal anchors at equal offsets. One suffix per anchor, plus a few bytes of left context, therefore
represents all windows with that anchor (about 16 for 50-byte windows) without missing any match.

Documents are partitioned once into blocks of a few megabytes. Five steps follow, each per block or per bucket:

1. Blocks count their anchor fingerprints.
2. Buckets report which fingerprints occur in multiple documents. Only those suffixes can match, so the rest are pruned.
3. Blocks sort those suffixes and send each bucket a front-coded run of the ones whose prefix it owns.
4. Buckets merge their runs with a loser tree and find duplicate windows from the common prefix lengths.
5. Blocks remove the resulting spans.

Hashes are only used for routing and pruning; every removal is verified by comparing bytes. A frequent passage does not
skew any bucket, because each block deduplicates its suffixes locally and the windows of a hot anchor are routed by
their full content.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from tillworks.llm.arrays import (
    binary_array,
    to_byte_buffer,
    list_array,
    make_hash_multipliers,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64_finalize,
    iter_chunk_bounds,
)
from tillworks.llm.suffix_runs import (
    common_prefix_lengths,
    front_code,
    merge_runs,
    argsort_rows,
)
from tillworks.operators.joins import lookup
from tillworks.storage.scratch import materialize

# A suffix covers `size` bytes from `position` in its block; `shared` is its common prefix length with the previous
# suffix in its run. Its windows start up to `reach` bytes before `position`.
_SUFFIX_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("position", "i4"),
        ("size", "u1"),
        ("reach", "u1"),
        ("shared", "u1"),
    ]
)
_SPAN_DTYPE = np.dtype([("start", "i4"), ("end", "i4")])
_WINDOWS_PER_SCAN = 60_000
_SUFFIXES_PER_SORT = 200_000

# Payload columns of the messages shuffled between blocks and buckets. Every binary column is a packed array.
_COUNT_COLUMNS = ("prints", "counts", "several")
_RESPONSE_COLUMNS = ("prints", "crowded")
_RUN_COLUMNS = ("suffixes", "tails", "lefts", "spans")
_SPAN_COLUMNS = ("spans",)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    block_bytes: int = 4 << 20,
    crowd: int = 20_000,
) -> DataFrame:
    """Remove from `text` every substring of `min_bytes` bytes that also occurs in a document with a smaller `doc_id`.

    Adds or replaces `removed_spans`, the maximal removed ranges as half-open byte offsets into the original text. All
    rows and other columns are preserved. Matches are computed on the input and never cross document boundaries. Binary
    `text` is cut at exact byte offsets. String `text` is treated as UTF-8, and a partially covered character is removed
    entirely.

    Null, empty and shorter texts are unchanged. Repeats within a text or between rows with the same `doc_id` are not
    duplicates. Rows with a null `doc_id` are excluded from matching. A text longer than `block_bytes` enlarges its
    block, while a heavily duplicated row is spread across blocks. `crowd` is the occurrence count above which an anchor
    is treated as a hot key and spread across buckets. Neither `block_bytes` nor `crowd` affects the results.
    """
    if not 16 <= min_bytes <= 255:
        raise ValueError("min_bytes must be between 16 and 255")
    docs = docs.drop("removed_spans")
    text_type = docs.select("text").schema[0].dataType
    assigned, num_blocks = partition_into_blocks(docs, block_bytes)
    kernel = _SuffixDedupKernel(
        min_bytes, num_blocks, crowd, whole_characters=text_type != BinaryType()
    )

    # Steps 1, 3 and 5 all reuse the output of this shuffle.
    shuffled = assigned.repartition("block")
    blocks = shuffled.groupBy("block")
    schema_df = shuffled.select(
        "others",
        "text",
        F.lit(None).cast("array<struct<start:int,end:int>>").alias("spans"),
    )

    def apply_per_bucket(messages: DataFrame, step: Callable, schema: str) -> DataFrame:
        return messages.groupBy("bucket").applyInArrow(
            lambda received: step(received), schema
        )

    def apply_per_block(
        messages: DataFrame, step: Callable, schema: str | StructType
    ) -> DataFrame:
        cogrouped = blocks.cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, received: step(rows, received), schema
        )

    counts = blocks.applyInArrow(
        lambda rows: kernel.count_anchors(rows), _packed_schema(_COUNT_COLUMNS)
    )
    responses = apply_per_bucket(
        counts, kernel.find_shared_anchors, _packed_schema(_RESPONSE_COLUMNS)
    )
    runs = apply_per_block(
        responses, kernel.sort_suffixes, _packed_schema(_RUN_COLUMNS)
    )
    spans = apply_per_bucket(
        runs, kernel.merge_and_match, _packed_schema(_SPAN_COLUMNS)
    )
    deduplicated = apply_per_block(spans, kernel.cut_spans, schema_df.schema)

    def restore_column(name: str) -> Column:
        return (
            F.col("text").cast(text_type)
            if name.lower() == "text"
            else F.col("others")[name]
        ).alias(name)

    return deduplicated.select(
        *map(restore_column, docs.columns), F.col("spans").alias("removed_spans")
    )


def partition_into_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return a DataFrame of `block`, `doc_id`, binary `text` and `others`, along with the number of blocks.

    Blocks are assigned by a hash of id and text. Duplicate rows that would overflow their block are salted with unique
    ids instead, and materialized so that their assignment is stable across steps and retries.
    """
    rows = docs.select(
        F.xxhash64("doc_id", "text").alias("lot"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
        F.struct("*").dropFields("text").alias("others"),
    )
    size = F.sum(F.zeroifnull(F.octet_length("text")) + 64)
    stats = rows.groupBy("lot").agg(
        size.alias("weight"), ((size > block_bytes) & (F.count("*") > 1)).alias("piled")
    )
    total_bytes, has_skew = stats.agg(F.sum("weight"), F.bool_or("piled")).first()
    if has_skew:
        hot_keys = materialize(stats.filter("piled").select("lot"))
        numbered = lookup(rows, hot_keys, "lot", "left_semi").withColumn(
            "lot", F.monotonically_increasing_id()
        )
        salted = materialize(numbered).withColumn("lot", F.xxhash64("lot"))
        rows = lookup(rows, hot_keys, "lot", "left_anti").union(salted)
    count = max(
        ceil((total_bytes or 0) / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        rows.select(
            F.pmod("lot", F.lit(count)).cast("int").alias("block"),
            "doc_id",
            "text",
            "others",
        ),
        count,
    )


class _Block:
    """A block's documents concatenated into one buffer, in an order that is deterministic across steps and retries."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.data, self.offsets = to_byte_buffer(self.rows["text"])
        # Rows with a null id sort last and are not searched.
        self.ids = self.rows["doc_id"].drop_null().to_numpy()

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def hashes(self, positions: np.ndarray | slice, width: int) -> np.ndarray:
        """Hash the `width` bytes at each position. Only the high bits are well mixed."""
        words = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=1)
        offsets = [*range(0, width - 8, 8), width - 8]
        return sum(
            words[i:][positions] * factor
            for i, factor in zip(offsets, make_hash_multipliers(len(offsets)))
        )

    def strings(
        self,
        positions: np.ndarray,
        sizes: np.ndarray,
        width: int,
        *,
        backwards: bool = False,
    ) -> np.ndarray:
        """Return a zero-padded matrix of the `sizes` bytes at each position, or before it, reversed, if `backwards`."""
        data, starts = (
            (self.data[::-1], len(self.data) - positions)
            if backwards
            else (self.data, positions)
        )
        rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
        rows *= np.arange(width, dtype=np.uint8) < sizes[:, None]
        return rows

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Merge overlapping and adjacent spans, but never across document boundaries."""
        starts, ends = np.sort(starts), np.sort(ends)
        is_new_span = self.offsets[self.row_at(starts)] == starts
        is_new_span[:1] = True
        is_new_span[1:] |= starts[1:] > ends[:-1]
        is_new_span[1:] &= starts[1:] >= ends[:-1]
        return _pack_spans(starts[is_new_span], ends[np.roll(is_new_span, -1)])


@dataclass(frozen=True)
class _SuffixDedupKernel:
    window: int
    buckets: int
    crowd: int
    whole_characters: bool

    @property
    def anchor(self) -> int:
        return min(max(2 * self.window // 5, 8), 32)

    @property
    def reach(self) -> int:
        return self.window - self.anchor

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        block = _Block(rows)
        suffixes = self._anchored_suffixes(block)
        keys = self._keys(block, suffixes["position"], self.anchor)
        order = np.argsort(keys)
        groups = run_offsets(keys[order])
        ids = suffixes["doc_id"][order]
        keys = keys[order[groups[:-1]]]
        in_multiple_docs = np.minimum.reduceat(ids, groups[:-1]) != np.maximum.reduceat(
            ids, groups[:-1]
        )
        columns = (
            keys.astype(np.uint32),
            np.diff(groups).astype(np.uint32),
            in_multiple_docs,
        )
        return _pack_rows(
            np.full(len(keys), block.number),
            keys >> 32,
            dict(zip(_COUNT_COLUMNS, columns)),
        )

    def find_shared_anchors(self, messages: pa.Table) -> pa.Table:
        fingerprints, lengths = _unpack(messages["prints"], np.uint32)
        group_ids = np.unique(fingerprints, return_inverse=True)[1]
        is_shared = (np.bincount(group_ids) > 1)[group_ids] | _unpack(
            messages["several"], bool
        )[0]
        is_hot = (
            np.bincount(group_ids, _unpack(messages["counts"], np.uint32)[0])
            > self.crowd
        )[group_ids]
        blocks, buckets = (
            np.repeat(messages[name].to_numpy(), lengths)[is_shared]
            for name in ("block", "bucket")
        )
        return _pack_rows(
            blocks,
            buckets,
            {"prints": fingerprints[is_shared], "crowded": is_hot[is_shared]},
        )

    def sort_suffixes(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(rows)
        fingerprints, lengths = _unpack(responses["prints"], np.uint32)
        shared_keys = (
            np.repeat(responses["bucket"].to_numpy().astype(np.int64), lengths) << 32
            | fingerprints
        )
        suffixes = self._anchored_suffixes(block)
        match_indices = pc.index_in(
            self._keys(block, suffixes["position"], self.anchor), pa.array(shared_keys)
        )
        suffixes = suffixes[match_indices.is_valid().to_numpy(zero_copy_only=False)]
        hot_mask = _unpack(responses["crowded"], bool)[0][
            match_indices.drop_null().to_numpy()
        ]
        window_counts = (
            suffixes["size"].astype(np.int64) + suffixes["reach"] - self.window + 1
        )

        tables = [_build_run_table(block.number, [])]
        for start, stop in iter_chunk_bounds(
            np.where(hot_mask, window_counts, 1), _SUFFIXES_PER_SORT
        ):
            chunk = suffixes[start:stop]
            is_hot = hot_mask[start:stop]
            counts = window_counts[start:stop][is_hot]
            expanded = np.repeat(chunk[is_hot], counts)
            expanded["position"] = concat_ranges(
                (chunk["position"] - chunk["reach"])[is_hot], counts
            )
            expanded["size"], expanded["reach"] = self.window, 0
            keys = [
                self._keys(block, chunk["position"][~is_hot], self.anchor),
                self._keys(block, expanded["position"], self.window),
            ]
            tables += self._sorted_runs(
                block,
                np.concatenate([chunk[~is_hot], expanded]),
                np.concatenate(keys) >> 32,
            )
        return pa.concat_tables(tables)

    def merge_and_match(self, runs: pa.Table) -> pa.Table:
        local_spans = runs.filter(
            pc.greater(pc.binary_length(runs["spans"]), 0)
        ).select(["block", "bucket", "spans"])
        suffixes, lengths = _unpack(runs["suffixes"], _SUFFIX_DTYPE)
        left_ctx = np.zeros((len(suffixes), self.reach), np.uint8)
        left_ctx[np.arange(self.reach, dtype=np.uint8) < suffixes["reach"][:, None]] = (
            to_byte_buffer(runs["lefts"])[0]
        )
        tails = to_byte_buffer(runs["tails"])[0].tobytes()

        order, lcp = merge_runs(
            suffixes["shared"], suffixes["size"], tails, lengths_to_offsets(lengths)
        )
        spans = np.empty(len(order), _SPAN_DTYPE)
        spans[order] = self._repeated_spans(suffixes[order], lcp, left_ctx[order])

        has_match = spans["end"] > 0
        blocks, buckets = (
            np.repeat(runs[name].to_numpy(), lengths)[has_match]
            for name in ("block", "bucket")
        )
        return pa.concat_tables(
            [local_spans, _pack_rows(blocks, buckets, {"spans": spans[has_match]})]
        )

    def cut_spans(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = _Block(rows)
        spans = _unpack(messages["spans"], _SPAN_DTYPE)[0]
        starts, ends = spans["start"], spans["end"]
        if self.whole_characters:
            is_continuation = np.append(block.data & 0xC0 == 0x80, False)
            is_continuation[block.offsets] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        spans = block.joined(starts, ends)

        bounds = np.concatenate([[0], spans.view(np.int32), [len(block.data)]])
        retained = block.data[
            np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        ]
        span_offsets = np.searchsorted(spans["start"], block.offsets)
        texts = binary_array(
            retained,
            block.offsets
            - lengths_to_offsets(spans["end"] - spans["start"])[span_offsets],
        )
        bases = block.offsets[block.row_at(spans["start"])].astype(np.int32)
        doc_spans = pa.StructArray.from_arrays(
            [spans[name] - bases for name in _SPAN_DTYPE.names], _SPAN_DTYPE.names
        )
        texts = pc.if_else(block.rows["text"].is_valid(), texts, None)
        return pa.table(
            {
                "others": block.rows["others"],
                "text": texts,
                "spans": list_array(doc_spans, span_offsets),
            }
        )

    def _keys(self, block: _Block, positions: np.ndarray, width: int) -> np.ndarray:
        """Return a key per substring, with its bucket in the high 32 bits and its fingerprint in the low 32 bits."""
        hashes = splitmix64_finalize(block.hashes(positions, width))
        return ((hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )

    def _anchored_suffixes(self, block: _Block) -> np.ndarray:
        """Return one suffix for each run of consecutive windows with the same anchor."""
        num_windows = block.offsets[len(block.ids)] - self.window + 1
        chunks = [np.empty((3, 0), np.int64)]
        for start in range(0, num_windows, _WINDOWS_PER_SCAN):
            count = min(_WINDOWS_PER_SCAN, num_windows - start) + self.reach
            # Pack the hash above the position bits, so that the minimum also locates the leftmost smallest hash.
            minima = (
                block.hashes(slice(start, start + count), self.anchor) >> 48
            ).astype(np.uint32) << 16
            minima |= np.arange(count, dtype=np.uint32)
            covered = 0
            while covered < self.reach:
                step = min(covered + 1, self.reach - covered)
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            runs = run_offsets(minima)
            chunks.append(
                start
                + np.stack(
                    [minima[runs[:-1]] & 0xFFFF, runs[:-1], runs[1:] - 1 + self.window]
                )
            )

        positions, starts, ends = np.concatenate(chunks, axis=1)
        rows = block.row_at(positions)
        starts = np.maximum(starts, block.offsets[rows])
        ends = np.minimum(ends, block.offsets[rows + 1])
        suffixes = np.zeros(len(positions), _SUFFIX_DTYPE)
        suffixes["doc_id"], suffixes["position"] = block.ids[rows], positions
        suffixes["size"], suffixes["reach"] = ends - positions, positions - starts
        return suffixes.compress(ends - starts >= self.window)

    def _sorted_runs(
        self, block: _Block, suffixes: np.ndarray, buckets: np.ndarray
    ) -> list[pa.Table]:
        """Return a front-coded run per bucket, plus the spans of suffixes found in the block's earlier documents."""
        suffix_bytes = block.strings(
            suffixes["position"], suffixes["size"], self.window
        )
        left_ctx = block.strings(
            suffixes["position"], suffixes["reach"], self.reach, backwards=True
        )
        bucket_bytes = buckets.astype(">u4").view(np.uint8).reshape(-1, 4)
        keys = np.column_stack(
            [bucket_bytes, suffix_bytes, suffixes["size"], left_ctx, suffixes["reach"]]
        )
        order = argsort_rows(keys)
        is_duplicate = _has_smaller_id_in_group(
            np.cumsum(common_prefix_lengths(keys[order]) < keys.shape[1]),
            suffixes["doc_id"][order],
        )
        dupes = suffixes.take(order[is_duplicate])
        order = order[~is_duplicate]
        local_spans = block.joined(
            dupes["position"] - dupes["reach"], dupes["position"] + dupes["size"]
        )

        suffixes, buckets, runs = (
            suffixes.take(order),
            buckets[order],
            run_offsets(buckets[order]),
        )
        suffixes["shared"], tails = front_code(
            suffix_bytes[order], suffixes["size"], runs
        )
        left_ctx = left_ctx[order][
            np.arange(self.reach, dtype=np.uint8) < suffixes["reach"][:, None]
        ]
        packed = {
            "suffixes": binary_array(suffixes, runs),
            "tails": binary_array(
                tails, lengths_to_offsets(suffixes["size"] - suffixes["shared"])[runs]
            ),
            "lefts": binary_array(
                left_ctx, lengths_to_offsets(suffixes["reach"])[runs]
            ),
        }
        return [
            _build_run_table(block.number, buckets[runs[:-1]], **packed),
            _build_run_table(
                block.number, [block.number], spans=pa.array([local_spans.tobytes()])
            ),
        ]

    def _repeated_spans(
        self, suffixes: np.ndarray, lcp: np.ndarray, left_ctx: np.ndarray
    ) -> np.ndarray:
        """Return each sorted suffix's span of windows that also occur in an earlier document, with end 0 if none do.

        Two windows starting `shift` bytes before their suffixes are equal if that left context matches and the
        suffixes' longest common prefix (`lcp`) covers the rest. All windows of a suffix overlap, so its duplicate
        windows form a single span.
        """
        left_order = argsort_rows(left_ctx)
        left_lcp = common_prefix_lengths(left_ctx[left_order]).astype(np.uint8)
        left_rank = np.argsort(left_order)
        ids, positions, sizes, left_sizes = (
            suffixes[name].copy() for name in ("doc_id", "position", "size", "reach")
        )
        starts, ends = np.zeros((2, len(suffixes)), np.int32)
        for shift in range(self.reach + 1):
            rows = np.flatnonzero(
                (left_sizes >= shift) & (sizes >= self.window - shift)
            )
            group_keys = np.cumsum(lcp < self.window - shift)[rows] << 32
            group_keys |= np.cumsum(left_lcp < shift)[left_rank[rows]]
            order = np.argsort(group_keys, kind="stable")
            rows = rows[order]
            rows = rows[_has_smaller_id_in_group(group_keys[order], ids[rows])]
            starts[rows] = positions[rows] - shift
            ends[rows] = np.maximum(ends[rows], starts[rows] + self.window)
        return _pack_spans(starts, ends)


def _has_smaller_id_in_group(
    sorted_group_keys: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the elements whose group contains a smaller id."""
    groups = run_offsets(sorted_group_keys)
    return ids > np.repeat(np.minimum.reduceat(ids, groups[:-1]), np.diff(groups))


def _pack_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.column_stack([starts, ends]).astype(np.int32).ravel().view(_SPAN_DTYPE)


def _packed_schema(columns: tuple[str, ...]) -> str:
    return ", ".join(
        ["block int", "bucket int", *(f"{name} binary" for name in columns)]
    )


def _pack_rows(
    blocks: np.ndarray, buckets: np.ndarray, columns: dict[str, np.ndarray]
) -> pa.Table:
    """Pack consecutive entries with the same block and bucket into one row."""
    runs = run_offsets(blocks.astype(np.int64) << 32 | buckets)
    key_columns = {
        "block": blocks[runs[:-1]].astype(np.int32),
        "bucket": buckets[runs[:-1]].astype(np.int32),
    }
    return pa.table(
        key_columns
        | {name: binary_array(values, runs) for name, values in columns.items()}
    )


def _build_run_table(
    block: int, buckets: np.ndarray | list[int], **packed: pa.Array
) -> pa.Table:
    key_columns = {
        "block": np.full(len(buckets), block, np.int32),
        "bucket": np.asarray(buckets, np.int32),
    }
    return pa.table(
        key_columns | dict.fromkeys(_RUN_COLUMNS, pa.repeat(b"", len(buckets))) | packed
    )


def _unpack(
    column: pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened entries of a packed column and the number of entries in each row."""
    data, offsets = to_byte_buffer(column)
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize
