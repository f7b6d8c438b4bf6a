from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    extra_columns_preserved,
    random_text,
    add_extra_columns,
)
from tests.records import frame
from tillworks.llm.arrays import lengths_to_offsets
from tillworks.llm.suffix_dedup import (
    partition_into_blocks,
    remove_duplicate_substrings,
)
from tillworks.llm.suffix_runs import front_code, merge_runs

BYTE_STRINGS = st.lists(st.sampled_from(b"\x00a\xff"), max_size=6).map(bytes)


def coded(runs):
    strings = [string for run in runs for string in run]
    width = max(map(len, strings), default=0) + 1
    rows = np.array(
        [list(string.ljust(width, b"\x00")) for string in strings], np.uint8
    ).reshape(-1, width)
    sizes = np.array([len(string) for string in strings], np.uint8)
    offsets = lengths_to_offsets([len(run) for run in runs])
    prefix_lengths, tails = front_code(rows, sizes, offsets)
    return strings, prefix_lengths, sizes, tails.tobytes(), offsets


def brute_force_dedup(rows, length):
    """Yield the id, remaining bytes and maximal removed spans for each row."""

    def get_windows(doc_id, text):
        return (
            []
            if None in (doc_id, text)
            else [
                text[start : start + length] for start in range(len(text) - length + 1)
            ]
        )

    min_id_by_window = {}
    for doc_id, text in rows:
        for window in get_windows(doc_id, text):
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    for doc_id, text in rows:
        removed_mask = np.zeros(len(text or b""), bool)
        for start, window in enumerate(get_windows(doc_id, text)):
            removed_mask[start : start + length] |= min_id_by_window[window] < doc_id
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(removed_mask)), removed_mask.__getitem__
            )
            if is_removed
        ]
        remaining = text and bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, remaining, tuple((run[0], run[-1] + 1) for run in runs)


def make_overlapping_corpus(length):
    """Build rows sharing substrings near the length threshold at any offset, with skewed, periodic and edge cases."""
    rng = Random(length)
    source = random_text(rng, 600).encode()
    hot_prefix = random_text(rng, 30).encode()[: length - 8]

    def make_fragment():
        start = rng.randrange(len(source))
        shared = source[
            start : start + rng.choice([length - 1, length, length + 1, 3 * length])
        ]
        periodic = rng.choice([b"\x00", b"ab", b"-= "]) * rng.randrange(length)
        return rng.choice(
            [shared, shared, periodic, hot_prefix + bytes(rng.choices(b"xy", k=9))]
        )

    texts = [
        b"".join(
            make_fragment() + rng.randbytes(rng.randrange(3)) for _ in range(n % 7)
        )
        for n in range(250)
    ]
    long_text = rng.randbytes(130_000)
    texts += [texts[5]] * 40 + [
        long_text,
        long_text[59_900:60_100] + long_text[::-1] + long_text[-length:],
        None,
        b"",
        source[:length],
    ]
    rows = list(zip(rng.sample(range(-100, 1000), len(texts)), texts))
    return [*rows, rows[6], (rows[3][0], source), (None, source), (2**62, source)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(BYTE_STRINGS, min_size=1, max_size=8).map(sorted),
        min_size=1,
        max_size=9,
    )
)
def test_merge_returns_sorted_order_and_common_prefix_lengths(runs):
    strings, *run_arrays = coded(runs)
    order, prefix_lengths = merge_runs(*run_arrays)
    assert sorted(order) == list(range(len(strings))) and [
        strings[i] for i in order
    ] == sorted(strings)
    assert prefix_lengths.tolist() == [
        len(commonprefix(pair)) for pair in pairwise([b"", *sorted(strings)])
    ]


def test_common_prefix_is_encoded_once_per_run_and_not_reread():
    class ReadCountingBytes(bytes):
        read = 0

        def __getitem__(self, key):
            ReadCountingBytes.read += len(chunk := super().__getitem__(key))
            return chunk

    runs = [
        [b"p" * 200 + bytes([last_byte]) for last_byte in range(run, 240, 4)]
        for run in range(4)
    ]
    _, prefix_lengths, sizes, tails, offsets = coded(runs)
    merge_runs(prefix_lengths, sizes, ReadCountingBytes(tails), offsets)
    assert len(tails) == 4 * 200 + 240
    # The first three comparisons read two full strings each. After that, each string needs two comparisons
    # that read one byte from each side.
    assert ReadCountingBytes.read <= 3 * 2 * 201 + 240 * 2 * 2


@pytest.mark.parametrize(
    ("length", "block_bytes", "crowd"),
    [(50, 1 << 20, 10_000), (50, 8000, 5), (16, 30_000, 50), (255, 30_000, 20)],
)
def test_binary_dedup_matches_brute_force(spark, length, block_bytes, crowd):
    rows = make_overlapping_corpus(length)
    deduped_df = remove_duplicate_substrings(
        frame(spark, rows, "doc_id bigint, text binary"),
        length,
        block_bytes=block_bytes,
        crowd=crowd,
    )
    actual = Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.removed_spans)))
        for row in deduped_df.collect()
    )
    assert actual == Counter(brute_force_dedup(rows, length))


def test_heavily_duplicated_rows_are_spread_across_blocks_and_deduplicated_consistently(
    spark,
):
    rng = Random(5)
    rows = [(doc_id, random_text(rng, 30).encode()) for doc_id in range(300)]
    new_text = random_text(rng, 20).encode()
    rows += (
        [(150, rows[0][1][:60] + new_text)] * 300
        + [(None, None)] * 600
        + [(151, new_text)]
    )
    docs = frame(spark, rows, "doc_id bigint, text binary")
    partitioned_df, num_blocks = partition_into_blocks(docs, 20_000)
    assert (
        max(Counter(row.block for row in partitioned_df.collect()).values())
        < 2 * len(rows) / num_blocks
        < 300
    )

    result = remove_duplicate_substrings(docs, block_bytes=20_000).collect()
    actual = Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.removed_spans))) for row in result
    )
    assert actual == Counter(brute_force_dedup(rows, 50))


def test_string_dedup_respects_character_boundaries_and_preserves_extra_columns(spark):
    # The two accented letters share their first UTF-8 byte.
    passage = random_text(Random(1), 20, "south").replace("ù", "u")
    rows = [
        (1, f"{passage}é"),
        (2, f"{passage}è ends"),
        (3, None),
        (4, ""),
        (5, passage[:49]),
    ]
    extra_columns = ("block", "bucket", "others", "spans", "a.b")
    deduped_df = remove_duplicate_substrings(
        add_extra_columns(documents(spark, rows), "removed_spans", *extra_columns)
    )
    result = sorted(deduped_df.collect())
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *extra_columns,
        "removed_spans",
    ] and extra_columns_preserved(result, *extra_columns)
    assert [row.text for row in result] == [
        f"{passage}é",
        " ends",
        None,
        "",
        passage[:49],
    ]
    assert result[1].removed_spans == [(0, len(passage) + 2)]


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "short")]])
def test_empty_null_or_short_input_is_unchanged(spark, rows):
    assert remove_duplicate_substrings(documents(spark, rows)).collect() == [
        (*row, []) for row in rows
    ]


def test_texts_are_shuffled_once(usual_spark, capsys):
    deduped_df = remove_duplicate_substrings(
        usual_spark.range(50).selectExpr(
            "id AS doc_id", "repeat(string(id), 99) AS text"
        )
    )
    deduped_df.collect()
    deduped_df.explain()
    assert (
        capsys.readouterr().out.split("== Initial Plan ==")[0].count("ReusedExchange")
        == 2
    )
