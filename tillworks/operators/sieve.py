"""Bloom filter pruning to avoid shuffling a large table when only a few of its rows can match.

Spark aggregates the target keys into a split block Bloom filter and broadcasts it. There are no false negatives,
and the exact operation downstream handles the few false positives. The filter size is capped: more keys raise
the false positive rate, which affects cost but never the result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.frames import union_all
from tillworks.operators.joins import (
    MAX_BROADCAST_BYTES,
    column_types,
    normalize_join_keys,
    lookup,
)
from tillworks.storage.filesystem import FileSystem
from tillworks.storage.scratch import materialize_densely

# Up to this input size, shuffling a table is cheaper than building a filter and scanning twice.
SMALL_INPUT_BYTES = 8 << 20

# Each key sets one bit per word of its block. The low hash bits select those bits; the high bits select the block.
_WORDS, _BITS_TO_PICK = 6, 6
_BIT_MASK_EXPRS = {
    f"_word_{n}": f"shiftleft(1L, int(shiftright(_hash, {n * _BITS_TO_PICK}) & 63))"
    for n in range(_WORDS)
}
_INPUT_BYTES_PER_BLOCK = 512
_KEYS_PER_BLOCK = 16
MAX_BLOCKS = MAX_BROADCAST_BYTES // 80


def _input_bytes(rows: DataFrame, byte_limit: int) -> int:
    """Sum the sizes of a DataFrame's input files, stopping once the total exceeds `byte_limit`."""
    fs, total_bytes = FileSystem(rows.sparkSession), 0
    for uri in rows.inputFiles():
        total_bytes += fs.size(unquote(uri))
        if total_bytes > byte_limit:
            break
    return total_bytes


def is_large(rows: DataFrame) -> bool:
    """Return whether the input files are large enough to justify a Bloom filter. Always false for streams."""
    return (
        not rows.isStreaming
        and _input_bytes(rows, SMALL_INPUT_BYTES) > SMALL_INPUT_BYTES
    )


def _block(num_blocks: int) -> Column:
    return F.expr(f"shiftrightunsigned(_hash, {_WORDS * _BITS_TO_PICK}) % {num_blocks}")


def _build_filter_words(keys: DataFrame, num_blocks: int) -> DataFrame:
    """Aggregate key hashes into the filter words of each block.

    Hashes are shuffled before aggregation because a task rarely has two for the same block, and a row of words
    is much wider than a hash.
    """
    return (
        keys.selectExpr("xxhash64(*) AS _hash")
        .repartition(_block(num_blocks))
        .groupBy(_block(num_blocks).alias("_block"))
        .agg(
            *(
                F.expr(f"bit_or({mask}) AS {word}")
                for word, mask in _BIT_MASK_EXPRS.items()
            )
        )
    )


@dataclass(frozen=True)
class BloomFilter:
    """A split block Bloom filter. `blocks` is the block count, and `words` has one row per non-empty block."""

    words: DataFrame
    blocks: int

    def flag(self, rows: DataFrame, key_exprs: str, name: str) -> DataFrame:
        """Add a boolean column `name` that is false only if the SQL expressions `key_exprs` match no key."""
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in _BIT_MASK_EXPRS.items()
        )
        return (
            rows.selectExpr("*", f"xxhash64({key_exprs}) AS _hash")
            .join(
                F.broadcast(self.words), _block(self.blocks) == F.col("_block"), "left"
            )
            .withColumn(name, F.expr(f"coalesce({all_bits_set}, false)"))
            .drop("_hash", "_block", *_BIT_MASK_EXPRS)
        )

    def split(self, rows: DataFrame, key_exprs: str) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches on `key_exprs`."""
        return _split_by_flags(self.flag(rows, key_exprs, "_caught"), "_caught")


def build_bloom_filter(keys: DataFrame) -> BloomFilter:
    """Build a filter sized for `keys`, reading them twice. It is materialized eagerly, so probing needs no shuffle."""
    num_blocks = min(keys.count() // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    return BloomFilter(
        materialize_densely(_build_filter_words(keys, num_blocks)), num_blocks
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_by_expr: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches for any key set and definite non-matches.

    `keys_by_expr` maps comma-separated SQL expressions over `rows` to key DataFrames with the same types. Matching
    is null-safe. Each output re-evaluates `rows`, so it must be deterministic.
    """
    input_bytes = _input_bytes(rows, MAX_BLOCKS * _INPUT_BYTES_PER_BLOCK)
    num_blocks = min(input_bytes // _INPUT_BYTES_PER_BLOCK + 1, MAX_BLOCKS)
    flag_cols = [f"_caught_{n}" for n in range(len(keys_by_expr))]
    for flag_col, (key_exprs, keys) in zip(
        flag_cols, keys_by_expr.items(), strict=True
    ):
        rows = BloomFilter(_build_filter_words(keys, num_blocks), num_blocks).flag(
            rows, key_exprs, flag_col
        )
    return _split_by_flags(rows, *flag_cols)


def _split_by_flags(rows: DataFrame, *flag_cols: str) -> tuple[DataFrame, DataFrame]:
    is_candidate = F.expr(" OR ".join(flag_cols))
    return rows.filter(is_candidate).drop(*flag_cols), rows.filter(~is_candidate).drop(
        *flag_cols
    )


def find_unmatched_values(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return the distinct values of `column`, including null, that have no match in the single-column `keys`."""
    return rows.select(column).distinct().join(keys.toDF(column), column, "left_anti")


def sparse_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Run `lookup` with a Bloom prefilter, for joins where few rows match.

    Definite non-matches skip the shuffle regardless of the size of `table`. `how` is inner, left, left_semi or
    left_anti. `table` is read twice and should be cheap to read. If the result is read repeatedly, set `stored`
    to eagerly materialize the table, its filter and the joined rows once.
    """
    keep_unmatched = {
        "inner": False,
        "left_semi": False,
        "left": True,
        "left_anti": True,
    }[how]
    on = normalize_join_keys(on)
    keys = table.select(*on.values())
    if not is_large(rows) or column_types(rows.selectExpr(*on)) != column_types(keys):
        return lookup(rows, table, on, how, null_safe=null_safe)
    if stored:
        table = materialize_densely(table)
        candidates_df, unmatched_df = build_bloom_filter(
            table.select(*on.values())
        ).split(rows, ", ".join(on))
        joined_df = materialize_densely(
            lookup(candidates_df, table, on, how, null_safe=null_safe)
        )
    else:
        candidates_df, unmatched_df = split_by_bloom_filter(rows, {", ".join(on): keys})
        joined_df = lookup(candidates_df, table, on, how, null_safe=null_safe)
    return union_all([joined_df, unmatched_df]) if keep_unmatched else joined_df
