"""Equi-joins that tolerate skewed join keys."""

from collections.abc import Mapping, Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 << 20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to `table` and drop the right-side join keys.

    `on` names shared columns, or maps SQL expressions over `rows` to columns of `table`.

    Spark broadcasts `table` if it is below the session's threshold. Otherwise, adaptive query execution splits
    the skewed partitions of the shuffle join. That requires both sides to be shuffled directly before the join
    and no downstream operator to reuse the partitioning, which does not hold next to an aggregation or another
    join on the same key. Starting the condition with a key hash, seeded by the join type and table columns,
    gives the join its own partitioning so that skew handling applies. It also lets the sort compare one number
    instead of ids with a long common prefix.

    Keys of different types, such as int and bigint, are cast to a common type before hashing.
    """
    on = normalize_join_keys(on)
    aliases = [f"_lookup_{position}" for position in range(len(on))]
    equality_op = "<=>" if null_safe else "="
    # Identical lookups get the same seed so that Spark can still reuse their shuffles.
    seed = crc32(" ".join([how, *table.columns]).encode())
    table = table.withColumnsRenamed(dict(zip(on.values(), aliases, strict=True)))
    left_keys, right_keys = list(on), aliases
    left_keys_df = rows.selectExpr(*left_keys)
    right_keys_df = table.selectExpr(*right_keys)
    if column_types(left_keys_df) != column_types(right_keys_df):
        common_types = column_types(left_keys_df.union(right_keys_df))
        left_keys, right_keys = (
            [f"cast({key} AS {dtype})" for key, dtype in zip(keys, common_types)]
            for keys in (left_keys, right_keys)
        )
    conditions = [
        f"xxhash64({seed}, {', '.join(left_keys)}) = xxhash64({seed}, {', '.join(right_keys)})",
        *(
            f"{left_key} {equality_op} {right_key}"
            for left_key, right_key in zip(left_keys, right_keys, strict=True)
        ),
    ]
    return rows.join(table, F.expr(" AND ".join(conditions)), how).drop(*aliases)


def normalize_join_keys(
    on: str | Sequence[str] | Mapping[str, str],
) -> Mapping[str, str]:
    """Convert the `on` argument of `lookup` to a mapping from left to right join keys."""
    return (
        on
        if isinstance(on, Mapping)
        else {name: name for name in ([on] if isinstance(on, str) else on)}
    )


def column_types(df: DataFrame) -> list[str]:
    return [dtype for _, dtype in df.dtypes]


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint if the estimated size of `df` is at most `MAX_BROADCAST_BYTES`.

    A larger DataFrame is returned unchanged for a shuffle join. Triggers a scan, so `df` should be cheap to read.
    """
    total_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df


def flag_matches(
    rows: DataFrame, key_expr: str, keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` that is true where the SQL expression `key_expr` is in the single-column `keys`."""
    distinct_keys = (
        keys.toDF("_known").dropna().distinct().withColumn(flag_col, F.lit(True))
    )
    return lookup(rows, distinct_keys, {key_expr: "_known"}, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )
