"""Deduplication by aggregation.

All rows for a key are identical if and only if their minimum equals their maximum. Both aggregates combine
map-side and keep one row of state, so even a key with a billion rows sends its reducer just one row per
map task. A window partitioned by the key would send all of them to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settle_keys(
    df: DataFrame, key_cols: Sequence[str], version_expr: str | None = None
) -> DataFrame:
    """Deduplicate to one row per key, adding `row_count` and a `contested` flag for unresolved conflicts.

    A key is uncontested if all its rows are identical. With `version_expr` (a numeric SQL expression), it is
    also uncontested if every row has a version and the rows with the latest version are identical. Supports
    streaming DataFrames, with two rows of state per key.
    """
    row_expr = (
        f"struct({', '.join(name for name in df.columns if name not in key_cols)})"
    )
    min_expr = f"min({row_expr})"
    max_expr = f"max({row_expr})"
    if version_expr:
        # Both aggregates pick a row with the latest version, and differ if that version has conflicting rows.
        # A null version sorts first, so its row becomes the minimum and conflicts with any different row.
        df = df.withColumn("_version", F.expr(version_expr))
        min_expr = f"min(struct(-_version, {row_expr} AS row)).row"
        max_expr = f"max(struct(_version, {row_expr} AS row)).row"
    return (
        df.groupBy(*key_cols)
        .agg(
            F.expr(f"{min_expr} AS _low"),
            F.expr(f"{max_expr} AS _high"),
            F.expr("count(*) AS row_count"),
        )
        .selectExpr(
            *key_cols,
            "_high.*",
            "row_count",
            "row_count > 1 AND _low != _high AS contested",
        )
    )
