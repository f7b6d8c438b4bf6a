"""Stratified sampling of small training sets for the classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.operators.ranking import top_n_per_group


def sample_per_group(df: DataFrame, group_cols: Sequence[str], size: int) -> DataFrame:
    """Return the `size` rows with the smallest `lot` in each group, ranked from 1 in the `turn` column.

    Rows must be distinct, and `lot` must be a 64-bit hash of their unique key. Null is treated as a regular group.
    """
    order_cols = [
        "lot",
        *(name for name in df.columns if name not in ("lot", *group_cols)),
    ]
    return top_n_per_group(
        prefilter_sample_candidates(df, group_cols, size),
        "turn",
        order_cols,
        group_cols,
        size,
    )


def prefilter_sample_candidates(
    df: DataFrame, group_cols: Sequence[str], size: int
) -> DataFrame:
    """Keep roughly the `2 * size + 100` rows with the smallest `lot` in each group, or all rows of a smaller group.

    Hashes are uniformly distributed, so a group's row count determines its `lot` threshold and no task has to sort a
    large group. The probability that fewer than `size` rows fall below the threshold is under 1e-30.
    """
    fractions = df.groupBy(*group_cols).agg(
        ((2 * size + 100) / F.count("*")).alias("_share")
    )
    below_threshold = F.col("lot") / 2.0**64 + 0.5 <= F.col("_share")
    return (
        lookup(df, fractions, group_cols, null_safe=True)
        .filter(below_threshold)
        .drop("_share")
    )
