"""Running totals and ranks over groups that are too large for one task.

Rows are split into ordered range buckets (bands). One window runs within each bucket, and a second window
over the bucket subtotals, one row per bucket, computes each bucket's starting offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillworks.storage.scratch import checkpoint

_BUCKETS_PER_PARTITION = 4


def count_up_to(sorted_bounds: Column, size: int, value: Column) -> Column:
    """Count the elements less than or equal to `value` in a sorted array of length `size`, using binary search."""
    steps = F.lit([1 << power for power in range(size.bit_length(), -1, -1)])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_bounds, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def sample_range_bucket(df: DataFrame, *sort_cols: Column) -> Column:
    """Return a range bucket expression over ascending `sort_cols`, for read-only callers to pass as `band`.

    Eagerly collects a few rows per shuffle partition to use as fixed bucket boundaries.
    """
    sort_key = F.struct(*(col.alias(f"part_{i}") for i, col in enumerate(sort_cols)))
    keys = df.select(sort_key.alias("key"))
    sample_size = _BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = (
        keys.orderBy(F.xxhash64("key"))
        .limit(sample_size)
        .select(F.to_json("key"))
        .collect()
    )
    bounds = F.from_json(
        F.lit(f"[{','.join(key_json for (key_json,) in sample)}]"),
        ArrayType(keys.schema[0].dataType),
    )
    return count_up_to(F.sort_array(bounds), sample_size, sort_key)


def running_total(
    df: DataFrame,
    value: Column,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    band: Column | None = None,
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `value`, and `group_total`, its sum over the group.

    `order_by` must be unique within each group, and the `group_by` columns must be non-null. `band` is a bucket
    expression that must be non-decreasing in `order_by` order and keep bucket sizes bounded. If omitted,
    Spark's range partitioning creates evenly sized buckets.
    """
    if band is None:
        # Range bounds are sampled, so checkpoint to give both branches below, and any retry, the same buckets.
        df = checkpoint(
            df.repartitionByRange(*group_by, *order_by).withColumn(
                "_band", F.spark_partition_id()
            )
        )
    else:
        df = df.withColumn("_band", band)

    group_window = Window.partitionBy(*group_by)
    offset_window = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        df.groupBy(*group_by, "_band")
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            *group_by,
            "_band",
            F.coalesce(F.sum("_subtotal").over(offset_window), F.lit(0)).alias(
                "_offset"
            ),
            F.sum("_subtotal").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*group_by, "_band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(offsets, [*group_by, "_band"])
        .withColumn(
            "running_total", F.col("_offset") + F.sum(value).over(running_window)
        )
        .drop("_band", "_offset")
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    band: Column | None = None,
) -> DataFrame:
    """Prepend `output_col`, a 1-based row number within each group. See `running_total` for the other arguments."""
    numbered_df = running_total(df, F.lit(1), order_by, group_by, band)
    return numbered_df.select(F.col("running_total").alias(output_col), *df.columns)


def top_n_per_group(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
    size: int,
) -> DataFrame:
    """Return the first `size` rows of each group, with their row number in `output_col`.

    For sizes up to 1,000, Spark applies the limit in each map task, so skewed groups shrink before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= size)
