"""Partition coalescing for more effective map-side aggregation.

Each task emits one partial aggregate per key. When keys are spread across all files, like products in order items,
a larger table has both more splits and more keys per split, so the shuffle grows faster than the table.
"""

from pyspark.sql import DataFrame

# A task holds at most one partial aggregate per input row, so this also bounds its memory.
MAX_ROWS_PER_TASK = 8_000_000


def coalesce_partitions(df: DataFrame) -> DataFrame:
    """The same rows in one partition per core, or in as many more as keep the average within `MAX_ROWS_PER_TASK`.

    No row is shuffled and no partition is divided. The frame is counted now and should be cheap to read.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions_per_core = df.count() // (cores * MAX_ROWS_PER_TASK) + 1
    return df.coalesce(cores * partitions_per_core)
