"""Test that coalescing partitions preserves all rows, uses every core and bounds task size."""

import pytest

from tests.records import values
from tillworks.operators import combining


@pytest.mark.parametrize(
    ("rows_per_core", "tasks_per_core"), [(80, 1), (160, 2), (360, 4), (2000, 8)]
)
def test_partition_count_grows_when_max_rows_per_task_is_exceeded(
    spark, monkeypatch, rows_per_core, tasks_per_core
):
    monkeypatch.setattr(combining, "MAX_ROWS_PER_TASK", 100)
    cores = spark.sparkContext.defaultParallelism
    coalesced_df = combining.coalesce_partitions(
        spark.range(0, rows_per_core * cores, 1, 8 * cores)
    )
    assert coalesced_df.rdd.getNumPartitions() == tasks_per_core * cores
    assert sorted(values(coalesced_df, "id")) == list(range(rows_per_core * cores))


def test_coalesce_handles_empty_dataframe(spark):
    assert combining.coalesce_partitions(spark.range(0)).isEmpty()
