"""Per-record streaming state, stored in tables that are committed atomically with the stream's output.

Spark's streaming deduplication and stream-stream joins send all rows for a key to one task, and would keep
the full history on the executors. Here each micro-batch is a regular batch job that combines duplicates before
the shuffle and splits hot keys. The state tables are append-only, so each file covers a narrow range of IDs
and dates, and a batch can skip most files using their min/max statistics.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup
from tillworks.storage.layer import Transaction
from tillworks.storage.scratch import Workspace, staged


def _lookup_stored_rows(
    stored_df: DataFrame, batch_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in the batch, using null-safe equality."""
    leading_key = F.col(key_columns[0])
    min_key, max_key = batch_df.agg(F.min(leading_key), F.max(leading_key)).first()
    in_range_df = stored_df.filter(
        leading_key.between(min_key, max_key) | leading_key.isNull()
    )
    return lookup(
        in_range_df,
        batch_df.select(*key_columns),
        key_columns,
        "left_semi",
        null_safe=True,
    )


def get_or_create_static_table(
    txn: Transaction, table: str, df: DataFrame
) -> DataFrame:
    """Return a stream's static input. The first batch persists it; later batches and restarts only read it."""
    if table not in txn:
        txn.replace(table, df)
    return txn.read(table)


def filter_by_batch_values(
    stored_df: DataFrame, values_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Filter a large table to rows whose first column is in `values_df`, so that only those rows are shuffled."""
    key = stored_df.columns[0]
    return _lookup_stored_rows(
        stored_df, workspace.store(key, values_df.toDF(key).distinct()), [key]
    )


def append_new_rows(txn: Transaction, table: str, df: DataFrame) -> None:
    """Append the distinct rows that are not already in the table."""
    if table not in txn:
        txn.append(table, df.distinct())
        return
    with staged(df.distinct()) as batch_df:
        existing_df = _lookup_stored_rows(txn.read(table), batch_df, df.columns)
        txn.append(
            table,
            lookup(batch_df, existing_df, df.columns, "left_anti", null_safe=True),
        )


def update_state(
    txn: Transaction,
    table: str,
    updates_df: DataFrame,
    merge_states: Callable[[str], Column],
) -> DataFrame:
    """Merge one `state` per key into a state table, and return the changed keys with their prior state in `before`.

    All other columns of `updates_df` form the key. `merge_states` aggregates a key's states into its current
    state; it must be order-independent and ignore nulls. One row is appended to the table per change.
    """
    key_columns = [name for name in updates_df.columns if name != "state"]
    if table in txn:
        with staged(updates_df) as batch_df:
            existing_df = _lookup_stored_rows(
                txn.read(table), batch_df, key_columns
            ).withColumn("before", F.col("state"))
            merged_df = (
                union_all([batch_df, existing_df])
                .groupBy(*key_columns)
                .agg(*(merge_states(c).alias(c) for c in ("state", "before")))
            )
            change_files = txn.layer.write(merged_df.filter("NOT (state <=> before)"))
    else:
        change_files = txn.layer.write(
            updates_df.withColumn(
                "before", F.lit(None).cast(updates_df.schema["state"].dataType)
            )
        )
    txn.append(table, txn.layer.part_of(change_files, [*key_columns, "state"]))
    return txn.layer.scan(change_files)
