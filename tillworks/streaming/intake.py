"""Streaming ingestion jobs: raw append, validation, deduplication, and upsert of the latest record per key."""

from pyspark.sql import DataFrame

from tillworks.concurrency import run_concurrently
from tillworks.functions.rules import trim_to_null
from tillworks.jobs.bronze import bronze_rows
from tillworks.jobs.runs import Run
from tillworks.jobs.silver_tables import QUARANTINE, SilverWriter
from tillworks.operators.frames import Tables
from tillworks.plans import cleaning
from tillworks.rulebook import Dataset
from tillworks.storage.layer import Transaction
from tillworks.storage.scratch import Workspace
from tillworks.streaming.memory import (
    append_new_rows,
    get_or_create_static_table,
    filter_by_batch_values,
)
from tillworks.streaming.sink import StreamJob


def append_to_bronze(raw_df: DataFrame, dataset: Dataset) -> StreamJob:
    """Append every incoming row, unchanged and with lineage, to the dataset's Bronze table."""

    def process_batch(batch_df: DataFrame, txn: Transaction, run: Run) -> None:
        txn.append(dataset.name, bronze_rows(batch_df, dataset, run))

    return StreamJob(f"append_{dataset.name}", dataset.name, raw_df, process_batch)


def route_rows(raw_df: DataFrame, dataset: Dataset, parents: Tables) -> StreamJob:
    """Validate each incoming row independently and append it to the dataset's table or the quarantine table.

    `parents` holds static key states, as in `cleaning.validate_keys`. The first batch persists them as tables,
    and later batches read only the keys they reference.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction, run: Run) -> None:
        def load_key_states(parent: str) -> DataFrame:
            parent_df = get_or_create_static_table(
                txn, f"known_{parent}", parents[parent]
            )
            foreign_keys_sql = ", ".join(
                trim_to_null(field.name)
                for field in dataset.references
                if field.refers_to == parent
            )
            is_first_batch = dataset.name not in txn
            return (
                parent_df
                if is_first_batch
                else filter_by_batch_values(
                    parent_df,
                    batch_df.selectExpr(f"explode(array({foreign_keys_sql}))"),
                    workspace,
                )
            )

        writer = SilverWriter(txn.layer, run.lineage("bronze", None))
        with Workspace() as workspace:
            classified_df = cleaning.classify_rows_independently(
                batch_df,
                dataset,
                run_concurrently(txn.layer.spark, load_key_states, parents),
            )
            classified_files = writer.judged(classified_df, dataset, *dataset.columns)
        columns = [*dataset.columns, *writer.lineage]
        txn.append(
            dataset.name,
            txn.layer.part_of(
                classified_files, columns, f"outcome={cleaning.ACCEPTED}"
            ),
        )
        txn.append(QUARANTINE, writer.quarantine_rows(classified_files))

    return StreamJob(f"route_{dataset.name}", QUARANTINE, raw_df, process_batch)


def deduplicate_stream(raw_df: DataFrame, dataset: Dataset) -> StreamJob:
    """Append distinct trimmed records to the dataset's table, dropping duplicates however late they arrive."""

    def process_batch(batch_df: DataFrame, txn: Transaction, run: Run) -> None:
        append_new_rows(txn, dataset.name, cleaning.trim_columns(batch_df, dataset))

    return StreamJob(f"drop_resent_{dataset.name}", dataset.name, raw_df, process_batch)


def upsert_latest_records(raw_df: DataFrame, dataset: Dataset) -> StreamJob:
    """Maintain the dataset's table so it matches batch cleaning of all rows so far. Foreign keys are not checked.

    Reuses the batch cleaning aggregation unchanged, with two rows of state per key. Each micro-batch
    emits the keys it updated, and their rows are then inserted, replaced or deleted.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction, run: Run) -> None:
        writer = SilverWriter(txn.layer, run.lineage("bronze", None))
        result_files = writer.verdicts(batch_df)
        txn.merge(
            dataset.name,
            writer.table_rows(result_files, dataset),
            txn.layer.part_of(result_files, [dataset.key]),
        )

    validation_df = cleaning.validate_keys(raw_df, dataset, {})
    return StreamJob(
        f"latest_{dataset.name}",
        dataset.name,
        validation_df,
        process_batch,
        output_mode="update",
        one_run=True,
    )
