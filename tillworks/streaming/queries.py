"""Streaming queries over a data directory. Each processes the available files and returns the stored results.

Tables and checkpoints are stored in the `target` directory, so a later call with the same target resumes from there.
If `target` is omitted, the call is a one-off run in a new scratch directory.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.frames import union_all
from tillworks.plans.cleaning import validate_datasets
from tillworks.plans.marts import DAILY_SALES
from tillworks.plans.queries import read_sales
from tillworks.rulebook import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillworks.sources.inputs import raw_table, read_extract, update_table
from tillworks.storage.layer import Layer
from tillworks.storage.scratch import scratch_folder
from tillworks.streaming import daily, intake, matching
from tillworks.streaming.sink import StreamJob


def _catch_up_and_read(job: StreamJob, target: str | None) -> DataFrame:
    spark = job.stream.sparkSession
    return job.catch_up(Layer(spark, target or scratch_folder(spark))).read(
        job.main_table
    )


def stream_bronze_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append incoming order items to Bronze exactly once and return summary statistics per source file."""
    job = intake.append_to_bronze(
        raw_table(ORDER_ITEMS).stream(spark, data_dir), ORDER_ITEMS
    )
    return (
        _catch_up_and_read(job, target)
        .groupBy(F.col("_source_file").alias("source_file"))
        .agg(
            F.count("*").alias("row_count"),
            F.count(ORDER_ITEMS.key).alias("filled_keys"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def stream_item_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Route incoming order items to the accepted or quarantine table and return the rejected records."""
    validated_dfs = validate_datasets(read_extract(spark, data_dir))
    parents = {
        parent.name: validated_dfs[parent.name].select(parent.key, "accepted")
        for parent in (ORDERS, PRODUCTS)
    }
    job = intake.route_rows(
        raw_table(ORDER_ITEMS).stream(spark, data_dir), ORDER_ITEMS, parents
    )
    reasons_expr = "array_join(transform(reasons, entry -> entry.reason || ':' || entry.column), ',') AS reasons"
    return _catch_up_and_read(job, target).selectExpr(
        "record_key", reasons_expr, "source_file"
    )


def stream_order_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the order stream, storing each distinct record once."""
    return _catch_up_and_read(
        intake.deduplicate_stream(raw_table(ORDERS).stream(spark, data_dir), ORDERS),
        target,
    )


def stream_latest_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest version of each customer into Silver, handling out-of-order updates."""
    versions = union_all(
        table.stream(spark, data_dir)
        for table in (raw_table(CUSTOMERS), update_table(CUSTOMERS))
    )
    return _catch_up_and_read(
        intake.upsert_latest_records(versions, CUSTOMERS), target
    ).select(*CUSTOMERS.columns)


def stream_daily_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the daily sales mart, retracting items that are later found to conflict."""
    sales = read_sales(spark, data_dir)
    items = raw_table(ORDER_ITEMS).stream(spark, data_dir)
    job = daily.maintain_daily_sales(items, sales.qualifying_orders(), sales.products)
    return _catch_up_and_read(job, target).select(*DAILY_SALES.columns)


def stream_daily_close(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count each day's orders received within a three-day grace period, storing late arrivals separately."""
    return _catch_up_and_read(
        daily.close_days(raw_table(ORDERS).stream(spark, data_dir), grace_days=3),
        target,
    )


def stream_reject_rate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Monitor the order item reject rate over a seven-day sliding window on arrival time."""
    items = raw_table(ORDER_ITEMS).stream(spark, data_dir)
    return _catch_up_and_read(
        daily.monitor_reject_rate(items, ORDER_ITEMS, window_days=7), target
    )


def stream_items_with_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join the item and order streams, allowing either side to arrive up to seven days after the other."""
    items, orders = (
        raw_table(dataset).stream(spark, data_dir) for dataset in (ORDER_ITEMS, ORDERS)
    )
    return _catch_up_and_read(
        matching.match_items_with_orders(items, orders, timedelta(days=7)), target
    )
