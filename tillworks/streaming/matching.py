"""Stream-stream interval join of order items and orders."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.jobs.runs import Run
from tillworks.operators.frames import union_with_label, union_all
from tillworks.operators.joins import lookup
from tillworks.plans.cleaning import trim_columns
from tillworks.rulebook import ORDER_ITEMS, ORDERS
from tillworks.storage.layer import Transaction
from tillworks.streaming.sink import StreamJob

ITEMS_WITH_ORDERS = "items_with_orders"

# State tables that buffer each side of the join. Timestamps are stored as microseconds for Parquet data skipping.
_ITEMS = "waiting_items"
_ORDERS = "waiting_orders"
_COLUMNS = {
    _ITEMS: ["order_item_id", "order_id", "product_id", "micros"],
    _ORDERS: ["order_id", "customer_id", "status", "micros"],
}


def _join_within_interval(
    items_df: DataFrame, orders_df: DataFrame, tolerance_us: int
) -> DataFrame:
    """Join on order ID within a time tolerance. Time bins avoid a cross product for IDs that repeat over years."""
    bin_size = 2 * tolerance_us + 1
    bins_sql = f"explode(array_distinct(array((micros - {tolerance_us}) div {bin_size}, (micros + {tolerance_us}) div {bin_size})))"
    orders_df = orders_df.withColumn("period", F.expr(bins_sql)).withColumnRenamed(
        "micros", "order_micros"
    )
    return (
        lookup(
            items_df,
            orders_df,
            {"order_id": "order_id", f"micros div {bin_size}": "period"},
        )
        .filter(f"abs(micros - order_micros) <= {tolerance_us}")
        .withColumn("item_received_at", F.timestamp_micros("micros"))
        .withColumn("order_received_at", F.timestamp_micros("order_micros"))
        .drop("micros", "order_micros")
    )


def match_items_with_orders(
    raw_items_df: DataFrame, raw_orders_df: DataFrame, tolerance: timedelta
) -> StreamJob:
    """Append each item-order pair that shares an order ID and was received at most `tolerance` apart.

    A pair is written by the batch in which its second row arrives. Rows are trimmed but not otherwise cleaned.
    Each batch reads only the buffered rows within `tolerance` of its own time range.
    """
    tolerance_us = tolerance // timedelta(microseconds=1)
    micros_sql = "unix_micros(received_at) AS micros"
    sides = {
        _ITEMS: trim_columns(raw_items_df, ORDER_ITEMS, micros_sql),
        _ORDERS: trim_columns(raw_orders_df, ORDERS, micros_sql),
    }
    combined_df = union_with_label(
        {side: df.select(*_COLUMNS[side]) for side, df in sides.items()}, "side"
    )

    def process_batch(batch_df: DataFrame, txn: Transaction, run: Run) -> None:
        layer = txn.layer
        batch_files = layer.write(batch_df, partition_by=["side"])
        files_by_side = {
            side: layer.part_of(batch_files, columns, f"side={side}")
            for side, columns in _COLUMNS.items()
        }
        items_df = layer.scan(files_by_side[_ITEMS])
        orders_df = layer.scan(files_by_side[_ORDERS])
        joined_dfs = [_join_within_interval(items_df, orders_df, tolerance_us)]
        if _ITEMS in txn:
            lower_bound, upper_bound = (
                layer.scan(batch_files)
                .agg(F.min("micros") - tolerance_us, F.max("micros") + tolerance_us)
                .first()
            )
            in_range = F.col("micros").between(lower_bound, upper_bound)
            joined_dfs.append(
                _join_within_interval(
                    items_df, txn.read(_ORDERS).filter(in_range), tolerance_us
                )
            )
            joined_dfs.append(
                _join_within_interval(
                    txn.read(_ITEMS).filter(in_range), orders_df, tolerance_us
                )
            )
        txn.append(ITEMS_WITH_ORDERS, union_all(joined_dfs))
        for side, file_set in files_by_side.items():
            txn.append(side, file_set)

    return StreamJob(
        "match_items",
        ITEMS_WITH_ORDERS,
        combined_df.filter("order_id IS NOT NULL"),
        process_batch,
    )
