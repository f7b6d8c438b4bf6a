"""Streaming jobs that maintain daily metrics: sales, on-time and late order counts, and reject rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.concurrency import run_concurrently
from tillworks.functions.dates import to_utc_date
from tillworks.functions.money import line_revenue
from tillworks.functions.rules import passes_row_rules
from tillworks.jobs.runs import Run
from tillworks.operators.duplicates import settle_keys
from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup
from tillworks.plans.cleaning import trim_columns, valid_rows
from tillworks.plans.marts import DAILY_SALES, build_daily_mart
from tillworks.rulebook import ORDER_ITEMS, ORDERS, Dataset
from tillworks.storage.layer import Transaction
from tillworks.storage.scratch import Workspace
from tillworks.streaming.memory import (
    update_state,
    get_or_create_static_table,
    filter_by_batch_values,
)
from tillworks.streaming.sink import StreamJob

DAILY_CLOSE = "daily_close"
LATE_ORDERS = "late_orders"
REJECT_RATE = "reject_rate"

_DAILY_KEY = list(DAILY_SALES.key)


def _sum_daily_measures(dfs: Sequence[DataFrame], measures: Sequence[str]) -> DataFrame:
    return (
        union_all(dfs)
        .groupBy(*_DAILY_KEY)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def maintain_daily_sales(
    raw_items_df: DataFrame, qualifying_orders_df: DataFrame, products_df: DataFrame
) -> StreamJob:
    """Incrementally maintain the daily mart so it matches a full rebuild, given static Silver orders and products.

    An item is added when its ID is first seen, and retracted if a conflicting row with that ID arrives.
    The first batch persists the orders and products as tables. Later batches read only the rows they reference.
    """
    spark = raw_items_df.sparkSession
    known_orders_df = qualifying_orders_df.select("order_id", *_DAILY_KEY)
    static_dfs = {
        "known_orders": known_orders_df,
        "known_products": products_df.select("product_id"),
    }
    item_struct = f"struct({', '.join(ORDER_ITEMS.columns)})"

    def merge_states(state_col: str) -> Column:
        """Aggregate an item's states to its single trimmed row, or to a null row if they conflict."""
        return F.expr(
            f"if(min({state_col}) != max({state_col}), struct(NULL AS row), min({state_col}))"
        )

    def process_batch(batch_df: DataFrame, txn: Transaction, run: Run) -> None:
        deduped_df = settle_keys(
            trim_columns(batch_df, ORDER_ITEMS).filter("order_item_id IS NOT NULL"),
            ["order_item_id"],
        )
        updates_df = deduped_df.selectExpr(
            "order_item_id",
            f"struct(if(contested, NULL, {item_struct}) AS row) AS state",
        )
        changes_df = (
            update_state(txn, "seen_items", updates_df, merge_states)
            .selectExpr(
                "coalesce(state.row, before.row) AS row",
                "if(state.row IS NULL, -1, 1) AS sign",
            )
            .select("row.*", "sign")
        )
        items_df = valid_rows(changes_df, ORDER_ITEMS, "sign").withColumn(
            "quantity", F.expr("sign * quantity")
        )
        orders_df, product_ids_df = run_concurrently(
            spark,
            lambda name: get_or_create_static_table(txn, name, static_dfs[name]),
            static_dfs,
        ).values()

        with Workspace() as workspace:
            if DAILY_SALES.name in txn:
                totals_df = txn.read(DAILY_SALES.name)
                orders_df, product_ids_df = (
                    filter_by_batch_values(
                        df, items_df.select(df.columns[0]), workspace
                    )
                    for df in (orders_df, product_ids_df)
                )
            else:
                totals_df = orders_df.groupBy(*_DAILY_KEY).agg(
                    F.count("*").alias("order_count")
                )
            lines_df = lookup(
                lookup(items_df, product_ids_df, "product_id", "left_semi"),
                orders_df,
                "order_id",
            )
            delta_df = lines_df.select(
                *_DAILY_KEY,
                F.col("quantity").alias("units"),
                line_revenue().alias("revenue"),
            )
            mart_df = build_daily_mart(
                _sum_daily_measures([totals_df, delta_df], DAILY_SALES.totals)
            )
            txn.replace(
                DAILY_SALES.name, mart_df.withColumns(run.lineage("silver", None))
            )

    return StreamJob(
        "maintain_daily_sales", DAILY_SALES.name, raw_items_df, process_batch
    )


def close_days(raw_orders_df: DataFrame, grace_days: int) -> StreamJob:
    """Count each day's on-time orders (received within the grace period) and late orders.

    Late rows are also written to a side table. Lateness is based on `received_at` rather than processing
    time, so the counts do not depend on file order. Only row-level validation rules are applied.
    """
    is_on_time = F.datediff(to_utc_date("received_at"), "order_date") <= grace_days

    def process_batch(batch_df: DataFrame, txn: Transaction, run: Run) -> None:
        metadata_columns = ("source_file", "received_at")
        valid_df = valid_rows(
            trim_columns(batch_df, ORDERS, *metadata_columns), ORDERS, *metadata_columns
        )
        txn.append(LATE_ORDERS, valid_df.filter(~is_on_time))

        updates_df = valid_df.groupBy(*_DAILY_KEY, "order_id").agg(
            F.bool_or(is_on_time).alias("state")
        )
        delta_df = update_state(txn, "seen_orders", updates_df, F.bool_or).selectExpr(
            *_DAILY_KEY,
            "bigint(state) AS on_time_orders",
            "bigint(NOT state) - bigint(before IS FALSE) AS late_orders",
        )
        existing_dfs = [txn.read(DAILY_CLOSE)] if DAILY_CLOSE in txn else []
        txn.replace(
            DAILY_CLOSE,
            _sum_daily_measures(
                [*existing_dfs, delta_df], ["on_time_orders", "late_orders"]
            ),
        )

    return StreamJob("close_days", DAILY_CLOSE, raw_orders_df, process_batch)


def monitor_reject_rate(
    raw_df: DataFrame, dataset: Dataset, window_days: int
) -> StreamJob:
    """Track the fraction of rows that fail row-level validation, over sliding windows starting each UTC midnight.

    Rows are pre-aggregated by day, so only the daily counts are exploded across the overlapping windows.
    """
    daily_counts_df = (
        trim_columns(raw_df, dataset, "received_at")
        .groupBy(to_utc_date("received_at").alias("day"))
        .agg(
            F.expr("count(*) AS arrived"),
            F.expr(f"count_if(NOT ({passes_row_rules(dataset)})) AS bad"),
        )
    )

    def process_batch(counts_df: DataFrame, txn: Transaction, run: Run) -> None:
        windows_df = (
            counts_df.withColumn(
                "days_back", F.expr(f"explode(sequence(0, {window_days - 1}))")
            )
            .groupBy(F.date_sub("day", "days_back").alias("window_start"))
            .agg(F.sum("arrived").alias("row_count"), F.sum("bad").alias("bad_rows"))
        )
        txn.replace(
            REJECT_RATE,
            windows_df.withColumn("bad_share", F.expr("bad_rows / row_count")),
        )

    return StreamJob(
        f"reject_rate_{dataset.name}",
        REJECT_RATE,
        daily_counts_df,
        process_batch,
        output_mode="complete",
    )
