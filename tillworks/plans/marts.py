"""The three Gold marts.

Each is built in two steps: `aggregate_*_metrics` aggregates sales by the mart's key, and `build_*_mart` joins
dimension attributes, fills nulls with zero and computes averages. The incremental refresh updates stored metrics
and reuses the second step.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import AMOUNT_TYPE, amount, line_revenue, avg_order_value
from tillworks.operators.combining import coalesce_partitions
from tillworks.operators.frames import union_all
from tillworks.operators.sieve import is_large, build_bloom_filter
from tillworks.plans.sales import Sales
from tillworks.rulebook import CUSTOMERS, ORDERS, PRODUCTS, Field
from tillworks.storage.scratch import materialize, materialize_densely


@dataclass(frozen=True)
class Mart:
    """A mart's schema. `totals` lists the additive columns, whose sum over the mart equals the total for all sales."""

    name: str
    description: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    totals: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


_ORDER_COUNT = Field("order_count", "bigint")
_UNITS = Field("units", "bigint")
_REVENUE = Field("revenue", AMOUNT_TYPE)

DAILY_SALES = Mart(
    "daily_sales",
    "Orders, units, revenue and average order value for each day and channel with a sale.",
    key=("order_date", "channel"),
    fields=(
        *map(ORDERS.field, ("order_date", "channel")),
        _ORDER_COUNT,
        _UNITS,
        _REVENUE,
        Field("avg_order_value", AMOUNT_TYPE),
    ),
    totals=("order_count", "units", "revenue"),
)
PRODUCT_SALES = Mart(
    "product_sales",
    "Orders, units and revenue of every product, with zeros for those that never sold.",
    key=("product_id",),
    fields=(
        *map(PRODUCTS.field, ("product_id", "product_name", "category", "is_active")),
        _ORDER_COUNT,
        _UNITS,
        _REVENUE,
    ),
    totals=("units", "revenue"),
)
CUSTOMER_SUMMARY = Mart(
    "customer_summary",
    "Orders, revenue and the first and last order date of every customer, buying or not.",
    key=("customer_id",),
    fields=(
        *map(
            CUSTOMERS.field,
            ("customer_id", "first_name", "last_name", "email", "country"),
        ),
        _ORDER_COUNT,
        _REVENUE,
        Field("avg_order_value", AMOUNT_TYPE, required=False),
        Field("first_order_date", "date", required=False),
        Field("last_order_date", "date", required=False),
    ),
    totals=("order_count", "revenue"),
)
MARTS = (DAILY_SALES, PRODUCT_SALES, CUSTOMER_SUMMARY)


def aggregate_daily_metrics(order_totals: DataFrame) -> DataFrame:
    return order_totals.groupBy(*DAILY_SALES.key).agg(
        F.expr("count(*) AS order_count"),
        F.expr("sum(units) AS units"),
        F.expr("sum(revenue) AS revenue"),
    )


def aggregate_product_metrics(
    sales: Sales, flagged_orders: DataFrame | None = None
) -> DataFrame:
    """Aggregate sales by product ID. IDs missing from Silver products are dropped later, in `build_product_mart`.

    `flagged_orders` holds the rows of a materialized `order_ledger` where `is_plain` is false. When provided, each item
    counts as one order for its product, which allows map-side aggregation. Products repeated within an order, which
    only occur in flagged orders, are then subtracted from the count.
    """
    if flagged_orders is None:
        items = sales.sold_items()
        order_count_sql = "count(DISTINCT order_id)"
    else:
        candidate_ids, unsold_ids = (
            flagged_orders.filter(condition).select("order_id")
            for condition in ("is_sold", "NOT is_sold")
        )
        sold_items = sales.items_outside(unsold_ids)
        duplicate_candidates, _ = build_bloom_filter(candidate_ids).split(
            sold_items, "order_id"
        )
        adjustments = (
            duplicate_candidates.groupBy("order_id", "product_id")
            .agg(F.expr("1 - count(*) AS orders"))
            .filter("orders < 0")
        )
        items = union_all([sold_items.selectExpr("*", "1L AS orders"), adjustments])
        order_count_sql = "sum(orders)"
    return items.groupBy("product_id").agg(
        F.expr(f"{order_count_sql} AS order_count"),
        F.expr("sum(quantity) AS units"),
        F.sum(line_revenue()).alias("revenue"),
    )


def order_date_range_aggs() -> list[Column]:
    return [
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]


def aggregate_customer_metrics(order_totals: DataFrame) -> DataFrame:
    return order_totals.groupBy("customer_id").agg(
        F.expr("count(*) AS order_count"),
        F.expr("sum(revenue) AS revenue"),
        *order_date_range_aggs(),
    )


def _finalize_mart(metrics: DataFrame, mart: Mart) -> DataFrame:
    return (
        metrics.fillna(
            0, [field.name for field in mart.fields if field.type == "bigint"]
        )
        .withColumn("revenue", amount("revenue"))
        .withColumn("avg_order_value", avg_order_value("revenue", "order_count"))
        .select(*mart.columns)
    )


def build_daily_mart(metrics: DataFrame) -> DataFrame:
    return _finalize_mart(metrics, DAILY_SALES)


def build_product_mart(products: DataFrame, metrics: DataFrame) -> DataFrame:
    return _finalize_mart(products.join(metrics, "product_id", "left"), PRODUCT_SALES)


def build_customer_mart(customers: DataFrame, metrics: DataFrame) -> DataFrame:
    return _finalize_mart(
        customers.join(metrics, "customer_id", "left"), CUSTOMER_SUMMARY
    )


def daily_sales(sales: Sales) -> DataFrame:
    """Return orders, units, revenue and average order value for each day and channel with a qualifying order."""
    return build_daily_mart(aggregate_daily_metrics(sales.order_totals()))


def product_sales(sales: Sales, flagged_orders: DataFrame | None = None) -> DataFrame:
    """Return orders, units and revenue for every Silver product, with zeros for unsold products."""
    return build_product_mart(
        sales.products, aggregate_product_metrics(sales, flagged_orders)
    )


def customer_summary(sales: Sales) -> DataFrame:
    """Return orders, revenue and first and last order date for all Silver customers, including those with no orders."""
    return build_customer_mart(
        sales.customers, aggregate_customer_metrics(sales.order_totals())
    )


def build_marts(
    sales: Sales, order_totals: DataFrame, flagged_orders: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build all marts, keyed by name. Two of them read `order_totals`, so the caller can materialize it for reuse."""
    return {
        DAILY_SALES.name: build_daily_mart(aggregate_daily_metrics(order_totals)),
        PRODUCT_SALES.name: product_sales(sales, flagged_orders),
        CUSTOMER_SUMMARY.name: build_customer_mart(
            sales.customers, aggregate_customer_metrics(order_totals)
        ),
    }


def build_marts_with_materialized_totals(sales: Sales) -> dict[str, DataFrame]:
    """Run `build_marts` with materialized order totals. For large tables, the product mart reuses them too."""
    if not is_large(sales.order_items):
        return build_marts(
            sales, materialize(sales.order_totals().drop("order_id", "item_count"))
        )
    pruned_ledger = (
        sales.order_ledger()
        .withColumn("order_id", F.expr("if(is_plain, NULL, order_id)"))
        .drop("item_count")
    )
    ledger = materialize_densely(pruned_ledger)
    return build_marts(
        sales,
        coalesce_partitions(ledger).filter("is_sold"),
        ledger.filter("NOT is_plain"),
    )
