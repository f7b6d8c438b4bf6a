"""The six dashboard reports. All are read-only queries over the marts, and none exposes email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import month_start
from tillworks.functions.money import avg_order_value, total
from tillworks.operators.frames import union_all
from tillworks.operators.ranking import sample_range_bucket, with_row_number

_PRODUCT_LABELS = ("product_id", "product_name", "category")
_CUSTOMER_LABELS = ("customer_id", "first_name", "last_name", "country")


def kpis(daily_sales: DataFrame, customer_summary: DataFrame) -> DataFrame:
    """Return one row of KPIs. Average order value is total revenue over total orders, not a mean of daily averages."""
    active_customers = customer_summary.filter("order_count > 0").select("customer_id")
    return (
        union_all(
            [daily_sales.select("revenue", "order_count", "units"), active_customers]
        )
        .agg(
            total(F.sum("revenue")).alias("total_revenue"),
            F.expr("coalesce(sum(order_count), 0) AS qualifying_orders"),
            F.expr("coalesce(sum(units), 0) AS units"),
            F.expr("count(customer_id) AS active_customers"),
        )
        .select(
            "total_revenue",
            "qualifying_orders",
            "units",
            avg_order_value("total_revenue", "qualifying_orders").alias(
                "avg_order_value"
            ),
            "active_customers",
        )
    )


def aggregate_monthly_sales(daily_sales: DataFrame) -> DataFrame:
    return daily_sales.groupBy(month_start("order_date").alias("month"), "channel").agg(
        total(F.sum("revenue")).alias("revenue"),
        F.sum("order_count").alias("order_count"),
        F.sum("units").alias("units"),
    )


def revenue_trend(daily_sales: DataFrame) -> DataFrame:
    return aggregate_monthly_sales(daily_sales).orderBy("month", "channel")


def _rank_by_revenue(mart: DataFrame, key: str, *columns: str) -> DataFrame:
    """Rank rows with at least one order by descending revenue, breaking ties by key. Scans the mart three times."""
    rows = mart.filter("order_count > 0").select(key, *columns)
    range_bucket = sample_range_bucket(rows, -F.col("revenue"), F.col(key))
    return with_row_number(
        rows, "revenue_rank", [F.desc("revenue"), key], band=range_bucket
    ).orderBy("revenue_rank")


def top_products(product_sales: DataFrame) -> DataFrame:
    return _rank_by_revenue(
        product_sales, *_PRODUCT_LABELS, "units", "order_count", "revenue"
    )


def top_customers(customer_summary: DataFrame) -> DataFrame:
    metric_columns = ("order_count", "revenue", "avg_order_value", "last_order_date")
    return _rank_by_revenue(customer_summary, *_CUSTOMER_LABELS, *metric_columns)


def unsold_products(product_sales: DataFrame) -> DataFrame:
    return (
        product_sales.filter("order_count = 0")
        .select(*_PRODUCT_LABELS, "is_active")
        .orderBy("product_id")
    )


def inactive_customers(customer_summary: DataFrame) -> DataFrame:
    return (
        customer_summary.filter("order_count = 0")
        .select(*_CUSTOMER_LABELS)
        .orderBy("customer_id")
    )
