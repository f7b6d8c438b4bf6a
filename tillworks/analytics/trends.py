"""Sales trends. All windows run over daily or monthly aggregates, so their size is independent of order volume."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import month_index, month_start, to_utc_date
from tillworks.functions.money import safe_divide, total
from tillworks.functions.rules import trim_to_null
from tillworks.operators.frames import Tables, union_with_label
from tillworks.quality.columns import SKETCH_BITS
from tillworks.storage.scratch import materialize

_BASELINE_WEEKS = 7

# Limits a quantile's rank error to 0.01% of the group size.
_QUANTILE_ACCURACY = 10_000


def compute_revenue_growth(monthly_sales: DataFrame) -> DataFrame:
    """Compute each channel's month-over-month and year-over-year revenue growth and share of monthly revenue."""
    month_window = Window.partitionBy("channel").orderBy(month_index("month"))
    revenue = F.col("revenue")

    def lag_revenue(months: int) -> Column:
        return total(F.sum("revenue").over(month_window.rangeBetween(-months, -months)))

    def compute_growth_rate(baseline_col: str) -> Column:
        return safe_divide(revenue - F.col(baseline_col), F.col(baseline_col))

    return (
        monthly_sales.select("month", "channel", "revenue")
        .withColumns(
            {
                "previous_month_revenue": lag_revenue(1),
                "previous_year_revenue": lag_revenue(12),
            }
        )
        .withColumn("month_growth", compute_growth_rate("previous_month_revenue"))
        .withColumn("year_growth", compute_growth_rate("previous_year_revenue"))
        .withColumn(
            "channel_share",
            safe_divide(revenue, F.sum("revenue").over(Window.partitionBy("month"))),
        )
    )


def rolling_revenue(daily_sales: DataFrame) -> DataFrame:
    """Compute each channel's revenue over the trailing 7 and 28 calendar days and the year to date."""
    epoch_day = F.unix_date("order_date")
    day_window = Window.partitionBy("channel").orderBy(epoch_day)
    windows = {
        "revenue_7d": day_window.rangeBetween(-6, 0),
        "revenue_28d": day_window.rangeBetween(-27, 0),
        "revenue_ytd": Window.partitionBy("channel", F.year("order_date")).orderBy(
            epoch_day
        ),
    }
    rolling_sums = (
        total(F.sum("revenue").over(window)).alias(name)
        for name, window in windows.items()
    )
    return daily_sales.select("order_date", "channel", "revenue", *rolling_sums)


def detect_weekday_outliers(counts: DataFrame, before: date) -> DataFrame:
    """Compare each (day, group, count) row with the median for the same weekday over the previous seven weeks.

    Each count is exploded to the seven later dates whose baseline includes it. This detects days with no rows,
    such as a missing load, without a date spine that would have to span outlying dates decades away.
    """
    day, group, count = counts.columns
    # Missing weeks are absent from the array. As zeros they would sort last, so the median is the fourth largest or 0.
    prior_counts = "sort_array(collect_list(sent) FILTER (WHERE weeks > 0), false)"
    verdict = f"""
        CASE WHEN baseline = 0 THEN 'unknown'
             WHEN {count} >= 2 * baseline THEN 'high'
             WHEN 2 * {count} <= baseline THEN 'low'
             ELSE 'normal' END"""
    return (
        counts.selectExpr(
            day,
            group,
            f"{count} AS sent",
            f"explode(sequence(0, {_BASELINE_WEEKS})) AS weeks",
        )
        .withColumn(day, F.expr(f"date_add({day}, 7 * weeks)"))
        .filter(F.col(day) < before)
        .groupBy(day, group)
        .agg(
            F.expr(f"sum(if(weeks = 0, sent, 0)) AS {count}"),
            F.expr(
                f"coalesce(get({prior_counts}, {_BASELINE_WEEKS // 2}), 0) AS baseline"
            ),
        )
        .filter(f"{count} > 0 OR baseline > 0")
        .withColumn("verdict", F.expr(verdict))
    )


def count_daily_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_date", "channel").agg(
        F.count("*").alias("order_count")
    )


def count_daily_arrivals(extract: Tables) -> DataFrame:
    """Count the rows received per dataset and UTC date."""
    return (
        union_with_label(
            {name: df.select("received_at") for name, df in extract.items()}, "dataset"
        )
        .groupBy(to_utc_date("received_at").alias("received_on"), "dataset")
        .agg(F.count("*").alias("row_count"))
    )


def detect_arrival_outliers(extract: Tables) -> DataFrame:
    """Run `detect_weekday_outliers` on daily arrival counts, up to and including the latest arrival date."""
    counts = materialize(count_daily_arrivals(extract))
    return detect_weekday_outliers(
        counts, counts.agg(F.date_add(F.max("received_on"), 1)).first()[0]
    )


def compute_arrival_delays(orders: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Count Silver orders by channel and days from order date to first arrival, with the cumulative share."""
    arrivals = raw_orders.groupBy(
        F.expr(f"{trim_to_null('order_id')} AS order_id")
    ).agg(F.min("received_at").alias("at"))
    channel_window = Window.partitionBy("channel")
    return (
        orders.join(arrivals, "order_id")
        .groupBy(
            "channel", F.datediff(to_utc_date("at"), "order_date").alias("delay_days")
        )
        .agg(F.count("*").alias("order_count"))
        .withColumn(
            "arrived_share",
            F.sum("order_count").over(channel_window.orderBy("delay_days"))
            / F.sum("order_count").over(channel_window),
        )
    )


def active_customers(qualifying_orders: DataFrame) -> DataFrame:
    """Count orders and estimate distinct customers per month and channel. A null in either marks a subtotal.

    Distinct counts are not additive, but HyperLogLog sketches can be merged, so orders are aggregated only once.
    """
    return (
        qualifying_orders.groupBy(month_start("order_date").alias("month"), "channel")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
        .cube("month", "channel")
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_customers"),
        )
    )


def estimate_order_value_quantiles(
    order_totals: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate order revenue percentiles per month and channel. Results are observed values, not interpolated."""
    quantiles = F.percentile_approx(
        "revenue", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        order_totals.groupBy(month_start("order_date").alias("month"), "channel")
        .agg(F.count("*").alias("order_count"), quantiles.alias("at"))
        .withColumns(
            {
                f"p{percentile}": F.col("at")[index]
                for index, percentile in enumerate(percentiles)
            }
        )
        .drop("at")
    )
