"""Forecast daily revenue as the product of a channel's recent level, its weekday factor and seasonal drift.

Every estimate is a median, for robustness to promotions, bulk orders and missing days in the history.
The input is the daily mart, so the cost does not grow with the number of orders.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.money import amount
from tillworks.storage.scratch import materialize

_SEASONAL_PERIOD_DAYS = 52 * 7
_LEVEL_WINDOW_DAYS = 28

# Damp the drift, because last year's change over the same weeks is a single noisy observation.
_DRIFT_WEIGHT = 0.75


def forecast_revenue(daily_df: DataFrame, start: date, days: int) -> DataFrame:
    """Return forecast and actual revenue for `days` days from `start`, for each channel with earlier sales."""
    if not 0 < days <= _SEASONAL_PERIOD_DAYS:
        raise ValueError(
            f"The forecast reaches 1 to {_SEASONAL_PERIOD_DAYS} days ahead, not {days}"
        )
    sales_df = materialize(
        daily_df.select(
            "channel", F.datediff("order_date", F.lit(start)).alias("day"), "revenue"
        )
    )

    # `day` is the offset from `start`, so it is negative for history. The date spine covers every week with a sale
    # and all days of the periods whose levels are compared, excluding days before a channel's first sale.
    comparison_days = (
        f"sequence({-_SEASONAL_PERIOD_DAYS - _LEVEL_WINDOW_DAYS}, {days - 1})"
    )
    active_week_days = "flatten(transform(collect_set(day - pmod(day, 7)), first -> sequence(first, first + 6)))"
    date_spine_df = (
        sales_df.filter("day < 0")
        .groupBy("channel")
        .agg(
            F.min("day").alias("first_day"),
            F.expr(f"array_union({comparison_days}, {active_week_days}) AS days"),
        )
        .selectExpr("channel", "explode(filter(days, day -> day >= first_day)) AS day")
        .join(sales_df, ["channel", "day"], "left")
        .withColumn("known", F.expr("if(day < 0, double(coalesce(revenue, 0)), NULL)"))
    )
    week_window = Window.partitionBy("channel", F.floor(F.col("day") / 7))
    weekday_window = Window.partitionBy("channel", F.pmod("day", F.lit(7)))
    # Weight full, high-revenue weeks more than sparse ones, such as a week with a single misdated order.
    week_weight = F.count_if(F.col("known") > 0).over(week_window) * F.sqrt(
        F.avg("known").over(week_window)
    )
    adjusted_df = (
        date_spine_df.withColumn(
            "of_week", F.try_divide("known", F.avg("known").over(week_window))
        )
        .withColumn("evidence", F.ceil(week_weight))
        .withColumn(
            "weekday_factor",
            F.percentile("of_week", 0.5, F.col("evidence")).over(weekday_window),
        )
        .fillna(1.0, ["weekday_factor"])
        .withColumn("adjusted", F.try_divide("known", "weekday_factor"))
    )

    def level_expr(first_day: int, num_days: int) -> str:
        in_period = f"day BETWEEN {first_day} AND {first_day + num_days - 1}"
        return f"median(if({in_period}, adjusted, NULL)) OVER (PARTITION BY channel)"

    # Seasonality is shared across channels, so pool the drift over all channels with a year of history.
    drift = "try_divide(sum(if(led_in > 0, followed, 0)) OVER (PARTITION BY day), sum(led_in) OVER (PARTITION BY day))"
    return (
        adjusted_df.selectExpr(
            "*",
            f"coalesce({level_expr(-_LEVEL_WINDOW_DAYS, _LEVEL_WINDOW_DAYS)}, 0) AS level",
            f"{level_expr(-_SEASONAL_PERIOD_DAYS - _LEVEL_WINDOW_DAYS, _LEVEL_WINDOW_DAYS)} AS led_in",
            f"{level_expr(-_SEASONAL_PERIOD_DAYS, days)} AS followed",
        )
        .filter("day >= 0")
        .select(
            F.date_add(F.lit(start), "day").alias("order_date"),
            "channel",
            F.expr(
                f"level * weekday_factor * pow(coalesce({drift}, 1), {_DRIFT_WEIGHT}) AS forecast_revenue"
            ),
            amount("revenue").alias("actual_revenue"),
        )
    )
