"""Train and backtest the forecasts and models on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.analytics.customers import compute_customer_activity
from tillworks.analytics.queries import REPORTING_DATE
from tillworks.learning import categories, propensity
from tillworks.learning.forecast import forecast_revenue
from tillworks.learning.recommendations import recommend
from tillworks.learning.segments import segment
from tillworks.operators.frames import union_with_label
from tillworks.plans.queries import gold_daily_sales, read_sales, silver_products
from tillworks.rulebook import PRODUCTS
from tillworks.sources.inputs import raw_table

# Models are trained on data before these dates and evaluated on data from these dates onward.
TRAINING_CUTOFF = date(2026, 4, 1)
FORECAST_START = date(2026, 5, 1)


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return four weeks of forecast and actual revenue per day and channel."""
    return forecast_revenue(gold_daily_sales(spark, data_dir), start, days=28)


def customer_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each past buyer places no qualifying order in the next 90 days."""
    return propensity.predict_churn(
        read_sales(spark, data_dir).qualifying_orders(), cutoff
    )


def order_cancellation_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of each order on or after `cutoff`."""
    return propensity.predict_cancellation(
        read_sales(spark, data_dir).all_orders(), cutoff
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Cluster customers with purchases into five segments by recency, frequency and revenue (RFM)."""
    customers_df = compute_customer_activity(
        read_sales(spark, data_dir).order_totals(), as_of
    )
    return segment(customers_df, ["recency_days", "order_count", "revenue"], segments=5)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Rank the top ten products that each customer has not yet purchased."""
    return recommend(
        read_sales(spark, data_dir)
        .lines("category")
        .filter(F.col("order_date") < cutoff),
        size=10,
    )


def product_category_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each uncategorized product.

    Silver products whose id ends in 0 are held out from training and also scored, so accuracy can be measured.
    """
    products_df = silver_products(spark, data_dir).select(
        "product_id", "product_name", "category"
    )
    is_holdout = F.col("product_id").endswith("0")
    uncategorized_df = categories.get_uncategorized_products(
        raw_table(PRODUCTS).read(spark, data_dir)
    )
    scoring_df = union_with_label(
        {"holdout": products_df.filter(is_holdout), "missing": uncategorized_df},
        "row_kind",
    )
    return categories.predict_category(
        products_df.filter(~is_holdout), scoring_df
    ).selectExpr(
        "product_id", "row_kind", "predicted_category", "category AS actual_category"
    )
