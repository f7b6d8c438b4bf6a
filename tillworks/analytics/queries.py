"""Analytics queries that run against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import customers, products, trends
from tillworks.plans.queries import gold_daily_sales, gold_product_sales, read_sales
from tillworks.plans.reports import aggregate_monthly_sales
from tillworks.rulebook import CUSTOMERS, ORDERS
from tillworks.sources.inputs import raw_table, read_extract

# Exclusive end date of the reporting period.
REPORTING_DATE = date(2026, 7, 1)


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per channel."""
    return trends.compute_revenue_growth(
        aggregate_monthly_sales(gold_daily_sales(spark, data_dir))
    )


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day, 28-day and year-to-date revenue per channel."""
    return trends.rolling_revenue(gold_daily_sales(spark, data_dir))


def daily_sales_outliers(
    spark: SparkSession, data_dir: str, before: date = REPORTING_DATE
) -> DataFrame:
    """Flag days with at least twice or at most half the baseline order count, such as promotions or missing loads."""
    return trends.detect_weekday_outliers(
        trends.count_daily_orders(read_sales(spark, data_dir).qualifying_orders()),
        before,
    )


def arrival_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with at least twice or at most half a dataset's baseline row count, such as resent or missing files."""
    return trends.detect_arrival_outliers(read_extract(spark, data_dir))


def late_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of order arrival delays, which shows when daily metrics can be considered complete."""
    return trends.compute_arrival_delays(
        read_sales(spark, data_dir).all_orders(),
        raw_table(ORDERS).read(spark, data_dir),
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers per month and channel, with subtotals and a grand total."""
    return trends.active_customers(read_sales(spark, data_dir).qualifying_orders())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month and channel."""
    return trends.estimate_order_value_quantiles(
        read_sales(spark, data_dir).order_totals()
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by country, category and channel, with all subtotals."""
    return products.sales_cube(read_sales(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per month and category."""
    return products.get_top_products(read_sales(spark, data_dir), size=5)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as A, B or C by cumulative revenue share."""
    return products.assign_abc_classes(gold_product_sales(spark, data_dir))


def price_realisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices paid for each product with its current list price."""
    return products.price_realisation(read_sales(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return products.price_elasticity(read_sales(spark, data_dir))


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.add_rfm_scores(
        customers.compute_customer_activity(
            read_sales(spark, data_dir).order_totals(), as_of
        )
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts, defined by month of first purchase."""
    return customers.cohort_retention(read_sales(spark, data_dir).order_totals())


def revenue_by_country_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the customer's country as of the order date."""
    raw_customers = raw_table(CUSTOMERS).read(spark, data_dir)
    return customers.revenue_by_country_as_of(
        read_sales(spark, data_dir), raw_customers
    )


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared current or historical email addresses."""
    return customers.find_linked_accounts(raw_table(CUSTOMERS).read(spark, data_dir))
