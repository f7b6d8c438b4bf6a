"""Customer analytics: RFM scores, cohort retention, version history and linked accounts."""

import string
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import month_index, month_start, to_utc_date
from tillworks.functions.money import amount, total
from tillworks.operators.components import find_component_roots
from tillworks.operators.duplicates import settle_keys
from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup
from tillworks.operators.ranking import running_total
from tillworks.plans.cleaning import trim_columns, valid_rows
from tillworks.plans.sales import Sales
from tillworks.rulebook import CUSTOMERS
from tillworks.storage.scratch import materialize

# The measure expression for each score, signed so that higher is better.
_RFM_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "monetary_score": "revenue",
}


def compute_customer_activity(order_totals: DataFrame, as_of: date) -> DataFrame:
    """Return days since the last order, order count and revenue per customer, using orders before `as_of`."""
    return (
        order_totals.filter(F.col("order_date") < as_of)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("order_count"),
            amount(F.sum("revenue")).alias("revenue"),
        )
    )


def add_rfm_scores(customers: DataFrame) -> DataFrame:
    """Add recency, frequency and monetary quintile scores (1 to 5) to the output of `compute_customer_activity`.

    Each score is based on the share of customers who rank strictly lower. Scores are monotonic in their
    measure, so the minimum value for each score is enough to assign them. Computing these exact thresholds
    (at most 15) avoids a skewed join on values that many customers share.
    """
    customers = materialize(customers)
    measures = customers.select(
        *(
            total(F.expr(measure)).alias(score)
            for score, measure in _RFM_MEASURES.items()
        )
    )
    histogram = (
        measures.unpivot([], None, "score", "merit").groupBy("score", "merit").count()
    )
    thresholds = (
        running_total(histogram, F.col("count"), ["merit"], ["score"])
        .groupBy(
            "score", F.expr("1 + 5 * (running_total - count) div group_total AS points")
        )
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def build_score_expr(score: str) -> Column:
        quintile = F.lit(1)
        for threshold in sorted(row for row in thresholds if row.score == score):
            quintile = F.when(
                F.expr(_RFM_MEASURES[score]) >= threshold.merit, threshold.points
            ).otherwise(quintile)
        return quintile

    return customers.withColumns(
        {score: build_score_expr(score) for score in _RFM_MEASURES}
    )


def cohort_retention(order_totals: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts, defined by month of first purchase."""
    return (
        # Pre-aggregate by customer and month so each window partition has at most one row per month, despite skew.
        order_totals.groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            total(F.sum("revenue")).alias("revenue"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .select(
            "cohort_month", "months_since", "cohort_size", "active_customers", "revenue"
        )
        .withColumn("retention", F.expr("active_customers / cohort_size"))
    )


def build_version_history(raw_customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of valid customer versions, excluding conflicting versions with the same timestamp.

    To limit skew, versions are ordered within each day, then days within each customer. Window partitions
    are therefore bounded by the number of seconds in a day or the number of days in the history.
    """
    deduped = settle_keys(
        valid_rows(trim_columns(raw_customers, CUSTOMERS), CUSTOMERS),
        ["customer_id", "updated_at"],
    )
    versions = deduped.filter("NOT contested").withColumn(
        "day", to_utc_date("updated_at")
    )
    across_days = Window.partitionBy("customer_id").orderBy("day")
    within_day = Window.partitionBy("customer_id", "day").orderBy("updated_at")
    daily_offsets = versions.groupBy("customer_id", "day").agg(
        (F.sum(F.count("*")).over(across_days) - F.count("*")).alias(
            "earlier_versions"
        ),
        F.lead(F.min("updated_at")).over(across_days).alias("next_day_version"),
    )
    return (
        versions.join(daily_offsets, ["customer_id", "day"])
        .select(
            "customer_id",
            (F.col("earlier_versions") + F.row_number().over(within_day))
            .cast("int")
            .alias("version_no"),
            *(
                name
                for name in CUSTOMERS.columns
                if name not in ("customer_id", "updated_at")
            ),
            F.col("updated_at").alias("valid_from"),
            F.coalesce(F.lead("updated_at").over(within_day), "next_day_version").alias(
                "valid_to"
            ),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def revenue_by_country_as_of(sales: Sales, raw_customers: DataFrame) -> DataFrame:
    """Aggregate monthly sales by the customer's country as of the order date.

    Orders that predate a customer's first version use that version. The as-of join is implemented as a
    union and an ordered window per customer. Both sides are pre-aggregated by day, so each window
    partition has at most two rows per day.
    """
    # Break timestamp ties by country in ascending order, nulls last.
    tie_break = "country IS NULL AS is_unknown, country"
    daily_countries = (
        valid_rows(trim_columns(raw_customers, CUSTOMERS), CUSTOMERS)
        .groupBy("customer_id", to_utc_date("updated_at").alias("day"))
        .agg(
            F.expr(
                f"min(struct(-unix_seconds(updated_at) AS age, {tie_break})) AS last_of_day"
            ),
            F.expr(f"min(struct(updated_at, {tie_break})) AS first_of_day"),
        )
    )
    daily_orders = (
        sales.order_totals()
        .groupBy("customer_id", F.col("order_date").alias("day"))
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    customer_window = Window.partitionBy("customer_id")
    return (
        union_all([daily_countries, daily_orders])
        .withColumn(
            "latest",
            F.last("last_of_day", ignorenulls=True).over(
                customer_window.orderBy("day")
            ),
        )
        .withColumn("earliest", F.min("first_of_day").over(customer_window))
        .filter("orders IS NOT NULL")
        .withColumn(
            "country", F.expr("if(latest IS NULL, earliest.country, latest.country)")
        )
        .join(
            sales.customers.selectExpr("customer_id", "country AS country_now"),
            "customer_id",
        )
        .groupBy(month_start("day").alias("month"), "country")
        .agg(
            F.sum("orders").alias("order_count"),
            total(F.sum("revenue")).alias("revenue"),
            F.expr("sum(if(country <=> country_now, 0, orders)) AS moved_orders"),
        )
    )


def find_linked_accounts(raw_customers: DataFrame) -> DataFrame:
    """Group accounts into connected components linked by shared current or historical email addresses.

    Each account is linked only to the minimum customer ID for its email, so the edge count is linear in the
    number of accounts sharing an address. Placeholder addresses ending in `.invalid` are ignored.
    """
    customers = trim_columns(raw_customers, CUSTOMERS).filter("customer_id IS NOT NULL")
    email = F.translate("email", string.ascii_uppercase, string.ascii_lowercase)
    account_emails = customers.select("customer_id", email.alias("email")).filter(
        ~F.col("email").endswith(".invalid")
    )
    shared_emails = (
        account_emails.groupBy("email")
        .agg(
            F.min("customer_id").alias("least"), F.max("customer_id").alias("greatest")
        )
        .filter("least != greatest")
    )
    roots = find_component_roots(
        lookup(account_emails, shared_emails, "email")
        .select("customer_id", "least")
        .distinct()
    )
    group_sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
        F.expr("count(*) + 1 AS group_size")
    )
    account_groups = (
        customers.select("customer_id")
        .distinct()
        .join(roots, F.expr("customer_id = node"), "left")
        .selectExpr("customer_id", "coalesce(root, customer_id) AS group_id")
    )
    return lookup(account_groups, group_sizes, "group_id", "left").fillna(
        1, ["group_size"]
    )
