"""Product analytics: sales cube, top products, ABC classification and pricing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import month_start
from tillworks.functions.money import amount, line_revenue, safe_divide, total
from tillworks.functions.rules import concat_matching_names
from tillworks.operators.joins import lookup
from tillworks.operators.ranking import running_total, top_n_per_group
from tillworks.plans.sales import Sales
from tillworks.storage.scratch import materialize


def sales_cube(sales: Sales) -> DataFrame:
    """Aggregate orders, units and revenue for every subset of country, category and channel, named in `grouped_by`.

    An order has one country and one channel, so only the category needs a distinct count. Items are
    pre-aggregated to one row per order and category, plus one per order. This makes all measures additive,
    so subtotals are computed from the finest-grained aggregates rather than from the items.
    """
    per_order = (
        sales.items("category")
        .withColumn("paid", line_revenue())
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(F.sum("quantity").alias("units"), F.sum("paid").alias("revenue"))
    )
    base_aggregates = (
        lookup(per_order, sales.qualifying_orders("country"), "order_id")
        .groupBy("country", "category", "channel")
        .agg(
            F.count("*").alias("orders"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    grouping_sets = [
        ["category", *dims]
        for dims in ([], ["country"], ["channel"], ["country", "channel"])
    ]
    grouped_by = concat_matching_names(
        {
            "country": "grouping(country) = 0",
            "category": "category IS NOT NULL",
            "channel": "grouping(channel) = 0",
        }
    )
    return (
        base_aggregates.groupingSets(grouping_sets, "country", "category", "channel")
        .agg(
            F.expr(grouped_by).alias("grouped_by"),
            F.sum("orders").alias("order_count"),
            F.sum("units").alias("units"),
            total(F.sum("revenue")).alias("revenue"),
        )
        .select(
            "grouped_by",
            "country",
            "category",
            "channel",
            "order_count",
            "units",
            "revenue",
        )
    )


def get_top_products(sales: Sales, size: int) -> DataFrame:
    """Return the top `size` products by revenue per month and category, with their share of category revenue."""
    group_cols = ["month", "category"]
    product_totals = (
        sales.sold(sales.order_items)
        .groupBy(month_start("order_date").alias("month"), "product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue"))
    )
    monthly_sales = materialize(
        product_totals.join(
            sales.products.select("product_id", "category"), "product_id"
        )
    )
    return (
        top_n_per_group(
            monthly_sales,
            "revenue_rank",
            [F.desc("revenue"), "product_id"],
            group_cols,
            size,
        )
        .join(
            monthly_sales.groupBy(*group_cols).agg(
                F.sum("revenue").alias("category_revenue")
            ),
            group_cols,
        )
        .select(
            *group_cols,
            "revenue_rank",
            "product_id",
            "units",
            total("revenue").alias("revenue"),
            safe_divide(F.col("revenue"), F.col("category_revenue")).alias(
                "category_share"
            ),
        )
    )


def assign_abc_classes(product_sales: DataFrame) -> DataFrame:
    """Classify each product by the revenue share of those ranked above it: A below 80%, B below 95%, otherwise C."""
    revenues = product_sales.select("product_id", "revenue")
    abc_class = """
        CASE WHEN (running_total - revenue) * 100 < group_total * 80 THEN 'A'
             WHEN (running_total - revenue) * 100 < group_total * 95 THEN 'B'
             ELSE 'C' END AS abc_class"""
    return running_total(
        revenues, F.col("revenue"), [F.desc("revenue"), "product_id"]
    ).select(
        *revenues.columns,
        total("running_total").alias("cumulative_revenue"),
        F.expr(abc_class),
    )


def price_realisation(sales: Sales) -> DataFrame:
    """Compare the prices paid for each sold product with its list price. The median is weighted by units."""
    units_by_price = materialize(
        sales.sold(sales.order_items)
        .groupBy("product_id", "unit_price")
        .agg(F.sum("quantity").alias("quantity"))
    )
    # A bucket width of 1,000.00 gives at most 100,000 prices per bucket and 100,000 buckets per product.
    price_bucket = F.expr("unit_price div 1000")
    cumulative = running_total(
        units_by_price, F.col("quantity"), ["unit_price"], ["product_id"], price_bucket
    )
    return (
        lookup(
            cumulative,
            sales.products.selectExpr("product_id", "unit_price AS list_price"),
            "product_id",
        )
        .groupBy("product_id", "list_price")
        .agg(
            F.expr("min(unit_price) AS min_price"),
            F.expr(
                "min(unit_price) FILTER (WHERE 2 * running_total >= group_total) AS median_price"
            ),
            F.expr("max(unit_price) AS max_price"),
            F.expr("sum(quantity) AS units"),
            F.expr("sum(if(unit_price < list_price, quantity, 0)) AS discounted_units"),
            amount(F.sum(line_revenue())).alias("revenue"),
        )
        .withColumn("revenue_gap", total(F.expr("units * list_price - revenue")))
    )


def price_elasticity(sales: Sales) -> DataFrame:
    """Estimate price elasticity per category by regressing log(quantity) on log(price paid / list price)."""
    # Whole cents are exact as doubles, so equal ratios give the same double and the constant-ratio check is exact.
    observations = sales.lines("category", "unit_price AS list_price").withColumn(
        "price_ratio", safe_divide(F.col("unit_price") * 100, F.col("list_price") * 100)
    )
    regression_template = "if(min(price_ratio) < max(price_ratio), {}(ln(quantity), ln(price_ratio)), NULL)"
    return observations.groupBy("category").agg(
        F.count("*").alias("item_count"),
        F.expr(regression_template.format("regr_slope")).alias("elasticity"),
        F.expr(regression_template.format("regr_intercept")).alias("intercept"),
    )
