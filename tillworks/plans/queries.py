"""Compute Silver tables, marts and reports directly from a data directory, without publishing them."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.money import line_revenue, total
from tillworks.plans import cleaning, marts, reports
from tillworks.plans.sales import Sales
from tillworks.rulebook import CUSTOMERS, PRODUCTS, Dataset
from tillworks.sources.inputs import raw_table, read_extract, read_updates
from tillworks.storage.scratch import checkpoint


def read_sales(spark: SparkSession, data_dir: str) -> Sales:
    return Sales.of_extract(read_extract(spark, data_dir))


def _silver_without_parents(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    return cleaning.accepted(
        cleaning.validate_keys(raw_table(dataset).read(spark, data_dir), dataset, {})
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per customer whose latest version is unique and valid."""
    return _silver_without_parents(spark, data_dir, CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per product with a positive list price and no conflicting duplicates."""
    return _silver_without_parents(spark, data_dir, PRODUCTS)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per valid order that references a Silver customer."""
    return read_sales(spark, data_dir).all_orders()


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per valid item that references a Silver order and a Silver product."""
    return cleaning.build_silver_tables(read_extract(spark, data_dir))["order_items"]


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected record with its raw values and all rejection reasons."""
    return cleaning.build_quarantine(read_extract(spark, data_dir))


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sold line item with its revenue, product category and order columns."""
    return (
        read_sales(spark, data_dir)
        .lines("category")
        .withColumn("revenue", total(line_revenue()))
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item count, units and revenue for every completed or shipped order."""
    return read_sales(spark, data_dir).order_totals()


def gold_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per day and channel."""
    return marts.daily_sales(read_sales(spark, data_dir))


def gold_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per product, including unsold products."""
    return marts.product_sales(read_sales(spark, data_dir))


def gold_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per customer, including customers with no orders."""
    return marts.customer_summary(read_sales(spark, data_dir))


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with total revenue, orders, units, average order value and active customers."""
    sales = read_sales(spark, data_dir)
    return reports.kpis(marts.daily_sales(sales), marts.customer_summary(sales))


def report_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales grouped and sorted by calendar month and channel."""
    return reports.revenue_trend(gold_daily_sales(spark, data_dir))


def report_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sold products, ranked by revenue."""
    return reports.top_products(checkpoint(gold_product_sales(spark, data_dir)))


def report_unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with no completed or shipped orders."""
    return reports.unsold_products(gold_product_sales(spark, data_dir))


def report_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with a qualifying order, ranked by revenue."""
    return reports.top_customers(
        checkpoint(gold_customer_summary(spark, data_dir).drop("email"))
    )


def report_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no completed or shipped orders."""
    return reports.inactive_customers(gold_customer_summary(spark, data_dir))
