"""Entry points that run the data quality checks on a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.frames import union_with_label
from tillworks.plans import cleaning, marts
from tillworks.plans.queries import gold_daily_sales, read_sales, silver_quarantine
from tillworks.plans.sales import Sales
from tillworks.quality import columns, issues, keys, rejections, repairs
from tillworks.rulebook import ORDER_ITEMS, PRODUCTS, RETAIL, Dataset
from tillworks.sources.inputs import (
    CONTROL_TOTALS,
    KNOWN_ISSUES,
    read_extract,
    read_updates,
)
from tillworks.sources.queries import read_archive


def _for_each_dataset(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame, Dataset], DataFrame]
) -> DataFrame:
    extract = read_extract(spark, data_dir)
    return union_with_label(
        {dataset.name: check(extract[dataset.name], dataset) for dataset in RETAIL},
        "dataset",
    )


def known_issue_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each reported issue against the raw records."""
    return issues.verify_issues(
        KNOWN_ISSUES.read(spark, data_dir), read_extract(spark, data_dir)
    )


def undocumented_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unreported issues in the raw records of each dataset."""
    return issues.summarize_unreported_issues(
        KNOWN_ISSUES.read(spark, data_dir), read_extract(spark, data_dir)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the raw data and the columns in which their rows differ."""
    return _for_each_dataset(spark, data_dir, keys.duplicate_keys)


def duplicate_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each duplicate key that were dropped as exact duplicates, superseded or rejected as conflicts."""
    return _for_each_dataset(spark, data_dir, rejections.duplicate_resolution)


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key completeness, uniqueness and referential integrity before and after cleaning."""
    extract = read_extract(spark, data_dir)
    layers = {"bronze": extract, "silver": cleaning.build_silver_tables(extract)}
    return union_with_label(
        {layer: keys.check_key_integrity(tables) for layer, tables in layers.items()},
        "layer",
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows that reference a customer, order or product missing from the extract."""
    return keys.find_orphans(read_extract(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, orders and products referenced by at least 1% of incoming rows."""
    return keys.find_hot_keys(read_extract(spark, data_dir), share=0.01)


def malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw values that cannot be cast to their column's type."""
    return _for_each_dataset(spark, data_dir, columns.malformed_values)


def value_repair_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values rejected for typos or formatting errors, each with a correction to suggest to the data producer."""
    return _for_each_dataset(spark, data_dir, repairs.suggestions)


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every incoming column against its declared type, nullability and allowed values."""
    return _for_each_dataset(spark, data_dir, columns.violations)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every incoming column: populated row count, maximum length and approximate distinct count."""
    return _for_each_dataset(spark, data_dir, columns.profile)


def quarantine_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records per dataset, reason and column."""
    return rejections.count_by_reason(silver_quarantine(spark, data_dir))


def quarantine_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 100 rejected keys per dataset and reason for manual review."""
    return rejections.audit_sample(silver_quarantine(spark, data_dir), size=100)


def quarantine_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the invalid or missing parent records that cause cascading rejections, and count the rows each blocks."""
    return rejections.find_root_causes(read_extract(spark, data_dir))


def orders_with_lost_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualifying orders whose revenue is understated because some of their items were rejected."""
    extract = read_extract(spark, data_dir)
    # Only items of Silver orders are reported, so the foreign key to orders needs no separate check.
    parent_results = {
        PRODUCTS.name: cleaning.validate_keys(extract[PRODUCTS.name], PRODUCTS, {})
    }
    validation_df = cleaning.validate_keys(
        extract[ORDER_ITEMS.name], ORDER_ITEMS, parent_results
    )
    rejected_df = cleaning.get_rejected_rows(
        extract[ORDER_ITEMS.name], ORDER_ITEMS, validation_df, parent_results
    )
    return rejections.find_orders_with_rejected_items(
        Sales.of_extract(extract).qualifying_orders(),
        cleaning.accepted(validation_df),
        rejected_df,
    )


def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate, superseded, quarantined and accepted rows in each source file."""
    extract = read_extract(spark, data_dir)
    validation_results = cleaning.materialize_validation_results(extract)
    outcome_counts = {
        name: rejections.count_outcomes_by_source_file(
            extract[name], RETAIL[name], validation_results[name]
        )
        for name in extract
    }
    return union_with_label(outcome_counts, "dataset")
