"""Column-level data quality audits of raw rows. Each scans its table once, regardless of the number of columns."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions import rules
from tillworks.plans.cleaning import trim_columns
from tillworks.rulebook import Dataset, Field

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%.
SKETCH_BITS = 14


def _aggregate_per_column(
    rows: DataFrame, dataset: Dataset, build_aggs: Callable[[Field], list[str]]
) -> DataFrame:
    """Return one row per field, computing the SQL aggregates that `build_aggs` returns for that field."""
    entries = (
        f"struct('{field.name}' AS column_name, {', '.join(build_aggs(field))})"
        for field in dataset.fields
    )
    return rows.selectExpr(f"array({', '.join(entries)}) AS entries").selectExpr(
        "inline(entries)"
    )


def violations(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the empty, malformed, invalid and valid values in each column, and flag whether the column `passes`."""

    def build_count_aggs(field: Field) -> list[str]:
        non_null_count = f"count({field.name})"
        parsed_count = f"count({rules.parse_field(field)})"
        valid_count = f"count_if({rules.is_valid(field)})"
        return [
            f"{field.required} AS is_required",
            f"count(*) - {non_null_count} AS empty_rows",
            f"{non_null_count} - {parsed_count} AS malformed_rows",
            f"{parsed_count} - {valid_count} AS invalid_rows",
            f"{valid_count} AS valid_rows",
        ]

    passes = F.expr(
        "malformed_rows = 0 AND invalid_rows = 0 AND (empty_rows = 0 OR NOT is_required)"
    )
    return _aggregate_per_column(
        trim_columns(raw, dataset), dataset, build_count_aggs
    ).withColumn("passes", passes)


def find_invalid_values(
    raw: DataFrame, dataset: Dataset, *violation_codes: str
) -> DataFrame:
    """Return trimmed values with the given `rules.value_violation_expr` codes, their counts and first received times."""
    codes_sql = ", ".join(map(rules.literal, violation_codes))
    conditions = {
        field.name: f"({rules.value_violation_expr(field)}) IN ({codes_sql})"
        for field in dataset.fields
    }
    entries = (
        f"struct('{name}' AS column_name, if({condition}, {name}, NULL) AS bad_value)"
        for name, condition in conditions.items()
    )
    return (
        trim_columns(raw, dataset, "received_at")
        .filter(" OR ".join(conditions.values()))
        .selectExpr(f"inline(array({', '.join(entries)}))", "received_at")
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("received_at").alias("first_received_at"),
        )
    )


def malformed_values(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Run `find_invalid_values` for values that cannot be cast to their column's type."""
    return find_invalid_values(raw, dataset, rules.MALFORMED_VALUE)


def profile(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Profile each raw column: row count, non-null count, maximum length and approximate distinct count."""

    def build_profile_aggs(field: Field) -> list[str]:
        # Hash the values first: the sketch ignores empty strings, which should count as a distinct value here.
        hashed_value = f"if({field.name} IS NULL, NULL, xxhash64({field.name}))"
        return [
            "count(*) AS row_count",
            f"count({field.name}) AS filled_rows",
            f"max(length({field.name})) AS max_length",
            f"hll_sketch_estimate(hll_sketch_agg({hashed_value}, {SKETCH_BITS})) AS distinct_values",
        ]

    return _aggregate_per_column(raw, dataset, build_profile_aggs)
