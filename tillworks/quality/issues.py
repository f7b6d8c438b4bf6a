"""Validate a catalog of reported data quality issues against the raw records.

An issue specifies a `dataset`, a `row_key`, a `column_name` and a `category`. Keys are compared without
trimming, and a null `row_key` matches rows whose key is null or an empty string.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions import rules
from tillworks.operators.frames import Tables, union_with_label
from tillworks.operators.joins import lookup
from tillworks.quality.keys import with_reference_flags
from tillworks.rulebook import RETAIL, Dataset, Field, RuleSet


def _covered_keys(issues: DataFrame, dataset: Dataset) -> DataFrame:
    """Map each `row_key` reported for the dataset to the raw key values it matches (`covers`)."""
    return (
        issues.filter(F.col("dataset") == dataset.name)
        .select("row_key")
        .distinct()
        .selectExpr(
            "row_key",
            "explode(if(row_key IS NULL, array(NULL, ''), array(row_key))) AS covers",
        )
    )


def _filter_nonempty_keys(extract: Tables, rule_set: RuleSet) -> dict[str, DataFrame]:
    return {
        dataset.name: extract[dataset.name].filter(f"{dataset.key} != ''")
        for dataset in rule_set
    }


def _matching_categories_sql(dataset: Dataset, field: Field) -> str:
    """Build a per-key SQL aggregate that lists the issue categories that apply to the field."""
    violation = rules.value_violation_expr(field, rules.trim_to_null(field.name))
    checks = {
        "null_key": f"every(coalesce({field.name}, '') = '')",
        "exact_duplicate": f"count(*) > 1 AND NOT ({' OR '.join(map(rules.varies, dataset.columns))})",
        "changed_record": rules.varies(field.name),
        "malformed_value": f"every({violation} <=> '{rules.MALFORMED_VALUE}')",
        "invalid_value": f"every({violation} <=> '{rules.INVALID_VALUE}')",
        "orphan_reference": (
            f"NOT bool_or({field.name}_found)" if field.refers_to else "false"
        ),
    }
    return (
        "array("
        + ", ".join(
            f"if({check}, '{category}', NULL)" for category, check in checks.items()
        )
        + ")"
    )


def verify_issues(
    issues: DataFrame, extract: Tables, rule_set: RuleSet = RETAIL
) -> DataFrame:
    """Return the number of rows that match each issue and whether they confirm it.

    Rows are aggregated once per key for all columns and categories, which avoids join fan-out when
    a key has both many issues and many rows.
    """
    parents = _filter_nonempty_keys(extract, rule_set)

    def check_reported_keys(dataset: Dataset) -> DataFrame:
        reported_df = lookup(
            extract[dataset.name],
            _covered_keys(issues, dataset),
            {dataset.key: "covers"},
            null_safe=True,
        )
        map_entries = ", ".join(
            f"'{field.name}', {_matching_categories_sql(dataset, field)}"
            for field in dataset.fields
        )
        return (
            with_reference_flags(reported_df, dataset, parents, rule_set)
            .groupBy("row_key")
            .agg(
                F.count("*").alias("matched_rows"),
                F.expr(f"map({map_entries}) AS true_claims"),
            )
        )

    results_df = union_with_label(
        {dataset.name: check_reported_keys(dataset) for dataset in rule_set}, "dataset"
    )
    return lookup(
        issues, results_df, ["dataset", "row_key"], "left", null_safe=True
    ).selectExpr(
        "issue_id",
        "coalesce(matched_rows, 0) AS matched_rows",
        "array_contains(true_claims[column_name], category) IS TRUE AS confirmed",
    )


def summarize_unreported_issues(
    issues: DataFrame, extract: Tables, rule_set: RuleSet = RETAIL
) -> DataFrame:
    """Count each dataset's rows that match no reported issue, in total and by type of problem."""
    parents = _filter_nonempty_keys(extract, rule_set)

    def summarize_dataset(dataset: Dataset) -> DataFrame:
        reported_keys_df = _covered_keys(issues, dataset).select("covers")
        unreported_df = lookup(
            extract[dataset.name],
            reported_keys_df,
            {dataset.key: "covers"},
            "left_anti",
            null_safe=True,
        )
        amount_checks = [
            rules.is_valid(field, rules.trim_to_null(field.name))
            for field in dataset.fields
            if field.positive
        ]
        has_key = f"coalesce({dataset.key}, '') != ''"
        metrics = {
            "unlisted_rows": "copies",
            "empty_keys": f"if({has_key}, 0, copies)",
            "repeated_keys": f"if({has_key} AND copies > 1, copies, 0)",
            "bad_amounts": "bad_amounts",
            "broken_references": "broken_references",
        }
        return (
            with_reference_flags(unreported_df, dataset, parents, rule_set)
            .groupBy(dataset.key)
            .agg(
                F.expr("count(*) AS copies"),
                F.expr(
                    f"count_if(NOT ({' AND '.join(amount_checks) or 'true'})) AS bad_amounts"
                ),
                F.expr("count_if(unresolved) AS broken_references"),
            )
            .selectExpr(
                *(
                    f"coalesce(sum({expr}), 0) AS {name}"
                    for name, expr in metrics.items()
                )
            )
        )

    return union_with_label(
        {dataset.name: summarize_dataset(dataset) for dataset in rule_set}, "dataset"
    )
