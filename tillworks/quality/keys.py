"""Primary key and referential integrity checks. Values are compared as is unless stated otherwise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.rules import concat_matching_names, trim_to_null, varies
from tillworks.operators.frames import Tables, union_with_label, union_all
from tillworks.operators.joins import flag_matches, lookup
from tillworks.operators.sieve import (
    is_large,
    split_by_bloom_filter,
    find_unmatched_values,
)
from tillworks.rulebook import RETAIL, Dataset, Field, RuleSet


def with_reference_flags(
    rows: DataFrame, dataset: Dataset, parents: Tables, rule_set: RuleSet = RETAIL
) -> DataFrame:
    """Add a `<column>_found` flag per foreign key, and `unresolved`, true if any is null or missing from its parent."""
    parent_keys = {
        field.name: parents[field.refers_to].select(rule_set[field.refers_to].key)
        for field in dataset.references
    }
    resolved_dfs = []
    if parent_keys and is_large(rows):
        rows, matched_df = split_by_bloom_filter(
            rows,
            {
                name: find_unmatched_values(rows, name, keys_df)
                for name, keys_df in parent_keys.items()
            },
        )
        resolved_dfs.append(
            matched_df.withColumns(
                {f"{name}_found": F.lit(True) for name in parent_keys}
            )
        )
    for name, keys_df in parent_keys.items():
        rows = flag_matches(rows, name, keys_df, f"{name}_found")
    unresolved_sql = " OR ".join(
        f"NOT {field.name}_found" for field in dataset.references
    )
    return union_all([rows, *resolved_dfs]).withColumn(
        "unresolved", F.expr(unresolved_sql or "false")
    )


def duplicate_keys(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return duplicate keys and the columns in which their rows differ. Nulls are grouped as a single key."""
    duplicate_keys_df = (
        raw.groupBy(dataset.key).count().filter("count > 1").select(dataset.key)
    )
    return (
        lookup(raw, duplicate_keys_df, dataset.key, "left_semi", null_safe=True)
        .groupBy(*dataset.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(F.col(dataset.key).alias("record_key"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.expr(
                concat_matching_names(
                    {name: varies(name) for name in dataset.columns[1:]}
                )
            ).alias("differing_columns"),
        )
    )


def check_key_integrity(tables: Tables, rule_set: RuleSet = RETAIL) -> DataFrame:
    """Report per table whether primary keys are non-null and unique, and foreign keys resolve within `tables`."""

    def compute_key_metrics(dataset: Dataset) -> DataFrame:
        return with_reference_flags(
            tables[dataset.name], dataset, tables, rule_set
        ).agg(
            F.count("*").alias("row_count"),
            F.count(dataset.key).alias("filled_keys"),
            F.countDistinct(dataset.key).alias("distinct_keys"),
            F.count_if("unresolved").alias("unresolved_rows"),
        )

    is_intact = F.expr(
        "row_count = filled_keys AND filled_keys = distinct_keys AND unresolved_rows = 0"
    )
    return union_with_label(
        {dataset.name: compute_key_metrics(dataset) for dataset in rule_set}, "dataset"
    ).withColumn("is_intact", is_intact)


def find_orphans(tables: Tables, rule_set: RuleSet = RETAIL) -> DataFrame:
    """Return one row per record and unmatched foreign key, flagging those that would match after trimming."""

    def find_column_orphans(dataset: Dataset, foreign_key: Field) -> DataFrame:
        parent_key = rule_set[foreign_key.refers_to].key
        parent_df = tables[foreign_key.refers_to].select(parent_key)
        child_df = tables[dataset.name].selectExpr(
            f"'{dataset.name}' AS dataset",
            f"{dataset.key} AS record_key",
            f"'{foreign_key.name}' AS column_name",
            f"{foreign_key.name} AS reference_value",
        )
        orphans_df = lookup(
            child_df, parent_df.distinct(), {"reference_value": parent_key}, "left_anti"
        )
        return flag_matches(
            orphans_df,
            trim_to_null("reference_value"),
            parent_df.selectExpr(trim_to_null(parent_key)),
            "resolves_when_trimmed",
        )

    return union_all(
        find_column_orphans(dataset, foreign_key)
        for dataset in rule_set
        for foreign_key in dataset.references
    )


def find_hot_keys(
    tables: Tables, share: float, rule_set: RuleSet = RETAIL
) -> DataFrame:
    """Return the trimmed values that account for at least `share` of a foreign key column's non-null values.

    A Misra-Gries sketch yields at most `2 / share` candidates with no false negatives. A second scan counts
    the candidates and puts all other values in one group, so the full column is never shuffled.
    """

    def count_candidates(dataset: Dataset, foreign_key: Field) -> DataFrame:
        values_df = (
            tables[dataset.name]
            .selectExpr(f"{trim_to_null(foreign_key.name)} AS value")
            .dropna()
        )
        candidates_df = values_df.freqItems(["value"], share / 2).select(
            F.explode("value_freqItems").alias("key_value")
        )
        return (
            values_df.join(
                F.broadcast(candidates_df), F.expr("value = key_value"), "left"
            )
            .groupBy(
                F.lit(dataset.name).alias("dataset"),
                F.lit(foreign_key.name).alias("column_name"),
                "key_value",
            )
            .agg(F.count("*").alias("estimated_rows"))
        )

    return (
        union_all(
            count_candidates(dataset, foreign_key)
            for dataset in rule_set
            for foreign_key in dataset.references
        )
        .withColumn(
            "total_rows",
            F.sum("estimated_rows").over(Window.partitionBy("dataset", "column_name")),
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("estimated_rows") / F.col("total_rows") >= share)
        )
    )
