"""Quarantine analysis: rejections by rule and source file, and the fixes that would recover the most rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions import rules
from tillworks.functions.money import amount, line_revenue, total
from tillworks.operators.frames import Tables, union_with_label, union_all
from tillworks.operators.joins import flag_matches, lookup
from tillworks.operators.ranking import top_n_per_group
from tillworks.operators.sieve import sparse_lookup
from tillworks.plans.cleaning import (
    ACCEPTED,
    QUARANTINED,
    SUPERSEDED,
    deduplicate_rows,
    filter_rejected_or_duplicate_keys,
    validate_keys,
    build_quarantine,
    with_outcome,
)
from tillworks.rulebook import RETAIL, Dataset, RuleSet
from tillworks.storage.scratch import materialize, materialize_densely


def count_by_reason(quarantine_df: DataFrame) -> DataFrame:
    """Count quarantined rows per dataset, reason and column, including how many were rejected for that reason alone."""
    return (
        quarantine_df.selectExpr(
            "dataset", "size(reasons) = 1 AS is_only", "inline(reasons)"
        )
        .groupBy("dataset", "reason", F.col("column").alias("column_name"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_only").alias("only_reason_rows"),
        )
    )


def count_outcomes_by_source_file(
    raw: DataFrame, dataset: Dataset, validation_df: DataFrame
) -> DataFrame:
    """Count row outcomes per source file. For exact duplicates, the outcome is attributed to the retained row's file.

    Only rows with rejected or duplicate keys are evaluated individually; all other rows were accepted.
    """
    outcomes_df = with_outcome(
        raw, dataset, filter_rejected_or_duplicate_keys(validation_df)
    )
    received_df = outcomes_df.selectExpr(
        "source_file", "outcome IS NOT NULL AS is_traced"
    )
    return (
        union_all(
            [
                received_df,
                deduplicate_rows(outcomes_df, dataset).select("source_file", "outcome"),
            ]
        )
        .groupBy("source_file")
        .agg(
            F.expr("count(is_traced) AS row_count"),
            F.expr("count_if(is_traced) - count(outcome) AS collapsed"),
            F.expr(f"count_if(outcome = '{SUPERSEDED}') AS superseded"),
            F.expr(f"count_if(outcome = '{QUARANTINED}') AS quarantined"),
            F.expr(f"count_if(outcome = '{ACCEPTED}' OR NOT is_traced) AS accepted"),
        )
        .withColumn("reject_rate", F.expr("quarantined / row_count"))
    )


def duplicate_resolution(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Summarize how each duplicate trimmed key was resolved, with the source file of the retained row, if any."""
    duplicate_keys_df = validate_keys(raw, dataset, {}).filter("row_count > 1")
    return (
        deduplicate_rows(
            with_outcome(raw, dataset, duplicate_keys_df).filter(
                "contested IS NOT NULL"
            ),
            dataset,
        )
        .groupBy(F.col(dataset.key).alias("record_key"))
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(copies - 1) AS collapsed"),
            F.expr(f"count_if(outcome = '{SUPERSEDED}') AS superseded"),
            F.expr("count_if(contested) AS conflicting"),
            F.expr(
                f"min(source_file) FILTER (WHERE NOT contested AND outcome != '{SUPERSEDED}') AS winning_file"
            ),
        )
    )


def audit_sample(quarantine_df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample up to `size` keys per dataset and reason. Ordering by hash keeps the sample unbiased and deterministic."""
    stratum_cols = ["dataset", "reason"]
    population_df = materialize(
        quarantine_df.filter("record_key IS NOT NULL")
        .selectExpr("dataset", "explode(reasons.reason) AS reason", "record_key")
        .distinct()
    )
    sample_hash = F.xxhash64(F.lit(seed), *stratum_cols, "record_key")
    sample_df = top_n_per_group(
        population_df, "draw", [sample_hash, "record_key"], stratum_cols, size
    ).drop("draw")
    return sample_df.join(
        population_df.groupBy(*stratum_cols).agg(F.count("*").alias("stratum_size")),
        stratum_cols,
    )


def find_released_keys(
    quarantine_df: DataFrame,
    new_silver: Tables,
    updates: Tables,
    rule_set: RuleSet = RETAIL,
) -> DataFrame:
    """Return previously quarantined keys that are now in Silver, flagging those that were resent in `updates`."""
    former_reasons = rules.concat_matching_names(
        {
            reason: f"bool_or(array_contains(reasons.reason, '{reason}'))"
            for reason in sorted(rules.REASONS)
        }
    )
    quarantined_keys_df = materialize(
        quarantine_df.groupBy("dataset", "record_key").agg(
            F.count("*").alias("quarantined_rows"),
            F.expr(former_reasons).alias("former_reasons"),
        )
    )

    def find_released_in_dataset(dataset: Dataset) -> DataFrame:
        keys_df = quarantined_keys_df.filter(F.col("dataset") == dataset.name)
        silver_keys_df = new_silver[dataset.name].selectExpr(
            f"{dataset.key} AS record_key"
        )
        released_df = sparse_lookup(silver_keys_df, keys_df, "record_key").select(
            *keys_df.columns
        )
        resent_keys_df = updates[dataset.name].selectExpr(
            rules.trim_to_null(dataset.key)
        )
        return flag_matches(released_df, "record_key", resent_keys_df, "was_resent")

    return union_all(find_released_in_dataset(dataset) for dataset in rule_set)


def find_root_causes(extract: Tables) -> DataFrame:
    """Find rejected or missing parents that cause cascading rejections, and count the orders and items each blocks."""
    foreign_keys = [
        (dataset, field) for dataset in RETAIL for field in dataset.references
    ]
    foreign_key_cols = [field.name for _, field in foreign_keys]
    is_parent_dataset = F.col("dataset").isin(
        [field.refers_to for _, field in foreign_keys]
    )
    pruned_df = build_quarantine(extract, keep=foreign_key_cols).drop(
        "source_record", "source_file"
    )
    quarantine_df = materialize_densely(
        pruned_df.withColumn(
            "record_key", F.when(is_parent_dataset, F.col("record_key"))
        )
    )
    root_cols = ["root_dataset", "root_key"]

    directly_blocked_dfs = [
        quarantine_df.filter(f"dataset = '{dataset.name}'").selectExpr(
            f"'{field.refers_to}' AS root_dataset",
            f"{field.name} AS root_key",
            f"array_contains(reasons, named_struct('reason', '{rules.ORPHAN_REFERENCE}', 'column', '{field.name}')) "
            "AS is_absent",
            f"1L AS {dataset.name}",
        )
        for dataset, field in foreign_keys
    ]
    customer_orders_df = (
        quarantine_df.filter("dataset = 'orders'")
        .select("customer_id", "order_id")
        .distinct()
    )
    item_counts_df = (
        quarantine_df.filter("dataset = 'order_items'").groupBy("order_id").count()
    )
    indirectly_blocked_df = lookup(
        customer_orders_df, item_counts_df, "order_id"
    ).selectExpr(
        "'customers' AS root_dataset", "customer_id AS root_key", "count AS order_items"
    )
    invalid_df = quarantine_df.filter(
        F.arrays_overlap("reasons.reason", F.lit(list(rules.NON_REFERENTIAL_REASONS)))
    ).selectExpr(
        "dataset AS root_dataset", "record_key AS root_key", "true AS is_rejected"
    )
    return (
        union_all([*directly_blocked_dfs, indirectly_blocked_df, invalid_df])
        .filter("root_key IS NOT NULL")
        .groupBy(*root_cols)
        .agg(
            F.when(F.bool_or("is_rejected"), "rejected")
            .when(F.bool_or("is_absent"), "absent")
            .alias("root_state"),
            F.expr("coalesce(sum(orders), 0) AS blocked_orders"),
            F.expr("coalesce(sum(order_items), 0) AS blocked_items"),
        )
        .filter("root_state IS NOT NULL AND blocked_orders + blocked_items > 0")
    )


def find_orders_with_rejected_items(
    qualifying_orders: DataFrame, accepted_items: DataFrame, rejected_items: DataFrame
) -> DataFrame:
    """Return qualifying orders with quarantined items, their accepted revenue and the value of priced rejected items."""
    is_accepted = F.col("is_kept")
    is_rejected = ~F.col("is_kept")
    is_priced_reject = is_rejected & F.expr("quantity > 0 AND unit_price > 0")
    return (
        union_with_label(
            {
                True: accepted_items,
                False: rejected_items.select(*accepted_items.columns),
            },
            "is_kept",
        )
        .groupBy("order_id")
        .agg(
            F.count_if(is_accepted).alias("kept_items"),
            F.sum(F.when(is_accepted, line_revenue())).alias("revenue"),
            F.count_if(is_rejected).alias("lost_rows"),
            F.count_if(is_priced_reject).alias("priced_rows"),
            F.sum(F.when(is_priced_reject, line_revenue())).alias("lost_value"),
        )
        .filter("lost_rows > 0")
        .join(qualifying_orders.select("order_id"), "order_id")
        .withColumns({"revenue": amount("revenue"), "lost_value": total("lost_value")})
    )
