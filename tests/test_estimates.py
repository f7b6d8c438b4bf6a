"""Validate sketch-based estimates and samples against exact results."""

from collections import Counter

import pytest

from tests.comparing import data_dir, run_duckdb_sql
from tests.records import row_multiset, values
from tillworks.analytics.queries import (
    approx_active_customers,
    approx_order_value_quantiles,
)
from tillworks.definitions import load_sql_definitions
from tillworks.quality.queries import approx_column_profile, quarantine_audit_sample
from tillworks.quality.rejections import audit_sample


@pytest.fixture(params=["messy", "sample"])
def folder(request, messy_dir):
    return messy_dir if request.param == "messy" else data_dir("sf0.01")


def get_exact_rows(name, folder):
    return [
        tuple(row.values())
        for row in run_duckdb_sql(load_sql_definitions()[name], folder).to_pylist()
    ]


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (approx_active_customers, "exact_active_customers"),
        (approx_column_profile, "exact_column_profile"),
    ],
)
def test_distinct_counts_are_within_tolerance_and_other_columns_are_exact(
    usual_spark, folder, query, definition
):
    estimated = {
        tuple(row[:-1]): row[-1] for row in query(usual_spark, folder).collect()
    }
    assert estimated == pytest.approx(
        {row[:-1]: row[-1] for row in get_exact_rows(definition, folder)},
        rel=0.05,
        abs=2,
    )


def test_audit_sample_draws_expected_row_count_from_each_stratum(usual_spark, folder):
    population = get_exact_rows("quarantine_strata", folder)
    sample = row_multiset(quarantine_audit_sample(usual_spark, folder))
    assert sample <= Counter(population)
    assert Counter(row[:2] for row in sample) == {
        row[:2]: min(row[3], 100) for row in population
    }


def test_audit_sample_is_uniform_and_independent_of_row_order(spark):
    reasons_expr = "array(struct('missing_value' AS reason)) AS reasons"
    rejected_df = spark.range(10_000, 20_000).selectExpr(
        "'orders' AS dataset", "string(id) AS record_key", reasons_expr
    )
    keys, repartitioned_keys = (
        sorted(values(audit_sample(df, 100), "record_key"))
        for df in (rejected_df, rejected_df.repartition(5))
    )
    assert keys == repartitioned_keys
    assert 35 <= sum(key < "15000" for key in keys) <= 65
