"""A key spread across many input partitions is shuffled once per core, not once per partition."""

import pytest

from tests.records import row_multiset
from tillworks.plans import cleaning, marts
from tillworks.plans.sales import Sales
from tillworks.rulebook import ORDER_ITEMS
from tillworks.storage.scratch import materialize

SPLITS, KEYS, ROWS = 6, 5, 1200


@pytest.fixture
def shop(spark):
    """Build synthetic sales data in which every partition references every product and customer."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.shuffle.partitions": str(SPLITS),
    }.items():
        session.conf.set(name, value)
    dimension_df = session.range(KEYS)
    fact_df = session.range(0, ROWS, 1, SPLITS)
    customer_expr = f"'C' || id % {KEYS} AS customer_id"
    product_expr = f"'P' || id % {KEYS} AS product_id"
    order_expr = "'O' || id AS order_id"
    amount_exprs = ["2 AS quantity", "cast(1.5 AS decimal(10,2)) AS unit_price"]
    return Sales(
        dimension_df.selectExpr(
            customer_expr,
            *(
                f"'x' AS {name}"
                for name in ("first_name", "last_name", "email", "country")
            ),
        ),
        dimension_df.selectExpr(
            product_expr, "'x' AS product_name", "'x' AS category", "true AS is_active"
        ),
        fact_df.selectExpr(
            order_expr,
            customer_expr,
            "date'2025-01-01' AS order_date",
            "'shipped' AS status",
            "'web' AS channel",
        ),
        fact_df.selectExpr(
            "'I' || id AS order_item_id", order_expr, product_expr, *amount_exprs
        ),
        references_hold=True,
    )


def measure_max_shuffle_rows(df, key):
    """Execute the DataFrame and return the maximum number of records written by any shuffle on `key`."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    record_counts = []
    while nodes:
        node = nodes.pop()
        if (
            node.nodeName() == "Exchange"
            and f"hashpartitioning({key}#" in node.outputPartitioning().toString()
        ):
            record_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes += map(node.children().apply, range(node.children().size()))
    return max(record_counts)


@pytest.mark.parametrize(
    ("name", "key"),
    [("product_sales", "product_id"), ("customer_summary", "customer_id")],
)
def test_mart_shuffles_one_partial_aggregate_per_key_and_core(
    spark, sifted, shop, name, key
):
    mart_df = marts.build_marts_with_materialized_totals(shop)[name]
    assert row_multiset(mart_df, "order_count", "revenue") == {(240, 720): KEYS}
    assert (
        measure_max_shuffle_rows(mart_df, key)
        == KEYS * spark.sparkContext.defaultParallelism
    )


def test_foreign_key_check_shuffles_each_value_once_per_core(
    spark, sifted, shop, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        cleaning,
        "materialize_densely",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    raw_df = shop.order_items.selectExpr(
        *(f"string({name}) AS {name}" for name in ORDER_ITEMS.columns)
    )
    products_df = shop.products.filter("product_id != 'P0'").selectExpr(
        "product_id", "product_id != 'P1' AS accepted"
    )
    cleaning.prefilter_rows(raw_df, ORDER_ITEMS, {"products": products_df})
    (invalid_references_df,) = (df for df in captured_dfs if "_absent" in df.columns)
    assert (
        measure_max_shuffle_rows(invalid_references_df, "product_id")
        == KEYS * spark.sparkContext.defaultParallelism
    )
    assert row_multiset(invalid_references_df) == {("P0", True): 1, ("P1", False): 1}
