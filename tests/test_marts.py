from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests.records import (
    row_multiset,
    make_customer,
    extract,
    item,
    make_order,
    make_product,
    values,
)
from tillworks.concurrency import run_concurrently
from tillworks.plans import marts, reports
from tillworks.plans.sales import Sales
from tillworks.storage.scratch import materialize

FIRST, SECOND = date(2025, 2, 1), date(2025, 3, 2)


@pytest.fixture(scope="module")
def sales(spark):
    """Build sales from three qualifying orders (one whose only item is rejected) and one cancelled order."""
    tables = extract(
        spark,
        customers=[
            make_customer("C10"),
            make_customer("C2", country=None),
            make_customer("C3"),
        ],
        products=[
            make_product("P10"),
            make_product("P2", is_active="false"),
            make_product("P3"),
        ],
        orders=[
            make_order("O1", "C10"),
            make_order("O2", "C2", status="shipped"),
            make_order("O3", "C2", order_date=str(SECOND), channel="store"),
            make_order("O4", "C3", status="cancelled"),
        ],
        order_items=[
            item("I1", "O1", "P2", quantity="2", unit_price="3.00"),
            item("I2", "O1", "P2", unit_price="1.01"),
            item("I3", "O2", "P10", unit_price="7.01"),
            item("I4", "O3", "P9"),
            item("I5", "O4", "P3"),
        ],
    )
    return Sales.of_extract(tables)


@pytest.fixture(scope="module")
def gold(spark, sales):
    plans = marts.build_marts(sales, sales.order_totals())
    return run_concurrently(spark, lambda name: materialize(plans[name]), plans)


def test_daily_sales_counts_orders_without_items(gold):
    expected = [
        (FIRST, "web", 2, 4, Decimal("14.02"), Decimal("7.01")),
        (SECOND, "store", 1, 0, 0, 0),
    ]
    assert row_multiset(gold["daily_sales"]) == Counter(expected)


def test_product_sales_counts_distinct_orders_and_uses_price_paid(gold):
    expected = [
        ("P2", 1, 3, Decimal("7.01")),
        ("P10", 1, 1, Decimal("7.01")),
        ("P3", 0, 0, 0),
    ]
    assert row_multiset(
        gold["product_sales"], "product_id", "order_count", "units", "revenue"
    ) == Counter(expected)


def test_avg_order_value_rounds_half_up_and_is_null_without_orders(gold):
    columns = (
        "customer_id",
        "order_count",
        "avg_order_value",
        "first_order_date",
        "last_order_date",
    )
    assert row_multiset(gold["customer_summary"], *columns) == Counter(
        [
            ("C10", 1, Decimal("7.01"), FIRST, FIRST),
            ("C2", 2, Decimal("3.51"), FIRST, SECOND),
            ("C3", 0, None, None, None),
        ]
    )


@pytest.mark.parametrize("mart", marts.MARTS, ids=lambda mart: mart.name)
def test_marts_match_declared_schema(gold, mart):
    assert gold[mart.name].dtypes == [(field.name, field.type) for field in mart.fields]


def test_kpi_average_is_computed_over_orders_not_days(gold):
    (row,) = reports.kpis(gold["daily_sales"], gold["customer_summary"]).collect()
    assert row == (Decimal("14.02"), 3, 4, Decimal("4.67"), 2)


def test_reports_are_sorted_with_ties_broken_lexicographically_by_id(gold):
    products_df = gold["product_sales"]
    customers_df = gold["customer_summary"]
    assert [row[:2] for row in reports.top_products(products_df).collect()] == [
        (1, "P10"),
        (2, "P2"),
    ]
    assert [row[:2] for row in reports.top_customers(customers_df).collect()] == [
        (1, "C10"),
        (2, "C2"),
    ]
    assert values(reports.unsold_products(products_df), "product_id") == ["P3"]
    assert values(reports.inactive_customers(customers_df), "customer_id") == ["C3"]
    assert values(reports.revenue_trend(gold["daily_sales"]), "month") == [
        date(2025, 2, 1),
        date(2025, 3, 1),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_overflow_raises(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    tables = extract(
        session,
        order_items=[item("I1", quantity="2000000000", unit_price="99999999.99")],
    )
    with pytest.raises(SparkRuntimeException, match="too large"):
        marts.daily_sales(Sales.of_extract(tables)).collect()
