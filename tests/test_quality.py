"""The checks that no SQL definition covers. The misspelled values are made up for the tests."""

import pytest

from tests.records import make_customer, item, make_order, make_product, make_raw_df
from tillworks.quality.repairs import suggestions
from tillworks.rulebook import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS


@pytest.mark.parametrize(
    ("dataset", "record", "expected"),
    [
        (
            ORDERS,
            make_order("O1"),
            {
                "status": {
                    "SHIPPED": "shipped",
                    "\tshipped\u00a0": "shipped",
                    "canceled": "cancelled",
                    "lost": None,
                },
                "order_date": {
                    "2025-6-7": "2025-06-07",
                    "20250811": "2025-08-11",
                    "2025-05-12T08:00:00": "2025-05-12",
                    "2025-02-30": None,
                    "03/04/2025": None,
                },
            },
        ),
        (
            ORDER_ITEMS,
            item("I1"),
            {
                "quantity": {
                    "2.0": "2",
                    "1.000": None,
                    "1.5": None,
                    "0.0": None,
                    "-1": None,
                },
                "unit_price": {
                    "12,50": "12.50",
                    "$8.40": "8.40",
                    "1 299.00": "1299.00",
                    "1,299": None,
                    "0,00": None,
                },
            },
        ),
        (
            PRODUCTS,
            make_product("P1"),
            {"is_active": {"yes": "true", "0": "false", "maybe": None}},
        ),
        (
            CUSTOMERS,
            make_customer("C1"),
            {
                "updated_at": {
                    "2025-03-09 10:15:00.25Z": "2025-03-09T10:15:00",
                    "2025-03-09T10:15:00+02:00": None,
                }
            },
        ),
    ],
    ids=["orders", "order_items", "products", "customers"],
)
def test_suggests_repairs_only_for_unambiguous_values(spark, dataset, record, expected):
    rows = [
        record,
        *(
            record | {column: raw_value}
            for column in expected
            for raw_value in expected[column]
        ),
    ] * 2
    actual_rows = suggestions(
        make_raw_df(spark, dataset, rows, ", received_at timestamp"), dataset
    ).collect()
    expected_rows = [
        (column, raw_value, fix, 2)
        for column in expected
        for raw_value, fix in expected[column].items()
        if fix
    ]
    assert sorted(actual_rows) == sorted(expected_rows)
