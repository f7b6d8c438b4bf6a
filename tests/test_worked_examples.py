"""Test queries against hand-calculated results for two small datasets that cover the boundary cases."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest

from tests import messy_shop
from tests.records import make_customer, frame, item, make_order, make_product
from tillworks.analytics.trends import detect_weekday_outliers
from tillworks.directory import discover_queries
from tillworks.rulebook import RETAIL

QUERIES = discover_queries()
NO_UPDATES = {
    name: []
    for name in (
        "customer_updates",
        "product_updates",
        "order_updates",
        "order_item_updates",
    )
}


def make_sale(
    order_id,
    customer_id,
    order_date,
    delay=timedelta(days=1, microseconds=-1),
    **overrides,
):
    """Build an order record, received by default in the last microsecond of its order date."""
    received_at = datetime.fromisoformat(f"{order_date}T00:00Z") + delay
    return make_order(
        order_id,
        customer_id,
        order_date=order_date,
        received_at=received_at,
        **overrides,
    )


CLEAN_TABLES = {
    "raw_customers": [
        make_customer("C1", country="DE"),
        make_customer("C1", country="CH", updated_at="2025-02-10T12:00:00"),
        make_customer("C2", country=None),
        make_customer("C3"),
    ],
    "raw_products": [
        make_product("P1"),
        make_product("P2", product_name="Spade", category="Garden", unit_price="10"),
    ],
    "raw_orders": [
        make_sale("O1", "C1", "2024-12-31"),
        make_sale("O2", "C1", "2025-01-06", timedelta(days=1)),
        make_sale("O2", "C1", "2025-01-06", timedelta(days=30)),
        make_sale("O3", "C2", "2025-01-07", status="shipped"),
        make_sale("O4", "C1", "2025-02-10", channel="store"),
        make_sale("O5", "C2", "2026-01-15"),
        make_sale("O6", "C3", "2025-01-06", status="cancelled"),
        make_sale("O7", "C2", "2026-07-01", timedelta(days=-2), channel="mobile"),
    ],
    "raw_order_items": [
        item("I1", "O1", "P1", unit_price="20"),
        item("I2", "O2", "P1", quantity="2"),
        item("I3", "O2", "P2", quantity="2"),
        item("I4", "O3", "P1", unit_price="20"),
        item("I5", "O3", "P2"),
        item("I6", "O5", "P2", quantity="14"),
        item("I7", "O6", "P2"),
    ],
    "customer_updates": [
        make_customer("C1", country="FR", updated_at="2025-01-20T00:00:00", batch_id=1),
        *(
            make_customer(
                "C3", country=country, updated_at="2025-03-01T00:00:00", batch_id=1
            )
            for country in ("AT", "IT")
        ),
    ],
}
EXPECTED_CUBE = [
    ((), None, None, 4, 21, 230),
    (("country",), "CH", None, 2, 5, 60),
    (("country",), None, None, 2, 16, 170),
    (("category",), None, "Kitchen", 3, 4, 60),
    (("category",), None, "Garden", 3, 17, 170),
    (("country", "category"), "CH", "Kitchen", 2, 3, 40),
    (("country", "category"), "CH", "Garden", 1, 2, 20),
    (("country", "category"), None, "Kitchen", 1, 1, 20),
    (("country", "category"), None, "Garden", 2, 15, 150),
]
EXPECTED_CLEAN_RESULTS = {
    "revenue_growth": [
        (date(2024, 12, 1), "web", 20, 0, 0, None, None, 1),
        (date(2025, 1, 1), "web", 70, 20, 0, 2.5, None, 1),
        (date(2025, 2, 1), "store", 0, 0, 0, None, None, None),
        (date(2026, 1, 1), "web", 140, 0, 70, None, 1, 1),
        (date(2026, 7, 1), "mobile", 0, 0, 0, None, None, None),
    ],
    "rolling_revenue": [
        (date(2024, 12, 31), "web", 20, 20, 20, 20),
        (date(2025, 1, 6), "web", 40, 60, 60, 40),
        (date(2025, 1, 7), "web", 30, 70, 90, 70),
        (date(2025, 2, 10), "store", 0, 0, 0, 0),
        (date(2026, 1, 15), "web", 140, 140, 140, 140),
        (date(2026, 7, 1), "mobile", 0, 0, 0, 0),
    ],
    "late_order_report": [
        ("web", 0, 4, 0.8),
        ("web", 1, 1, 1),
        ("store", 0, 1, 1),
        ("mobile", -2, 1, 1),
    ],
    "sales_cube": [
        (",".join(dims + extra_dims), country, category, channel, *metrics)
        for dims, country, category, *metrics in EXPECTED_CUBE
        for extra_dims, channel in (((), None), (("channel",), "web"))
    ],
    "price_realisation": [
        ("P1", 20, 10, 10, 20, 4, 2, 60, 20),
        ("P2", 10, 10, 10, 10, 17, 0, 170, 0),
    ],
    "price_elasticity": [("Kitchen", 3, -1, 0), ("Garden", 3, None, None)],
    "customer_rfm": [("C1", 506, 3, 60, 1, 3, 1), ("C2", 167, 2, 170, 3, 1, 3)],
    "cohort_retention": [
        *(
            (date(2024, 12, 1), months, 1, 1, revenue, 1)
            for months, revenue in ((0, 20), (1, 40), (2, 0))
        ),
        *(
            (date(2025, 1, 1), months, 1, 1, revenue, 1)
            for months, revenue in ((0, 30), (12, 140), (18, 0))
        ),
    ],
    "revenue_by_country_as_of": [
        (date(2024, 12, 1), "DE", 1, 20, 1),
        (date(2025, 1, 1), "DE", 1, 40, 1),
        (date(2025, 1, 1), None, 1, 30, 0),
        (date(2025, 2, 1), "CH", 1, 0, 0),
        (date(2026, 1, 1), None, 1, 140, 0),
        (date(2026, 7, 1), None, 1, 0, 0),
    ],
}

ISSUES = [
    ("products", None, "product_id", "null_key"),
    ("order_items", "I3", "quantity", "changed_record"),
    ("order_items", "I3", "quantity", "malformed_value"),
    ("customers", "C1", "email", "exact_duplicate"),
    ("returns", "C1", "email", "null_key"),
]
DIRTY_TABLES = {
    "raw_customers": [
        make_customer("C1"),
        make_customer(" C1", source_file="b"),
        make_customer("C2", email=None),
    ],
    "raw_products": [make_product("P1"), make_product(None)],
    "raw_orders": [make_order("O1"), make_order("O2", "C2"), make_order("O3", "C9")],
    "raw_order_items": [
        item("I1"),
        item("I2", "O2"),
        item("I3", quantity="2"),
        item("I3", quantity="x"),
        item("I4", " O1"),
        item("I5", "O3"),
    ],
    "customer_updates": [
        make_customer("C2", updated_at="2025-02-01T00:00:00", batch_id=1)
    ],
    "order_item_updates": [
        item("I1", batch_id=10),
        item("I1", batch_id=10),
        item(None, batch_id=9),
    ],
    "known_issues": [
        dict(
            zip(
                ("issue_id", "dataset", "row_key", "column_name", "category"),
                (issue_id, *issue),
                strict=True,
            )
        )
        for issue_id, issue in enumerate(ISSUES, start=1)
    ],
}
ARRIVAL_TIME = datetime(2031, 5, 5, tzinfo=UTC)
EXPECTED_DIRTY_RESULTS = {
    "known_issue_check": [
        (1, 1, True),
        (2, 2, True),
        (3, 2, False),
        (4, 1, False),
        (5, 0, False),
    ],
    "undocumented_issues": [
        ("customers", 2, 0, 0, 0, 0),
        ("products", 1, 0, 0, 0, 0),
        ("orders", 3, 0, 0, 0, 1),
        ("order_items", 4, 0, 0, 0, 1),
    ],
    "orphan_rows": [
        ("orders", "O3", "customer_id", "C9", False),
        ("order_items", "I4", "order_id", " O1", True),
    ],
    "duplicate_keys": [("order_items", "I3", 2, 2, "quantity")],
    "key_profile": [
        ("bronze", "customers", 3, 3, 3, 0, True),
        ("bronze", "products", 2, 1, 1, 0, False),
        ("bronze", "orders", 3, 3, 3, 1, False),
        ("bronze", "order_items", 6, 6, 5, 1, False),
        *(
            ("silver", name, rows, rows, rows, 0, True)
            for name, rows in zip(RETAIL.names, (1, 1, 1, 2), strict=True)
        ),
    ],
    "quarantine_root_causes": [
        ("customers", "C2", "rejected", 1, 1),
        ("customers", "C9", "absent", 1, 1),
    ],
    "orders_with_lost_items": [("O1", 2, 20, 2, 1, 20)],
    "source_file_quality": [
        ("customers", "a", 2, 1, 0, 1, 0, 0.5),
        ("customers", "b", 1, 0, 0, 0, 1, 0),
        ("products", "a", 2, 0, 0, 1, 1, 0.5),
        ("orders", "a", 3, 0, 0, 2, 1, 0.666667),
        ("order_items", "a", 6, 0, 0, 4, 2, 0.666667),
    ],
    "arrival_volume_outliers": [
        (ARRIVAL_TIME.date(), name, rows, 0, "unknown")
        for name, rows in zip(RETAIL.names, (3, 2, 3, 6), strict=True)
    ],
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    def write_tables(tables):
        default_metadata = {"source_file": "a", "received_at": ARRIVAL_TIME}
        with_defaults = {
            name: [default_metadata | row for row in rows]
            for name, rows in (NO_UPDATES | tables).items()
        }
        return messy_shop.write(with_defaults, tmp_path_factory.mktemp("worked"))

    return {"clean": write_tables(CLEAN_TABLES), "dirty": write_tables(DIRTY_TABLES)}


@pytest.mark.parametrize("name", EXPECTED_CLEAN_RESULTS | EXPECTED_DIRTY_RESULTS)
def test_query_returns_expected_rows(spark, folders, name):
    rows = QUERIES[name](
        spark, folders["clean" if name in EXPECTED_CLEAN_RESULTS else "dirty"]
    ).collect()
    rounded = (
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in rows
    )
    assert Counter(rounded) == Counter(
        (EXPECTED_CLEAN_RESULTS | EXPECTED_DIRTY_RESULTS)[name]
    )


def test_exactly_twice_and_half_the_baseline_are_outliers(spark):
    mondays = [date(2025, 1, 6) + timedelta(weeks=week) for week in range(9)]
    rows = [(day, "web", count) for day, count in zip(mondays, [4, 4, 4, 4, 8, 2, 3])]
    actual = sorted(
        detect_weekday_outliers(
            frame(spark, rows, "day date, channel string, n bigint"), mondays[-1]
        ).collect()
    )
    expected = [(4, 0, "unknown")] * 4 + [
        (8, 4, "high"),
        (2, 4, "low"),
        (3, 4, "normal"),
        (0, 4, "low"),
    ]
    assert [row[2:] for row in actual] == expected
