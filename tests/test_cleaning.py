from collections import Counter

import pytest

from tests.records import (
    make_customer,
    extract,
    item,
    make_order,
    make_product,
    make_raw_df,
    values,
)
from tillworks.plans import cleaning
from tillworks.rulebook import CUSTOMERS, PRODUCTS, Dataset, Field, RuleSet

JANUARY = "2025-01-01T00:00:00"
FEBRUARY = "2025-02-01T00:00:00"
CONFLICT_REASON = "conflicting_duplicate:customer_id"


def count_rejections(quarantine_df):
    return Counter(
        (
            row.record_key,
            " ".join(f"{entry.reason}:{entry.column}" for entry in row.reasons),
        )
        for row in quarantine_df.collect()
    )


def version(updated_at, city, **overrides):
    return make_customer("C1", updated_at=updated_at, city=city, **overrides)


@pytest.mark.parametrize(
    ("rows", "cities", "reasons"),
    [
        pytest.param(
            [version(JANUARY, None), version(JANUARY, " ")],
            [None],
            [],
            id="copies collapse",
        ),
        pytest.param(
            [version(FEBRUARY, "Chur"), version(JANUARY, "Bern")],
            ["Chur"],
            [],
            id="the latest wins",
        ),
        pytest.param(
            [
                version(JANUARY, "Aarau"),
                version(JANUARY, "Bern", email=None),
                version(FEBRUARY, "Chur"),
            ],
            ["Chur"],
            [],
            id="older versions may tie or be invalid",
        ),
        pytest.param(
            [version(JANUARY, "Bern"), version(FEBRUARY, "Chur", email=None)],
            [],
            ["missing_value:email"],
            id="an older version never stands in",
        ),
        pytest.param(
            [
                version(JANUARY, "Aarau"),
                version(FEBRUARY, "Bern"),
                version(FEBRUARY, "Chur"),
            ],
            [],
            [CONFLICT_REASON] * 3,
            id="a tie at the top rejects all",
        ),
        pytest.param(
            [version(FEBRUARY, "Bern"), version("soon", "Bern")],
            [],
            [CONFLICT_REASON, f"{CONFLICT_REASON} malformed_value:updated_at"],
            id="an unreadable version rejects all",
        ),
    ],
)
def test_deduplicates_customer_versions(spark, rows, cities, reasons):
    tables = {"customers": make_raw_df(spark, CUSTOMERS, rows)}
    rule_set = RuleSet(CUSTOMERS)
    assert (
        values(cleaning.build_silver_tables(tables, rule_set)["customers"], "city")
        == cities
    )
    assert count_rejections(cleaning.build_quarantine(tables, rule_set)) == Counter(
        ("C1", reason) for reason in reasons
    )


def test_unversioned_rows_are_compared_as_strings_and_null_keys_never_conflict(spark):
    rows = [make_product("P1", unit_price="5.0"), make_product("P1", unit_price="5.00")]
    rows += [make_product(None), make_product(" "), make_product("", category="Garden")]
    quarantine_df = cleaning.build_quarantine(
        {"products": make_raw_df(spark, PRODUCTS, rows)}, RuleSet(PRODUCTS)
    )
    assert count_rejections(quarantine_df) == {
        ("P1", "conflicting_duplicate:product_id"): 2,
        (None, "null_key:product_id"): 2,
    }


def test_deduplication_keeps_first_row_by_raw_values_then_source_file(spark):
    trimmed = make_product("P1", category=None)
    padded = make_product(" P1", category="")
    rows = [
        trimmed | {"source_file": "a"},
        padded | {"source_file": "c"},
        padded | {"source_file": "b"},
    ]
    (row,) = cleaning.build_quarantine(
        {"products": make_raw_df(spark, PRODUCTS, rows)}, RuleSet(PRODUCTS)
    ).collect()
    assert (row.record_key, row.source_record, row.source_file) == ("P1", padded, "b")


def test_rejections_cascade_and_list_all_reasons_in_order(spark):
    tables = extract(
        spark,
        customers=[make_customer("C1"), make_customer("C2", signup_date="2025-04-31")],
        products=[make_product("P1"), make_product("P2", unit_price="free")],
        orders=[
            make_order(" O1 "),
            make_order("O2", "C2"),
            make_order("O3", "C9"),
            make_order("O4", None),
        ],
        order_items=[
            item("I1", "O1 "),
            item("I2", "O2"),
            item("I3", "O9", "P2", quantity="0", unit_price=None),
        ],
    )
    assert count_rejections(cleaning.build_quarantine(tables)) == Counter(
        [
            ("C2", "malformed_value:signup_date"),
            ("P2", "malformed_value:unit_price"),
            ("O2", "parent_rejected:customer_id"),
            ("O3", "orphan_reference:customer_id"),
            ("O4", "missing_value:customer_id"),
            ("I2", "parent_rejected:order_id"),
            (
                "I3",
                "invalid_value:quantity missing_value:unit_price orphan_reference:order_id parent_rejected:product_id",
            ),
        ]
    )
    assert values(
        cleaning.build_silver_tables(tables)["order_items"], "order_item_id"
    ) == ["I1"]


def test_supports_custom_rule_set(spark):
    stores = Dataset(
        "stores", (Field("store_id"), Field("opened", "date", required=False))
    )
    tills = Dataset(
        "tills",
        (Field("till_id"), Field("store_id", required=False, refers_to="stores")),
    )
    tables = {
        "stores": make_raw_df(
            spark, stores, [{"store_id": "S1"}, {"store_id": "S2", "opened": "soon"}]
        ),
        "tills": make_raw_df(
            spark,
            tills,
            [
                {"till_id": f"T-{key}", "store_id": key}
                for key in ("S1", "S2", "S3", None)
            ],
        ),
    }
    silver = cleaning.build_silver_tables(tables, RuleSet(stores, tills))
    assert sorted(values(silver["tills"], "till_id")) == ["T-None", "T-S1"]
