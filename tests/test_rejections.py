"""Quarantining large tables and building reports from the quarantine must not shuffle or materialize accepted rows."""

from tests.records import row_multiset, make_customer, extract, item, make_order, values
from tillworks.plans import cleaning
from tillworks.quality import rejections
from tillworks.rulebook import CUSTOMERS, RuleSet
from tillworks.storage.scratch import materialize_densely


def capture_materializations(module, monkeypatch) -> list:
    """Spy on a module's `materialize_densely` and return a list that collects the materialized DataFrames."""
    materialized_dfs = []

    def materialize_spy(*args):
        materialized_dfs.append(df := materialize_densely(*args))
        return df

    monkeypatch.setattr(module, "materialize_densely", materialize_spy)
    return materialized_dfs


def test_valid_unreferenced_rows_are_not_materialized(spark, sifted, monkeypatch):
    materialized_dfs = capture_materializations(cleaning, monkeypatch)
    orders = [
        make_order("O1"),
        make_order(" O1"),
        make_order("O2", status="lost"),
        make_order("O3"),
    ]
    items = [
        item("A"),
        item("B"),
        item("B", quantity="2"),
        item("C", "O2"),
        item("D", "O9"),
        item("E", "O3"),
    ]
    sample_df = rejections.audit_sample(
        cleaning.build_quarantine(extract(spark, orders=orders, order_items=items)),
        size=5,
    )
    assert set(row_multiset(sample_df, "reason", "record_key")) == {
        ("invalid_value", "O2"),
        ("conflicting_duplicate", "B"),
        ("parent_rejected", "C"),
        ("orphan_reference", "D"),
    }
    stored_keys = {
        key
        for df in materialized_dfs
        if "order_item_id" in df.columns
        for key in values(df, "order_item_id")
    }
    assert stored_keys == set("BCD")


def test_quarantine_lookup_skips_versions_of_accepted_keys(spark, sifted):
    later_timestamp = "2025-03-01T08:00:00"
    latest_valid = [
        make_customer("A", email=None),
        make_customer("A", updated_at=later_timestamp),
    ]
    latest_invalid = [
        make_customer("B"),
        make_customer("B", email=None, updated_at=later_timestamp),
    ]
    others = [
        make_customer("C"),
        make_customer("C"),
        make_customer("D", email=None),
        make_customer(None),
        make_customer(" "),
    ]
    rejected_df = cleaning.build_quarantine(
        extract(spark, customers=latest_valid + latest_invalid + others),
        RuleSet(CUSTOMERS),
    )
    assert row_multiset(rejected_df, "record_key") == {("B",): 1, ("D",): 1, (None,): 1}
    assert values(sifted[0], "customer_id") == ["B", "B"]


def test_find_root_causes_materializes_only_candidate_root_keys(spark, monkeypatch):
    materialized_dfs = capture_materializations(rejections, monkeypatch)
    orders = [make_order("O1"), make_order("O2", status="lost")]
    items = [item("A"), item("B", "O2"), item("C", "O2", quantity="0"), item("D", "O9")]
    root_causes_df = rejections.find_root_causes(
        extract(spark, orders=orders, order_items=items)
    )
    assert set(row_multiset(root_causes_df)) == {
        ("orders", "O2", "rejected", 0, 2),
        ("orders", "O9", "absent", 0, 1),
    }
    assert set(values(materialized_dfs[0], "record_key")) == {"O2", None}
