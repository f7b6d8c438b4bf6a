"""The large-table cleaning path returns the same rows as the small-table path and shuffles mostly keys."""

import pytest

from tests.records import row_multiset, extract, frame, item, values
from tillworks.operators import sieve
from tillworks.operators.duplicates import settle_keys
from tillworks.operators.joins import lookup
from tillworks.plans import cleaning
from tillworks.rulebook import ORDER_ITEMS
from tillworks.storage.scratch import materialize


def test_resolves_only_duplicate_keys_and_joins_only_orphans(
    spark, sifted, monkeypatch
):
    dedup_inputs, join_inputs = [], []
    monkeypatch.setattr(
        cleaning,
        "settle_keys",
        lambda df, *args: dedup_inputs.append(df) or settle_keys(df, *args),
    )
    monkeypatch.setattr(
        cleaning,
        "lookup",
        lambda df, *args: join_inputs.append(df) or lookup(df, *args),
    )
    duplicate_items = [item("A"), item(" A"), item("B"), item("B", quantity="2")]
    unique_items = [
        item("C", "O2"),
        item("D", "O9"),
        item("E", quantity="0"),
        item("F"),
    ]
    parents = {
        "orders": frame(
            spark, [("O1", True), ("O2", False)], "order_id string, accepted boolean"
        )
    }

    prefiltered = cleaning.prefilter_rows(
        extract(spark, order_items=duplicate_items + unique_items)["order_items"],
        ORDER_ITEMS,
        parents,
    )
    validation_df = materialize(
        cleaning.validate_keys(prefiltered, ORDER_ITEMS, parents)
    )
    rejected_df = cleaning.get_rejected_rows(
        prefiltered, ORDER_ITEMS, validation_df, parents
    )
    assert sorted(values(cleaning.accepted(validation_df), "order_item_id")) == list(
        "AF"
    )
    assert sorted(values(rejected_df, "order_item_id")) == list("BBCDE")
    assert sorted(values(dedup_inputs[0], "order_item_id")) == list("AABB")
    assert [values(df, "order_item_id") for df in join_inputs] == [["D"]]


@pytest.mark.parametrize("blocks", [1, sieve.MAX_BLOCKS])
def test_prefilter_preserves_results_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, blocks
):
    items = [
        item(f"I{n % 400}", f"O{n % 450}", quantity=str(n % 11)) for n in range(500)
    ]
    edge_cases = [
        item(None),
        item(None),
        item(" ", "O999"),
        item("X", None),
        item("Y", " O2 "),
        item("Z"),
        item("Z "),
    ]
    raw_df = extract(spark, order_items=items + edge_cases)["order_items"]
    parents = {
        "orders": spark.range(420).selectExpr(
            "'O' || id AS order_id", "id % 3 != 0 AS accepted"
        ),
        "products": raw_df.selectExpr("product_id", "true AS accepted").distinct(),
    }

    def run_cleaning():
        prefiltered = cleaning.prefilter_rows(raw_df, ORDER_ITEMS, parents)
        validation_df = materialize(
            cleaning.validate_keys(prefiltered, ORDER_ITEMS, parents)
        )
        classified_df = cleaning.classify_rejected_or_duplicate_rows(
            prefiltered, ORDER_ITEMS, validation_df, parents
        )
        return row_multiset(validation_df), row_multiset(
            classified_df.selectExpr("to_json(struct(*)) AS judged")
        )

    small_table_result = run_cleaning()
    monkeypatch.setattr(sieve, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(sieve, "MAX_BLOCKS", blocks)
    assert run_cleaning() == small_table_result


def test_deduplication_keeps_first_sorted_row_regardless_of_key_padding(spark):
    duplicates = [
        ("A", "2"),
        (" A", "3"),
        ("B", "2"),
        ("B", "1"),
        ("\tC", "2"),
        (" \tC", "1"),
        ("D", "1"),
        ("D", None),
    ]
    schema = f"{ORDER_ITEMS.text_schema}, source_file string, contested boolean, outcome string"
    df = frame(
        spark,
        [
            (key, "O1", None, "1", "1", file, False, "accepted")
            for key, file in duplicates
        ],
        schema,
    )
    deduplicated_df = cleaning.deduplicate_rows(df, ORDER_ITEMS).selectExpr(
        "source_record.order_item_id", "source_file", "copies"
    )
    assert set(row_multiset(deduplicated_df)) == {
        (" A", "3", 2),
        ("B", "1", 2),
        (" \tC", "1", 2),
        ("D", None, 2),
    }


@pytest.mark.parametrize("blocks", [1, sieve.MAX_BLOCKS])
def test_dropping_rejects_early_preserves_accepted_rows_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, blocks
):
    items = [
        item(f"I{n % 460}", f"O{n % 450}", quantity=str(n % 11)) for n in range(500)
    ]
    edge_cases = [item(None), item("X", None), item("Y", " O2 "), item("Z"), item("Z ")]
    raw_df = extract(spark, order_items=items + edge_cases)["order_items"]
    parents = {
        "orders": spark.range(420)
        .filter("id % 3 != 0")
        .selectExpr("'O' || id AS order_id", "true AS accepted")
    }
    small_table_result = row_multiset(
        cleaning.accepted(cleaning.validate_keys(raw_df, ORDER_ITEMS, parents))
    )
    monkeypatch.setattr(sieve, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(sieve, "MAX_BLOCKS", blocks)
    prefiltered = cleaning.prefilter_rows(
        raw_df, ORDER_ITEMS, parents, keep_rejected=False
    )
    assert (
        row_multiset(
            cleaning.accepted(cleaning.validate_keys(prefiltered, ORDER_ITEMS, parents))
        )
        == small_table_result
    )
