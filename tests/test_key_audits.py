from tests.records import row_multiset, extract, item, make_order, values
from tillworks.operators.joins import flag_matches
from tillworks.quality import keys
from tillworks.rulebook import ORDER_ITEMS


def test_only_rows_with_unresolved_foreign_keys_are_joined_to_parent_tables(
    spark, sifted, monkeypatch
):
    join_inputs = []
    monkeypatch.setattr(
        keys,
        "flag_matches",
        lambda df, *args: join_inputs.append(df) or flag_matches(df, *args),
    )
    items = [
        item("I1"),
        item("I1"),
        item("I2", " O1"),
        item("I3", None),
        item("I4", product_id="P9"),
    ]
    tables = extract(
        spark,
        orders=[make_order("O1"), make_order("O1"), make_order(None)],
        order_items=items,
    )
    flagged_df = keys.with_reference_flags(tables["order_items"], ORDER_ITEMS, tables)
    assert row_multiset(
        flagged_df, "order_item_id", "order_id_found", "product_id_found", "unresolved"
    ) == {
        ("I1", True, True, False): 2,
        ("I2", False, True, True): 1,
        ("I3", False, True, True): 1,
        ("I4", True, False, True): 1,
    }
    assert sorted(values(join_inputs[0], "order_item_id")) == ["I2", "I3", "I4"]
