from tests.records import row_multiset, extract, frame, item, values
from tillworks.quality.rejections import find_released_keys


def test_joins_only_previously_quarantined_silver_keys(spark, sifted):
    reasons = [{"reason": "parent_rejected", "column": "order_id"}]
    schema = "dataset string, record_key string, reasons array<struct<reason: string, column: string>>"
    rejected_df = frame(
        spark, [("order_items", key, reasons) for key in ("I2", "I9", None)], schema
    )
    released_df = find_released_keys(
        rejected_df,
        extract(spark, order_items=[item("I1"), item("I2"), item("I3")]),
        extract(spark),
    )
    assert row_multiset(released_df) == {
        ("order_items", "I2", 1, "parent_rejected", False): 1
    }
    assert [
        key for join_input_df in sifted for key in values(join_input_df, "record_key")
    ] == ["I2"]
