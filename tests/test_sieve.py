"""The large-table path returns the same rows as the small-table path, while most rows avoid the shuffles."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.records import row_multiset, extract, frame, item, make_order, values
from tillworks.definitions import load_sql_definitions
from tillworks.directory import discover_queries
from tillworks.operators import sieve
from tillworks.operators.duplicates import settle_keys
from tillworks.operators.joins import lookup
from tillworks.plans import cleaning
from tillworks.plans.sales import Sales
from tillworks.rulebook import ORDER_ITEMS
from tillworks.storage.scratch import materialize


def test_is_large_reads_file_sizes_from_paths_with_special_characters(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "100% of the ränge")
    spark.range(1000).write.parquet(path)
    assert not sieve.is_large(spark.read.parquet(path))
    monkeypatch.setattr(sieve, "SMALL_INPUT_BYTES", 100)
    assert sieve.is_large(spark.read.parquet(path))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("null_safe", "kind"), [(False, "int"), (True, "int"), (True, "bigint")]
)
def test_sparse_lookup_matches_plain_lookup(spark, sifted, how, null_safe, kind):
    df = frame(
        spark,
        [("a", 1), ("a", 1), ("a", 2), ("b", None), (None, None), ("c", 3)],
        "name string, n int",
    )
    lookup_df = frame(
        spark,
        [("a", 1, "x"), ("a", 1, "y"), ("b", None, "z")],
        f"name string, n {kind}, text string",
    )
    join_fns = (sieve.sparse_lookup, lookup)
    sparse_df, plain_df = (
        join_fn(df, lookup_df, ["name", "n"], how, null_safe=null_safe)
        for join_fn in join_fns
    )
    assert sparse_df.dtypes == plain_df.dtypes and row_multiset(
        sparse_df
    ) == row_multiset(plain_df)


def test_saturated_bloom_filter_does_not_drop_rows(spark, sifted):
    unmatched_df = sieve.sparse_lookup(
        spark.range(3000), spark.range(0, 3000, 2), "id", "left_anti"
    )
    assert sorted(values(unmatched_df, "id")) == list(range(1, 3000, 2))


def test_key_resolution_and_rejection_lookup_process_only_candidate_rows(
    spark, sifted, monkeypatch
):
    dedup_inputs = []
    monkeypatch.setattr(
        cleaning,
        "settle_keys",
        lambda df, *args: dedup_inputs.append(df) or settle_keys(df, *args),
    )
    candidate_items = [
        item("A"),
        item(" A"),
        item("B"),
        item("B", quantity="2"),
        item("C", "O2"),
        item("D", "O9"),
    ]
    raw_df = extract(
        spark,
        order_items=[*candidate_items, item("E", quantity="0"), *map(item, "FGHIJ")],
    )["order_items"]
    orders_df = frame(
        spark, [("O1", True), ("O2", False)], "order_id string, accepted boolean"
    )

    validation_df = materialize(
        cleaning.validate_keys(raw_df, ORDER_ITEMS, {"orders": orders_df})
    )
    assert sorted(values(cleaning.accepted(validation_df), "order_item_id")) == list(
        "AFGHIJ"
    )
    assert sorted(values(dedup_inputs[0], "order_item_id")) == list("AABBCD")

    rejected_df = cleaning.get_rejected_rows(
        raw_df, ORDER_ITEMS, validation_df, {"orders": orders_df}
    )
    assert (
        sorted(values(rejected_df, "order_item_id"))
        == sorted(values(sifted[0], "order_item_id"))
        == list("BBCDE")
    )


def test_reading_merged_table_joins_only_merged_keys(spark, sifted, layer):
    with layer.transaction("r1") as txn:
        txn.replace("stock", spark.range(100).selectExpr("id", "'old' AS state"))
        txn.merge(
            "stock", spark.range(1).selectExpr("id", "'new' AS state"), spark.range(2)
        )
    assert row_multiset(layer.read("stock"), "state") == Counter(
        {("old",): 98, ("new",): 1}
    )
    assert sorted(values(sifted[0], "id")) == [0, 0, 1]


def test_only_unsold_items_are_joined(spark, sifted):
    orders = [make_order("O1"), make_order("O2", status="cancelled")]
    items = [item("I1"), item("I2"), item("I3", "O2"), item("I4", None)]
    sold_df = Sales.of_silver(
        extract(spark, orders=orders, order_items=items)
    ).sold_items()
    assert sorted(values(sold_df, "order_item_id")) == ["I1", "I2"]
    assert sorted(values(sifted[0], "order_item_id")) == ["I3", "I4"]


def test_stored_tables_are_compressed_with_zstd(spark, layer):
    (folder,) = layer.write(spark.range(0, 10, 1, 1)).folders
    (file,) = Path(layer.locate(folder)).glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize(
    "name",
    [
        "source_file_quality",
        "silver_quarantine",
    ],
)
def test_query_on_prefiltered_tables_matches_sql_definition(
    spark, sifted, messy_dir, name
):
    assert_same_rows(
        discover_queries()[name](spark, messy_dir),
        run_duckdb_sql(load_sql_definitions()[name], messy_dir),
    )
