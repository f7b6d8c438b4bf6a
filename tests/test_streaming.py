"""Streaming queries must match the batch results regardless of file arrival order or where they crash."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path
from time import monotonic

import pytest
from pyspark.errors import StreamingQueryException

from tests import messy_shop
from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.records import row_multiset, item, make_order
from tillworks.definitions import assemble_sql
from tillworks.directory import discover_queries
from tillworks.jobs.runs import pin_single_run
from tillworks.rulebook import ORDER_ITEMS
from tillworks.sources.inputs import raw_table
from tillworks.storage.filesystem import FileSystem
from tillworks.storage.layer import Layer
from tillworks.streaming.daily import LATE_ORDERS
from tillworks.streaming.intake import append_to_bronze

STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith("stream_")
}
TABLES = messy_shop.tables(seed=7)

# These streams validate incoming items against static orders and products tables that are fully loaded up front.
STATIC_PARENT_QUERIES = ("stream_daily_sales", "stream_item_quarantine")


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    """Return a future of each stream's result and layer after three input batches and two injected crashes.

    The second batch first fails just before its tables are committed. The retry fails just after the
    commit but before Spark checkpoints its progress, so Spark replays the batch.
    """
    root = tmp_path_factory.mktemp("streams")
    pending_crashes = {}
    original_create_text = FileSystem.create_text

    def commit_or_crash(fs, location, text):
        crash_point = pending_crashes.pop(str(Path(location).parents[1]), None)
        created = crash_point != "before" and original_create_text(fs, location, text)
        if crash_point:
            raise InterruptedError(crash_point)
        return created

    def run_with_crashes(name):
        input_dir = root / name / "data"
        output_dir = str(root / name / "tables")
        streamed_tables = (
            ["raw_order_items"] if name in STATIC_PARENT_QUERIES else list(TABLES)
        )
        messy_shop.write(
            {
                table: rows
                for table, rows in TABLES.items()
                if table not in streamed_tables
            },
            input_dir,
        )
        for batch in range(3):
            messy_shop.write(
                {table: TABLES[table][batch::3] for table in streamed_tables},
                input_dir,
                f"lot-{batch}",
            )
            if batch == 1:
                for crash_point in ("before", "after"):
                    pending_crashes[output_dir] = crash_point
                    with pytest.raises(
                        StreamingQueryException, match="InterruptedError"
                    ):
                        STREAMING_QUERIES[name](spark, str(input_dir), output_dir)
            else:
                STREAMING_QUERIES[name](spark, str(input_dir), output_dir)
        return STREAMING_QUERIES[name](spark, str(input_dir), output_dir), Layer(
            spark, output_dir
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystem, "create_text", commit_or_crash)
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(run_with_crashes, name) for name in STREAMING_QUERIES
            }


@pytest.mark.parametrize("name", STATIC_PARENT_QUERIES)
def test_static_parent_tables_are_not_reprocessed_on_restart(spark, interrupted, name):
    _, layer = interrupted[name].result()
    assert [
        len(layer.history(table)) for table in ("known_orders", "known_products")
    ] == [1, 1]
    input_dir = Path(layer.path).with_name("data")
    (input_dir / "raw_orders.parquet" / "unreadable.parquet").write_text(
        "made up for the test"
    )
    assert STREAMING_QUERIES[name](spark, str(input_dir), layer.path).count() > 0


def test_streaming_merge_uses_single_run_id_across_batches(interrupted):
    _, layer = interrupted["stream_latest_customer"].result()
    assert [version.runs for version in layer.history("customers")] == [
        ["latest_customers"]
    ] * 3
    assert pin_single_run(layer, ["customers"]).run_id == "latest_customers"


def test_stream_join_returns_exact_pairs_with_hot_key_on_both_sides(spark, tmp_path):
    start = datetime(1969, 10, 1, tzinfo=UTC)
    join_window = timedelta(days=7)
    timestamps = dict(
        enumerate(
            start + timedelta(days=day, microseconds=day % 2) for day in range(200)
        )
    )
    items = [item(str(i), received_at=timestamp) for i, timestamp in timestamps.items()]
    orders = [
        make_order("O1", str(i), received_at=timestamp)
        for i, timestamp in timestamps.items()
    ]
    input_dir = messy_shop.write(
        {"raw_order_items": items, "raw_orders": orders}, tmp_path
    )
    expected = {
        (str(i), str(j)): 1
        for i in timestamps
        for j in timestamps
        if abs(timestamps[i] - timestamps[j]) <= join_window
    }
    assert (
        row_multiset(
            STREAMING_QUERIES["stream_items_with_orders"](spark, input_dir),
            "order_item_id",
            "customer_id",
        )
        == expected
    )


def test_late_orders_are_written_to_separate_table(interrupted, messy_dir):
    _, layer = interrupted["stream_daily_close"].result()
    late_orders_sql = """
-- uses: checked_rows
SELECT order_id, order_date FROM order_rows
WHERE len(faults) = 0 AND timezone('UTC', received_at)::DATE > order_date + 3"""
    assert_same_rows(
        layer.read(LATE_ORDERS).select("order_id", "order_date"),
        run_duckdb_sql(assemble_sql(late_orders_sql), messy_dir),
    )


def test_running_stream_ingests_new_files(spark, layer, tmp_path):
    rows = TABLES["raw_order_items"]
    input_dir = messy_shop.write(
        {"raw_order_items": rows[:5]}, tmp_path / "data", "first"
    )
    query = append_to_bronze(
        raw_table(ORDER_ITEMS).stream(spark, input_dir), ORDER_ITEMS
    ).start(layer, "100 milliseconds")
    try:
        query.processAllAvailable()
        # Files must appear atomically, so write under a name that Spark ignores and then rename.
        messy_shop.write({"raw_order_items": rows[5:8]}, tmp_path / "data", "_second")
        hidden_path = Path(input_dir, "raw_order_items.parquet", "_second.parquet")
        hidden_path.rename(hidden_path.with_name("second.parquet"))
        deadline = monotonic() + 120
        while layer.snapshot().commit < 2 and monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert row_multiset(layer.read(ORDER_ITEMS.name), "_run_id") == {
        ("append_order_items:0",): 5,
        ("append_order_items:1",): 3,
    }


def test_stream_creates_tables_for_empty_source_and_ingests_later_files(
    spark, tmp_path
):
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "tables")
    (input_dir / "raw_orders.parquet").mkdir(parents=True)
    assert (
        STREAMING_QUERIES["stream_order_dedup"](
            spark, str(input_dir), output_dir
        ).count()
        == 0
    )
    messy_shop.write({"raw_orders": TABLES["raw_orders"][:1] * 2}, input_dir)
    assert (
        STREAMING_QUERIES["stream_order_dedup"](
            spark, str(input_dir), output_dir
        ).count()
        == 1
    )
