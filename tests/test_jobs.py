import shutil
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from tests.records import (
    make_customer,
    frame,
    item,
    make_order,
    make_product,
    make_raw_df,
    values,
)
from tillworks.jobs.runs import Run
from tillworks.operators.frames import conform_to_schema
from tillworks.rulebook import RETAIL, Field

CATALOG_AND_ENV = ("retail", "dev")
RECORDS = {
    "customers": [
        make_customer("C1"),
        make_customer(" C1"),
        make_customer("C1", city="Chur", updated_at="2025-06-01T00:00:00"),
        make_customer("C2", email=None),
    ],
    "products": [make_product("P1"), make_product("P2")],
    "orders": [make_order("O1"), make_order("O2", "C2")],
    "order_items": [
        item("I1", quantity="3"),
        item("I2", "O2"),
        item("I3", "O2", "P9", quantity="x"),
    ],
}


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def updates(spark, **records):
    return {
        d.name: make_raw_df(spark, d, records.get(d.name, []), ", batch_id bigint")
        for d in RETAIL
    }


def test_run_ids_are_trimmed_or_generated():
    assert Run.start(f" {'r' * 64} ").id == "r" * 64
    assert len({Run.start(blank).id for blank in (None, "", "  ")}) == 3


def test_null_in_required_column_raises(spark):
    df = frame(spark, [(None, None)], "optional string, needed string")
    with pytest.raises(SparkRuntimeException, match="needed"):
        conform_to_schema(
            df, [Field("optional", required=False), Field("needed")]
        ).collect()
