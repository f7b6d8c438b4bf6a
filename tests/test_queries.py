"""Compare every query that has an exact expected result against its DuckDB SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import messy_shop
from tests.comparing import data_dir, run_duckdb_sql
from tillworks.definitions import load_sql_definitions
from tillworks.directory import discover_queries

QUERIES = discover_queries()
DEFINITIONS = load_sql_definitions()
EXACT_QUERIES = [name for name in QUERIES if name in DEFINITIONS]
# The columns and types that downstream consumers rely on.
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


@pytest.fixture(scope="module")
def inputs(spark, usual_spark, messy_dir, tmp_path_factory):
    """Map each test dataset to its session and directory. The messy dataset also uses non-default session settings."""
    non_default_session = spark.newSession()
    non_default_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    non_default_session.conf.set("spark.sql.ansi.enabled", "false")
    non_default_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    invalid_tables = {
        name: [
            row | {"email": None, "category": "", "quantity": "0"} for row in rows[:20]
        ]
        for name, rows in messy_shop.tables(seed=1).items()
    }
    return {
        "messy": (non_default_session, messy_dir),
        "sample": (usual_spark, data_dir("sf0.001")),
        "all_rejected": (
            spark,
            messy_shop.write(invalid_tables, tmp_path_factory.mktemp("rejected")),
        ),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Run the selected cases concurrently, since single-threaded query planning dominates runtime on small data."""

    def run_case(name, data):
        session, input_dir = inputs[data]
        return QUERIES[name](session, input_dir).toArrow(), run_duckdb_sql(
            DEFINITIONS[name], input_dir
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
