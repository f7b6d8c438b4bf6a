import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import messy_shop
from tillworks.operators import sieve
from tillworks.operators.joins import lookup
from tillworks.session import build_session
from tillworks.storage.layer import Layer
from tillworks.storage.warehouse import Warehouse

# Test inputs are tiny, so low task counts and fast JIT compilation matter more than throughput.
_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.default.parallelism": "3",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def usual_spark() -> SparkSession:
    """Return a session with production planning and codegen settings, for tests on the sample data."""
    session = build_session("local[*]", _SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark(usual_spark) -> SparkSession:
    """Return a session without AQE or whole-stage codegen, whose overhead would dominate on tiny inputs."""
    session = usual_spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return messy_shop.write(messy_shop.tables(seed=7), tmp_path_factory.mktemp("messy"))


@pytest.fixture
def sifted(monkeypatch) -> list[DataFrame]:
    """Force the large-table code path and capture the DataFrame that each `sparse_lookup` passes to the join."""
    join_inputs = []
    monkeypatch.setattr(sieve, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(
        sieve,
        "lookup",
        lambda df, *args, **kwargs: join_inputs.append(df)
        or lookup(df, *args, **kwargs),
    )
    return join_inputs


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def layer(spark, tmp_path) -> Layer:
    return Layer(spark, str(tmp_path / "layer"))
