"""Entry points that read archived deliveries from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.rulebook import CUSTOMERS, ORDERS
from tillworks.sources.archive import LineArchive
from tillworks.sources.inputs import LANDING_LINES


def read_archive(spark: SparkSession, data_dir: str) -> LineArchive:
    return LineArchive(LANDING_LINES.read(spark, data_dir))


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw customer records from every folder with valid CSV headers and field counts."""
    return read_archive(spark, data_dir).readable_records(CUSTOMERS)


def read_json_lines_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw order records from every folder in which each line is a single JSON object."""
    return read_archive(spark, data_dir).readable_records(ORDERS)


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every structurally malformed line so that the data producer can fix it."""
    return read_archive(spark, data_dir).bad_lines()
