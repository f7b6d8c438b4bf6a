"""Input tables in a data directory. Each is a file or directory named `<name>.parquet` with a fixed schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillworks.rulebook import RETAIL, Dataset
from tillworks.storage.filesystem import escape_glob

_INGESTION_METADATA_SCHEMA = "source_file string, received_at timestamp"


@dataclass(frozen=True)
class InputTable:
    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, data_dir: str, max_bytes: int = 256 << 30
    ) -> DataFrame:
        """Read the table as a file stream, limiting each micro-batch to about `max_bytes`."""
        # The file stream source requires a directory or glob. Braces make the path a glob that also matches a single file.
        pattern = f"{escape_glob(data_dir)}/{{{self.name}}}.parquet"
        # By default, Spark ignores files modified more than a week before the newest file.
        options = {"maxBytesPerTrigger": max_bytes, "maxFileAge": "36500d"}
        return spark.readStream.schema(self.schema).options(**options).parquet(pattern)


LANDING_LINES = InputTable(
    "landing_lines",
    "delivery_id bigint, dataset string, file_name string, line_no bigint, line_text string",
)
CONTROL_TOTALS = InputTable(
    "control_totals",
    "branch_id bigint, delivery_id bigint, dataset string, expected_rows bigint",
)
KNOWN_ISSUES = InputTable(
    "known_issues",
    "issue_id bigint, dataset string, row_key string, column_name string, category string",
)
RECORD_DELETIONS = InputTable(
    "record_deletions",
    "deletion_id bigint, dataset string, record_key string, batch_id bigint",
)


def raw_table(dataset: Dataset) -> InputTable:
    """Return the input table of a dataset's raw records, including source file and arrival time columns."""
    return InputTable(
        f"raw_{dataset.name}", f"{dataset.text_schema}, {_INGESTION_METADATA_SCHEMA}"
    )


def update_table(dataset: Dataset) -> InputTable:
    """Return the input table of full-record updates sent in numbered batches after the initial extract."""
    schema = f"{dataset.text_schema}, {_INGESTION_METADATA_SCHEMA}, batch_id bigint, run_id string"
    return InputTable(f"{dataset.name.removesuffix('s')}_updates", schema)


def read_extract(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        dataset.name: raw_table(dataset).read(spark, data_dir) for dataset in RETAIL
    }


def read_updates(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        dataset.name: update_table(dataset).read(spark, data_dir) for dataset in RETAIL
    }
