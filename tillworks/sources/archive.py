"""An archive of deliveries stored as one table of raw lines, so they can be validated and compared in a single pass."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.concurrency import background_jobs
from tillworks.operators.frames import literal_frame, union_with_label, union_all
from tillworks.rulebook import RETAIL, Dataset, RuleSet
from tillworks.sources.lines import (
    HAS_TEXT,
    WRONG_HEADER,
    is_header,
    parse_lines,
    summarize_folders,
)
from tillworks.storage.scratch import materialize

_FOLDER_KEY = ["delivery_id", "dataset"]
_FILE_KEY = [*_FOLDER_KEY, "file_name"]


class LineArchive:
    """Reader for a table with columns `delivery_id`, `dataset`, `file_name`, `line_no` and `line_text`.

    A zero-byte file is represented by one row with no text. Datasets that are not in the rule set are ignored.
    """

    def __init__(self, lines_df: DataFrame, rule_set: RuleSet = RETAIL) -> None:
        self.rulebook = rule_set
        self._rows = lines_df.filter(F.col("dataset").isin(rule_set.names))
        self._lines = self._rows.filter(HAS_TEXT)

    def folders(self) -> DataFrame:
        """Return `has_files` and the `summarize_folders` counts per delivery and dataset, including missing datasets."""
        folder_structs = ", ".join(
            f"struct('{name}' AS dataset, bool_or(dataset = '{name}') AS has_files)"
            for name in self.rulebook.names
        )
        expected_df = (
            self._rows.groupBy("delivery_id")
            .agg(F.expr(f"array({folder_structs}) AS folders"))
            .selectExpr("delivery_id", "inline(folders)")
        )
        summaries_df = union_with_label(
            {dataset.name: self._summaries(dataset) for dataset in self.rulebook},
            "dataset",
        )
        all_columns = ", ".join(
            f"'{dataset.name}', '{','.join(dataset.columns)}'"
            for dataset in self.rulebook
        )
        return (
            expected_df.join(summaries_df, ["delivery_id", "dataset"], "left")
            .fillna(0)
            .withColumn(
                "empty_columns",
                F.expr(f"coalesce(empty_columns, map({all_columns})[dataset])"),
            )
        )

    def records(self, dataset: Dataset) -> DataFrame:
        """Return `delivery_id`, `file_name` and the data columns of every record, including those in invalid folders."""
        lines_df = self._lines_of(dataset)
        if dataset.file_format == "csv":
            lines_df = self._without_headers(lines_df)
        return parse_lines(lines_df, dataset).select(
            "delivery_id", "file_name", *dataset.columns
        )

    def readable_records(self, dataset: Dataset) -> DataFrame:
        """Return the `records` from folders with no invalid headers or unparseable lines."""
        unreadable_df = (
            self._summaries(dataset)
            .filter("wrong_headers + unreadable_records > 0")
            .select("delivery_id")
        )
        return self.records(dataset).filter(
            ~F.col("delivery_id").isin(delivery_ids(unreadable_df))
        )

    def bad_lines(self) -> DataFrame:
        """Return every malformed line verbatim, with its location and `problem`."""
        return union_all(self._bad_lines(dataset) for dataset in self.rulebook)

    def deliveries(self) -> list[ArchivedDelivery]:
        """Return the deliveries in ascending ID order for sequential ingestion.

        The archive is validated and partitioned by folder once up front, so each delivery reads only its own lines.
        """
        spark = self._rows.sparkSession
        with background_jobs(spark) as submit:
            lines_future = submit(
                lambda: materialize(
                    self._without_headers(self._lines).drop("line_no"), *_FOLDER_KEY
                )
            )
            folders_df = self.folders()
            # Safe to collect: four rows per delivery (one per dataset), regardless of delivery size.
            by_delivery = groupby(
                sorted(folders_df.collect()), lambda folder: folder.delivery_id
            )
        schema = folders_df.drop("delivery_id").schema.toDDL()
        summaries = {
            delivery_id: literal_frame(spark, [row.asDict() for row in rows], schema)
            for delivery_id, rows in by_delivery
        }
        return [
            ArchivedDelivery(
                delivery_id, self.rulebook, summary_df, lines_future.result()
            )
            for delivery_id, summary_df in summaries.items()
        ]

    @cached_property
    def _headers(self) -> DataFrame:
        # Materialize so Spark knows the result is small (one row per file) and joins it without shuffling the lines.
        is_csv = F.col("dataset").isin(
            [dataset.name for dataset in self.rulebook if dataset.file_format == "csv"]
        )
        return materialize(
            self._lines.filter(is_csv)
            .groupBy(*_FILE_KEY)
            .agg(F.min("line_no").alias("line_no"))
        )

    def _without_headers(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.join(self._headers, [*_FILE_KEY, "line_no"], "left_anti")

    def _lines_of(self, dataset: Dataset) -> DataFrame:
        return self._lines.filter(F.col("dataset") == dataset.name)

    def _summaries(self, dataset: Dataset) -> DataFrame:
        return summarize_folders(
            parse_lines(self._lines_of(dataset), dataset), dataset, ["delivery_id"]
        )

    def _bad_lines(self, dataset: Dataset) -> DataFrame:
        parsed_df = parse_lines(self._lines_of(dataset), dataset)
        if dataset.file_format == "csv":
            problem_sql = f"CASE WHEN is_first IS NULL THEN problem WHEN NOT {is_header(dataset)} THEN '{WRONG_HEADER}' END"
            headers_df = self._headers.withColumn("is_first", F.lit(True))
            parsed_df = parsed_df.join(
                headers_df, [*_FILE_KEY, "line_no"], "left"
            ).withColumn("problem", F.expr(problem_sql))
        return parsed_df.filter("problem IS NOT NULL").select(
            *_FILE_KEY, "line_no", "problem", "line_text"
        )


def delivery_ids(df: DataFrame) -> list[int]:
    """Collect distinct delivery IDs in ascending order. The result grows with delivery count, not data volume."""
    return sorted(
        row.delivery_id for row in df.select("delivery_id").distinct().collect()
    )


@dataclass(frozen=True)
class ArchivedDelivery:
    """A single archived delivery, exposing the interface that ingestion expects."""

    delivery_id: int
    rulebook: RuleSet
    summaries: DataFrame
    all_record_lines: DataFrame

    def folders(self) -> DataFrame:
        return self.summaries

    def records(self, dataset: Dataset) -> DataFrame:
        lines_df = self.all_record_lines.filter(
            f"delivery_id = {self.delivery_id} AND dataset = '{dataset.name}'"
        )
        source_file_sql = (
            f"'{self.delivery_id}/{dataset.name}/' || file_name AS source_file"
        )
        return parse_lines(lines_df, dataset).selectExpr(
            *dataset.columns, source_file_sql
        )
