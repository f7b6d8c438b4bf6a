"""Intermediate results stored in the cluster's shared folder, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillworks.storage.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Parquet writer options for when file size matters more than write speed.
ZSTD_PARQUET_OPTIONS = {"compression": "zstd"}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). It may be left unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = FileSystem(spark).make_folder_until_exit(
            tempfile.gettempdir(), "tillworks-"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    return FileSystem(spark).make_folder_until_exit(shared_folder(spark), "scratch-")


def materialize(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back.

    Unlike a checkpoint, the result is compressed, supports column pruning, and has accurate size statistics
    that Spark can use to choose a join strategy.
    """
    return _write_and_read_back(
        frame, scratch_folder(frame.sparkSession), *partition_by
    )


def materialize_densely(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Like `materialize`, but with zstd compression, trading CPU time for smaller files."""
    return _write_and_read_back(
        frame, scratch_folder(frame.sparkSession), *partition_by, **ZSTD_PARQUET_OPTIONS
    )


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on context exit so that long-running streams do not leak them."""
    spark = frame.sparkSession
    with FileSystem(spark).temporary_folder(shared_folder(spark), "staged-") as folder:
        yield _write_and_read_back(frame, folder)


class Workspace(AbstractContextManager):
    """Named `staged` DataFrames for a multi-step job. Each is deleted when replaced or when the context exits."""

    def __init__(self) -> None:
        self._holders: dict[str, ExitStack] = {}

    def store(self, name: str, frame: DataFrame) -> DataFrame:
        """Stage a DataFrame under `name` and return the result. The input may read from the data it replaces."""
        stack = ExitStack()
        staged_df = stack.enter_context(staged(frame))
        self._holders.pop(name, ExitStack()).close()
        self._holders[name] = stack
        return staged_df

    def __exit__(self, *exc_info: object) -> None:
        while self._holders:
            self._holders.popitem()[1].close()


def _write_and_read_back(
    frame: DataFrame, empty_folder: str, *partition_by: str, **options: str
) -> DataFrame:
    frame.write.mode("append").options(**options).partitionBy(*partition_by).parquet(
        empty_folder
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(empty_folder)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage and preserving its partitioning."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()
