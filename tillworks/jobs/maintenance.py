"""Table compaction and version expiration, which reduce read and storage costs without changing any rows."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.storage.layer import TARGET_FILE_BYTES, Layer, TableVersion


def _get_top_level_dirs(versions: Iterable[TableVersion]) -> set[str]:
    """Return each write's root directory. Storage is freed per write, as its partitions can back several tables."""
    return {
        "/".join(path.split("/")[:2])
        for version in versions
        for path in version.folders
    }


def expire_versions(layer: Layer, table: str, keep_versions: int) -> list[str]:
    """Expire all but the latest `keep_versions` versions of a table and clean up directories only they referenced.

    The library only deletes data it created in the same run. Directories written through this `layer` object are
    deleted; the rest are returned for their owner to remove. A reader that still holds an expired version fails
    once its files are deleted.
    """
    if keep_versions < 1:
        raise ValueError("The current version must be kept")
    with layer.transaction(layer.version(table).run_id) as txn:
        current = txn.version(table)
        expired = layer.history(table)[:-keep_versions]
        txn.versions[table] = replace(current, oldest=current.oldest + len(expired))
    referenced_dirs = _get_top_level_dirs(
        version for name in txn.versions for version in layer.history(name)
    )
    unreferenced_dirs = map(
        layer.locate, sorted(_get_top_level_dirs(expired) - referenced_dirs)
    )
    return [path for path in unreferenced_dirs if not layer.files.remove_if_own(path)]


def maintain_table(
    layer: Layer, table: str, keep_versions: int, file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact a table into files of about `file_bytes`, creating a new version, then run `expire_versions`."""
    if min(keep_versions, file_bytes) < 1:
        raise ValueError("The number of versions and the file size must be positive")
    layer.compact(table, file_bytes)
    return expire_versions(layer, table, keep_versions)


def build_storage_report(layer: Layer, table: str) -> DataFrame:
    """Return row and distinct key counts per run, plus the table's counts of readable versions and current files."""
    current = layer.version(table)
    df = layer.rows_of(current)
    return df.groupBy(F.col("_run_id").alias("run_id")).agg(
        F.count("*").alias("row_count"),
        F.countDistinct(df.columns[0]).alias("distinct_keys"),
        F.lit(len(layer.history(table))).cast("bigint").alias("readable_versions"),
        F.lit(layer.count_files(current.folders)).cast("bigint").alias("data_files"),
    )
