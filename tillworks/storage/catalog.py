"""Register published tables as views in the Spark catalog for SQL clients such as dashboards."""

from collections.abc import Iterable

from pyspark.sql.types import StructType

from tillworks.concurrency import run_concurrently
from tillworks.functions.rules import literal
from tillworks.storage.layer import (
    Layer,
    Snapshot,
    Transaction,
    TableVersion,
    ParquetFileSet,
)

# View property that lists the non-nullable columns.
REQUIRED_COLUMNS = "required_columns"


def _build_scan_sql(layer: Layer, file_set: ParquetFileSet) -> str:
    fields = StructType.fromDDL(file_set.schema)
    if not file_set.folders:
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in fields
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    paths = (layer.locate(folder).replace("`", "``") for folder in file_set.folders)
    return " UNION ALL ".join(
        f"SELECT {', '.join(fields.names)} FROM parquet.`{path}`" for path in paths
    )


def _build_view_sql(layer: Layer, version: TableVersion) -> str:
    view_sql = _build_scan_sql(layer, version.rows)
    for patch in version.patches:
        join_condition = " AND ".join(
            f"kept.{key} <=> gone.{key}"
            for key in StructType.fromDDL(patch.keys.schema).names
        )
        unchanged_sql = f"SELECT * FROM ({view_sql}) AS kept LEFT ANTI JOIN ({_build_scan_sql(layer, patch.keys)}) AS gone ON {join_condition}"
        view_sql = f"{unchanged_sql} UNION ALL {_build_scan_sql(layer, patch.rows)}"
    return view_sql


def publish_views(schema: str, snapshot: Snapshot, tables: Iterable[str]) -> list[str]:
    """Create or replace the `<schema>.<table>` views over a snapshot's table versions, and return their names.

    The views are plain SQL over Parquet and do not depend on this library. Each stores the table description as its
    comment, and the required columns, version and run ID as properties.
    """
    layer = snapshot.layer

    def create_view(table: str) -> str:
        version = snapshot.version(table)
        required_columns = ",".join(version.declaration.required)
        properties = {
            REQUIRED_COLUMNS: required_columns,
            "version": str(version.number),
            "run_id": version.run_id,
        }
        properties_sql = ", ".join(
            f"{name} = {literal(value)}" for name, value in properties.items()
        )
        view_spec = f"{schema}.{table} COMMENT {literal(version.declaration.description)} TBLPROPERTIES ({properties_sql})"
        layer.spark.sql(
            f"CREATE OR REPLACE VIEW {view_spec} AS {_build_view_sql(layer, version)}"
        )
        return f"{schema}.{table}"

    # Dropping a schema deletes its location, so the location must not be the data directory.
    layer.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {literal(layer.locate('schema'))}"
    )
    return list(run_concurrently(layer.spark, create_view, tables).values())


def follow_commit(schema: str, done: Transaction) -> None:
    """Refresh the views of the tables changed by a committed transaction."""
    publish_views(
        schema,
        done,
        [
            name
            for name in done.versions
            if done.versions[name] != done.base.versions.get(name)
        ],
    )
