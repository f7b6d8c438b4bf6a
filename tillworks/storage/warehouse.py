"""Catalogs and environments: `<warehouse>/<catalog>/<environment>/{landing,bronze,silver,gold}`."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from tillworks.storage.catalog import follow_commit, publish_views
from tillworks.storage.filesystem import FileSystem
from tillworks.storage.layer import Layer
from tillworks.storage.scratch import scratch_folder

LAYERS = ("bronze", "silver", "gold")

# Allowed characters and maximum lengths for catalog and environment names.
NAME_CHARACTERS = frozenset(string.ascii_letters + string.digits + "_")
NAME_LIMITS = {"catalog": 64, "environment": 20}


def normalize_name(kind: str, name: object) -> str:
    """Validate and lowercase a name. Validation is strict because names come from job parameters and go into paths."""
    max_length = NAME_LIMITS[kind]
    if (
        isinstance(name, str)
        and 0 < len(name) <= max_length
        and NAME_CHARACTERS.issuperset(name)
    ):
        return name.lower()
    raise ValueError(
        f"The {kind} must be 1 to {max_length} ASCII letters, digits or underscores, not {name!r}"
    )


class Environment:
    """An isolated set of Bronze, Silver and Gold layers with its own landing zone."""

    def __init__(self, warehouse: Warehouse, catalog: str, env: str) -> None:
        self.catalog = normalize_name("catalog", catalog)
        self.name = normalize_name("environment", env)
        self.spark = warehouse.spark
        self.path = f"{warehouse.root.rstrip('/')}/{self.catalog}/{self.name}"
        self.landing = f"{self.path}/landing"
        commit_hooks = {
            name: partial(follow_commit, self.sql_schema(name))
            for name in LAYERS
            if warehouse.sql_names
        }
        self.layers = {
            name: Layer(self.spark, f"{self.path}/{name}", commit_hooks.get(name))
            for name in LAYERS
        }
        self.bronze, self.silver, self.gold = self.layers.values()

    def sql_schema(self, layer: str) -> str:
        """Return `<catalog>_<env>_<layer>`, or `<catalog>.<env>_<layer>` if the catalog is Spark's current one."""
        separator = "." if self.catalog == self.spark.catalog.currentCatalog() else "_"
        return f"{self.catalog}{separator}{self.name}_{layer}"

    def register_views(self) -> list[str]:
        """Recreate all views, for a catalog that was not in use when the tables were committed."""
        snapshots = {
            self.sql_schema(name): layer.snapshot()
            for name, layer in self.layers.items()
        }
        return [
            view
            for schema, snapshot in snapshots.items()
            for view in publish_views(schema, snapshot, snapshot.versions)
        ]

    def exists(self) -> bool:
        return FileSystem(self.spark).exists(self.path)

    def create(self) -> None:
        """Create any missing folders, leaving existing files and tables unchanged."""
        fs = FileSystem(self.spark)
        for folder in (self.landing, *(layer.path for layer in self.layers.values())):
            fs.make_folder(folder)


@dataclass(frozen=True)
class Warehouse:
    """The root folder for catalogs, on a file system shared by all executors.

    With `sql_names`, each commit also updates its tables' views in the Spark catalog to the new versions.
    """

    spark: SparkSession
    root: str
    sql_names: bool = True

    @classmethod
    def temporary(cls, spark: SparkSession, sql_names: bool = False) -> Warehouse:
        """Create an empty warehouse in shared scratch space for trial runs, which must not overwrite real views."""
        return cls(spark, scratch_folder(spark), sql_names)

    def environment(self, catalog: str, env: str) -> Environment:
        return Environment(self, catalog, env)
