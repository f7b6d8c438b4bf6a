"""Trial runs of the jobs on a data directory. Each publishes to a new temporary warehouse in shared scratch space."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from tillworks.jobs.dashboard import refresh_dashboard
from tillworks.jobs.maintenance import expire_versions, build_storage_report
from tillworks.jobs.runs import Run
from tillworks.operators.frames import Tables, literal_frame, union_with_label
from tillworks.operators.joins import lookup
from tillworks.plans.marts import CUSTOMER_SUMMARY
from tillworks.plans.sales import Sales
from tillworks.rulebook import CUSTOMERS, ORDER_ITEMS, ORDERS, RETAIL, RuleSet
from tillworks.sources.inputs import (
    RECORD_DELETIONS,
    raw_table,
    read_extract,
    read_updates,
    update_table,
)
from tillworks.sources.queries import read_archive
from tillworks.storage.scratch import materialize
from tillworks.storage.warehouse import Environment, Warehouse

CATALOG, ENV = "retail", "dev"

# Run id used when a data directory's raw tables are read in place of Bronze.
EXTRACT_RUN_ID = "extract"


def create_temp_environment(spark: SparkSession) -> tuple[Warehouse, Environment]:
    warehouse = Warehouse.temporary(spark)
    return warehouse, warehouse.environment(CATALOG, ENV)


def _create_temp_environment_with_views(
    spark: SparkSession,
) -> tuple[Warehouse, Environment]:
    """Create a temporary environment that publishes views. A unique catalog name avoids replacing real views."""
    warehouse = Warehouse.temporary(spark, sql_names=True)
    return warehouse, warehouse.environment(f"trial_{uuid4().hex}", ENV)
