"""Run named dashboard reports and ad hoc SQL against a published environment."""

from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.concurrency import run_concurrently
from tillworks.errors import MissingTablesError
from tillworks.functions.money import total
from tillworks.operators.frames import union_with_label
from tillworks.plans import reports
from tillworks.plans.marts import CUSTOMER_SUMMARY, DAILY_SALES, PRODUCT_SALES, Mart
from tillworks.storage.warehouse import Environment, Warehouse


class Report(NamedTuple):
    build: Callable[..., DataFrame]
    marts: tuple[Mart, ...]
    revenue_column: str | None = None


REPORTS = {
    "kpis": Report(reports.kpis, (DAILY_SALES, CUSTOMER_SUMMARY), "total_revenue"),
    "revenue_trend": Report(reports.revenue_trend, (DAILY_SALES,), "revenue"),
    "top_products": Report(reports.top_products, (PRODUCT_SALES,), "revenue"),
    "unsold_products": Report(reports.unsold_products, (PRODUCT_SALES,)),
    "top_customers": Report(reports.top_customers, (CUSTOMER_SUMMARY,), "revenue"),
    "inactive_customers": Report(reports.inactive_customers, (CUSTOMER_SUMMARY,)),
}


def _require_environment(warehouse: Warehouse, catalog: str, env: str) -> Environment:
    environment = warehouse.environment(catalog, env)
    if not environment.exists():
        raise MissingTablesError(
            f"The catalog {environment.catalog} has no environment {environment.name}"
        )
    return environment


def run_report(
    warehouse: Warehouse, name: str, catalog: str, env: str, commit: int | None = None
) -> DataFrame:
    """Run one of `REPORTS` on the published marts as of a Gold commit (default: latest). No table is modified."""
    if name not in REPORTS:
        raise ValueError(
            f"There is no report {name!r}. Choose from: {', '.join(REPORTS)}"
        )
    gold = _require_environment(warehouse, catalog, env).gold.snapshot(commit)
    report = REPORTS[name]
    return report.build(*(gold.read(mart.name) for mart in report.marts))


def refresh_dashboard(warehouse: Warehouse, catalog: str, env: str) -> DataFrame:
    """Run every report against the same Gold snapshot and return each report's row count and total revenue."""
    commit = _require_environment(warehouse, catalog, env).gold.snapshot().commit

    def summarize_report(name: str) -> DataFrame:
        revenue_col = REPORTS[name].revenue_column
        revenue_aggs = (
            [total(F.sum(revenue_col)).alias("revenue")] if revenue_col else []
        )
        return run_report(warehouse, name, catalog, env, commit).agg(
            F.count("*").alias("row_count"), *revenue_aggs
        )

    return union_with_label(
        run_concurrently(warehouse.spark, summarize_report, REPORTS), "report"
    )


def run_sql(
    warehouse: Warehouse,
    query: str,
    catalog: str,
    env: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run Spark SQL against an environment's current tables, registered as temp views named `<layer>_<table>`.

    `:catalog`, `:env` and the other named `parameters` are bound as values, never interpolated into the query.
    """
    environment = _require_environment(warehouse, catalog, env)
    for layer_name, layer in environment.layers.items():
        snapshot = layer.snapshot()
        for table in snapshot.versions:
            snapshot.read(table).createOrReplaceTempView(f"{layer_name}_{table}")
    return warehouse.spark.sql(
        query,
        {"catalog": environment.catalog, "env": environment.name, **(parameters or {})},
    )
