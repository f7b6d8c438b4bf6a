"""Run a job, a report or a query. A job that refuses to run says why and exits with status 1."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.directory import discover_queries
from tillworks.errors import Refusal
from tillworks.jobs.bronze import ingest_bronze, verify_delivery
from tillworks.jobs.dashboard import REPORTS, run_report, run_sql
from tillworks.jobs.gold import aggregate_gold
from tillworks.jobs.gold_merge import merge_gold
from tillworks.jobs.inventory import data_dictionary, inventory, table_history
from tillworks.jobs.maintenance import maintain_table
from tillworks.jobs.refresh import full_refresh
from tillworks.jobs.silver import backfill_silver, transform_silver
from tillworks.jobs.silver_merge import merge_silver
from tillworks.jobs.silver_tables import stored_rules
from tillworks.jobs.withdrawals import withdraw_records
from tillworks.rulebook import RETAIL
from tillworks.session import build_session
from tillworks.sources.delivery import FileDelivery, write_delivery
from tillworks.sources.inputs import RECORD_DELETIONS, read_extract, read_updates
from tillworks.storage.warehouse import LAYERS, Warehouse


class Commands:
    """The commands that work on one environment. The first line of each docstring is its help text."""

    def __init__(self, spark: SparkSession, options: Namespace) -> None:
        self._spark, self._options = spark, options
        warehouse = Warehouse(spark, options.warehouse)
        self._place = {
            "warehouse": warehouse,
            "catalog": options.catalog,
            "env": options.env,
        }
        self._environment = warehouse.environment(options.catalog, options.env)

    def setup(self) -> None:
        """Create the environment's landing folder and layers, if absent."""
        self._environment.create()
        print(f"Deliver files to {self._environment.landing}/<dataset>/")

    def seed(self) -> None:
        """Lay the raw tables of a data folder out as landed files."""
        delivery = write_delivery(
            read_extract(self._spark, self._options.data_dir), self._environment.landing
        )
        for dataset in delivery.multiline:
            print(
                f"Some values hold line breaks; read these files with --multiline {dataset}"
            )

    def verify(self) -> DataFrame:
        """Check the landed files against the announced numbers of records."""
        return verify_delivery(self._delivery(), dict(self._options.expected))

    def bronze(self) -> DataFrame:
        """Refresh Bronze from the landed files."""
        return ingest_bronze(
            **self._place, run_id=self._options.run_id, delivery=self._delivery()
        ).report

    def silver(self) -> DataFrame:
        """Refresh Silver and the quarantine from Bronze."""
        return transform_silver(**self._place, run_id=self._options.run_id).report

    def backfill(self) -> DataFrame:
        """Rebuild Silver under the rules as now declared, in place of the stored ones."""
        stored = stored_rules(self._environment.silver.snapshot())
        return backfill_silver(
            **self._place,
            old_rules=stored,
            new_rules=RETAIL,
            run_id=self._options.run_id,
        ).report

    def gold(self) -> DataFrame:
        """Refresh the marts from Silver."""
        return aggregate_gold(
            **self._place,
            run_id=self._options.run_id,
            only_if_stale=self._options.if_stale,
        ).report

    def refresh(self) -> DataFrame:
        """Refresh all three layers from the landed files."""
        run_ids = dict.fromkeys(LAYERS, self._options.run_id)
        return full_refresh(**self._place, run_ids=run_ids, delivery=self._delivery())

    def merge(self) -> DataFrame:
        """Merge new update batches into Silver, and what they change into the marts."""
        updates = read_updates(self._spark, self._options.data_dir)
        run_id = self._options.run_id
        merge_silver(
            **self._place,
            updates=updates,
            run_id=run_id,
            through_batch=self._options.through_batch,
        )
        return merge_gold(**self._place, run_id=run_id).report

    def withdraw(self) -> DataFrame:
        """Remove the records that senders took back from Silver and the marts."""
        source = self._spark, self._options.data_dir
        inputs = {
            "deletions": RECORD_DELETIONS.read(*source),
            "updates": read_updates(*source),
        }
        return withdraw_records(
            **self._place, **inputs, run_id=self._options.run_id
        ).report

    def report(self) -> DataFrame:
        """Run a dashboard report on the published marts."""
        return run_report(**self._place, name=self._options.name)

    def sql(self) -> DataFrame:
        """Run Spark SQL over the views <layer>_<table>."""
        return run_sql(**self._place, query=self._options.text)

    def register(self) -> None:
        """Create the tables' views in a catalog that was not in use when they were published."""
        print(*self._environment.register_views(), sep="\n")

    def inventory(self) -> DataFrame:
        """List the published tables with their rows and lineage."""
        return inventory(self._environment)

    def dictionary(self) -> DataFrame:
        """List the published columns with their types, nulls and table descriptions."""
        self._environment.register_views()
        return data_dictionary(self._environment)

    def history(self) -> DataFrame:
        """List the versions of a table."""
        return table_history(
            self._environment.layers[self._options.layer], self._options.table
        )

    def restore(self) -> None:
        """Make an earlier version of a table current again."""
        self._environment.layers[self._options.layer].restore(
            self._options.table, self._options.version
        )

    def compact(self) -> None:
        """Rewrite a table that appends or merges have scattered over many folders."""
        self._environment.layers[self._options.layer].compact(self._options.table)

    def maintain(self) -> None:
        """Compact a table, expire its older versions, and list the folders that can now be removed."""
        options = self._options
        layer = self._environment.layers[self._options.layer]
        print(
            *maintain_table(
                layer, options.table, options.keep_versions, options.file_mb << 20
            ),
            sep="\n",
        )

    def _delivery(self) -> FileDelivery:
        return FileDelivery(
            self._spark, self._environment.landing, multiline=self._options.multiline
        )


def _announcement(text: str) -> tuple[str, int]:
    dataset, rows = text.split("=")
    return dataset, int(rows)


def _get_help_text(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("%", "%%")


def build_parser() -> ArgumentParser:
    common, place, run, files, table = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    common.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder, instead of showing it",
    )
    common.add_argument("--rows", type=int, default=50, help="how many rows to show")
    place.add_argument(
        "--warehouse", required=True, help="a folder that all executors can reach"
    )
    place.add_argument("--catalog", default="retail")
    place.add_argument("--env", default="dev")
    run.add_argument(
        "--run-id", help="the id to put on the written rows; random if left out"
    )
    files.add_argument(
        "--multiline",
        action="append",
        default=[],
        choices=RETAIL.names,
        help="its quoted values may hold line breaks",
    )
    table.add_argument("layer", choices=LAYERS)
    table.add_argument("table")

    parser = ArgumentParser(prog="tillworks", description=__doc__)
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def command(method: Callable, *options: ArgumentParser) -> ArgumentParser:
        return commands.add_parser(
            method.__name__,
            help=_get_help_text(method),
            parents=[common, place, *options],
        )

    command(Commands.setup)
    command(Commands.seed).add_argument(
        "data_dir", help="the folder that holds the raw tables"
    )
    command(Commands.verify, files).add_argument(
        "expected", nargs="+", type=_announcement, metavar="DATASET=ROWS"
    )
    command(Commands.bronze, run, files)
    command(Commands.silver, run)
    command(Commands.backfill, run)
    command(Commands.gold, run).add_argument(
        "--if-stale", action="store_true", help="skip if Silver has not changed"
    )
    command(Commands.refresh, run, files)
    merge = command(Commands.merge, run)
    merge.add_argument("data_dir", help="the folder that holds the update tables")
    merge.add_argument(
        "--through-batch", type=int, help="leave later batches for another run"
    )
    command(Commands.withdraw, run).add_argument(
        "data_dir", help="the folder that holds the deletions and updates"
    )
    command(Commands.report).add_argument("name", choices=REPORTS)
    command(Commands.sql).add_argument("text")
    command(Commands.register)
    command(Commands.inventory)
    command(Commands.dictionary)
    command(Commands.history, table)
    command(Commands.restore, table).add_argument("version", type=int)
    command(Commands.compact, table)
    maintain = command(Commands.maintain, table)
    maintain.add_argument(
        "--keep-versions",
        type=int,
        required=True,
        help="how many versions stay readable",
    )
    maintain.add_argument(
        "--file-mb", type=int, default=128, help="the size of the compacted files"
    )

    query = commands.add_parser(
        "query", help="Run a check, an analysis or a trial of a job on a data folder."
    )
    names = query.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, function in discover_queries().items():
        names.add_parser(
            name, help=_get_help_text(function), parents=[common]
        ).add_argument("data_dir")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        if options.command == "query":
            result = discover_queries()[options.name](spark, options.data_dir)
        else:
            result = getattr(Commands(spark, options), options.command)()
    except (Refusal, ValueError) as refusal:
        print(refusal, file=sys.stderr)
        return 1

    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=False)
    return 0
