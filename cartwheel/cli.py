"""The command line. Every command ends with exit status 0 only if its job succeeded."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cartwheel.catalog import PACKAGES, get_all_queries, get_package_queries
from cartwheel.incremental.jobs import INCREMENTAL_JOBS, apply_changes
from cartwheel.incremental.layers import IncrementalLayers
from cartwheel.landing.jobs import load_delivery
from cartwheel.plans import layers
from cartwheel.plans.compaction import compact_lines
from cartwheel.plans.erasure import erase_inactive_buyers
from cartwheel.plans.inventory import build_inventory
from cartwheel.plans.refresh import describe_run, refresh_all
from cartwheel.plans.sharing import export_summaries, report_headlines
from cartwheel.quality.reconciliation import reconcile_warehouse
from cartwheel.quality.rules import publish, store_rule_report
from cartwheel.session import build_session
from cartwheel.sources.raw import RawTables, Source
from cartwheel.sources.warehouse import Warehouse
from cartwheel.streaming.jobs import STREAM_JOBS, start_job
from cartwheel.workspace import temporary_work

Options = argparse.Namespace

log = logging.getLogger(__name__)


def _spark(options: Options) -> SparkSession:
    active = SparkSession.getActiveSession()
    return active or build_session(f"cartwheel-{options.command}", options.master)


def _warehouse(options: Options) -> Warehouse:
    return Warehouse(_spark(options), options.warehouse, options.buckets)


def _source(options: Options) -> Source:
    spark = _spark(options)
    if options.parquet:
        return RawTables(spark, options.source).source
    if options.quarantine:
        records = layers.validated_csv_source(spark, options.source, dict(options.file))
        return layers.with_quarantine(_warehouse(options), records)
    return layers.csv_source(
        spark, options.source, dict(options.file), options.infer_schema
    )


def _refresh(options: Options) -> None:
    """Rebuild all three layers from the source files."""
    warehouse = _warehouse(options)
    outcome = refresh_all(
        warehouse,
        _source(options),
        gate=options.gate,
        repeated_customers=options.quarantine,
    )
    describe_run(warehouse, outcome).withColumn("seconds", F.round("seconds", 1)).show(
        truncate=80
    )
    outcome.raise_if_failed()


def _bronze(options: Options) -> None:
    """Load the source files into the raw layer."""
    layers.refresh_bronze(_warehouse(options), _source(options))


def _silver(options: Options) -> None:
    """Rebuild the cleaned layer from the raw layer."""
    layers.refresh_silver(_warehouse(options), options.repeated_customers)


def _gold(options: Options) -> None:
    """Rebuild the summaries from the cleaned layer."""
    layers.refresh_gold(_warehouse(options))


def _export(options: Options) -> None:
    """Export the summaries as CSV."""
    export_summaries(_warehouse(options), options.output, single_file=not options.parts)


def _report(options: Options) -> None:
    """Print the headline figures."""
    figures = report_headlines(_warehouse(options))
    figures.withColumn("value", F.expr("format_number(value, '#,##0.##')")).show(
        truncate=False
    )


def _check(options: Options) -> None:
    """Show the tables and the quality rules, and fail if the layers do not add up."""
    warehouse = _warehouse(options)
    build_inventory(warehouse).show(truncate=False)
    store_rule_report(warehouse, layers.bronze_source(warehouse)).show(truncate=False)
    reconcile_warehouse(warehouse).show(truncate=False)


def _publish(options: Options) -> None:
    """Copy a table to the published layer, unless it breaks a hard rule."""
    warehouse, (layer, name) = _warehouse(options), options.table.split("/", 1)
    rows = publish(
        warehouse.table("published", name), warehouse.table(layer, name).read()
    )
    log.info("Published %d rows as published/%s", rows, name)


def _compact(options: Options) -> None:
    """Rewrite a table into fewer, larger files."""
    layer, name = options.table.split("/", 1)
    table = _warehouse(options).table(layer, name)
    rows = compact_lines(table) if name == "orders_consolidated" else table.compact()
    log.info("Rewrote %d rows", rows)


def _erase(options: Options) -> None:
    """Erase the buyers whose last purchase lies before a day from all three layers."""
    erase_inactive_buyers(_warehouse(options), options.before)


def _land(options: Options) -> None:
    """Check a delivery of CSV files, load its items and reviews, and quarantine bad records."""
    headers = load_delivery(_warehouse(options), options.delivery, options.batch)
    headers.groupBy("source_name", "header_status").count().show(truncate=False)


def _apply(options: Options) -> None:
    """Fold one batch of changes into a table."""
    apply_changes(options.job, _warehouse(options), options.changes, options.batch)


def _update(options: Options) -> None:
    """Carry a delivery of CSV files through all three layers, loading those first if new."""
    warehouse = _warehouse(options)
    tables = IncrementalLayers(warehouse)
    if not tables.is_loaded():
        tables.load(_source(options))
    tables.apply_folder(options.delivery, options.batch)


def _stream(options: Options) -> None:
    """Keep a table current from arriving files."""
    warehouse = _warehouse(options)
    running = start_job(
        options.job, warehouse, options.inbox, options.every, options.partitions
    )
    running.awaitTermination()


def _query(options: Options) -> None:
    """Run one query on a folder of Parquet extracts."""
    query = get_all_queries()[options.name]
    model = {"model_dir": options.model_dir} if options.model_dir else {}
    if model and "model_dir" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} has no model to keep")
    rows = query(_spark(options), options.data, **model)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show()


def _list(options: Options) -> None:
    """List the queries."""
    for package in PACKAGES:
        print(f"{package}:")
        for name, query in get_package_queries(package).items():
            print(f"  {name:30} {inspect.getdoc(query).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands; ``run`` in its result is the function to call."""
    parser = argparse.ArgumentParser(
        "cartwheel", description="Marketplace analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit names"
    )
    parser.add_argument(
        "--buckets", type=int, help="of new tables that change batch by batch"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[[Options], None], warehouse: bool = True
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        if warehouse:
            added.add_argument(
                "--warehouse", required=True, help="folder of the stored tables"
            )
        return added

    refreshing = command(_refresh)
    updating = command(_update)
    refreshing.add_argument(
        "--gate", action="store_true", help="stop if a hard rule is broken"
    )
    for loading in (refreshing, updating, command(_bronze)):
        loading.add_argument(
            "--source", required=True, help="folder that holds <table>.csv"
        )
        loading.add_argument(
            "--file",
            nargs=2,
            action="append",
            default=[],
            metavar=("TABLE", "NAME"),
            help="read a table from a file with another name",
        )
        reading = loading.add_mutually_exclusive_group()
        reading.add_argument(
            "--infer-schema", action="store_true", help="guess the column types"
        )
        reading.add_argument(
            "--quarantine", action="store_true", help="set bad records aside"
        )
        reading.add_argument(
            "--parquet", action="store_true", help="read raw_<table>.parquet"
        )

    command(_silver).add_argument(
        "--repeated-customers",
        action="store_true",
        help="use one row of each customer id",
    )
    for run in (_gold, _report, _check):
        command(run)
    exporting = command(_export)
    exporting.add_argument("--output", required=True, help="folder for the CSV files")
    exporting.add_argument(
        "--parts", action="store_true", help="a folder of files per summary"
    )
    command(_erase).add_argument("--before", required=True, type=date.fromisoformat)
    for run in (_publish, _compact):
        command(run).add_argument(
            "table", help="for example silver/orders_consolidated"
        )

    for landing in (command(_land), updating):
        landing.add_argument(
            "--delivery", required=True, help="folder that holds <source>/*.csv"
        )
        landing.add_argument(
            "--batch", required=True, help="label; a repeated one is skipped"
        )

    applying = command(_apply)
    applying.add_argument("job", choices=INCREMENTAL_JOBS)
    applying.add_argument(
        "--changes", required=True, help="Parquet files of updates or reviews"
    )
    applying.add_argument(
        "--batch", required=True, help="label; a repeated one is skipped"
    )

    streaming = command(_stream)
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument(
        "--inbox", required=True, help="files arrive in <inbox>/<table>"
    )
    streaming.add_argument(
        "--every", help="such as '5 minutes'; by default stop when caught up"
    )
    streaming.add_argument(
        "--partitions", type=int, help="of the state, fixed at the first start"
    )

    querying = command(_query, warehouse=False)
    querying.add_argument("name", choices=get_all_queries(), metavar="NAME")
    querying.add_argument(
        "--data", required=True, help="folder that holds raw_<table>.parquet"
    )
    querying.add_argument(
        "--output", help="new folder for the result; by default show some rows"
    )
    querying.add_argument(
        "--model-dir", help="new folder where a trained model is to be kept"
    )
    command(_list, warehouse=False)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartwheel").setLevel(logging.INFO)
    with temporary_work():
        options.run(options)
