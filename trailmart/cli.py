"""Command-line interface, run as `python -m trailmart` or `spark-submit trailmart/__main__.py`."""

import argparse
import json
from collections.abc import Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from trailmart.catalog import named_queries
from trailmart.plans.backfill import FunnelBackfill
from trailmart.plans.build import BuildSettings, build_marts, build_report
from trailmart.plans.erasure import erase_clients, summarize_table_sizes
from trailmart.plans.incremental import INCREMENTAL_SPECS, IncrementalMart
from trailmart.plans.merge import merge_feed
from trailmart.plans.publish import publish_marts
from trailmart.quality.reconciliation import reconcile_build
from trailmart.rules import SiteRules
from trailmart.runtime import start_session, temporary_scratch
from trailmart.sources.events import read_events
from trailmart.sources.inputs import DailyFolders, NamedTable, ParquetTable
from trailmart.sources.revisions import DEFAULT_BUCKETS


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if getattr(arguments, "folders", None) and not arguments.days:
        parser.error("--folders needs --days")
    if arguments.command == "list":
        for name, query in named_queries().items():
            print(f"{name:30}{query.__doc__}")
        return
    spark = SparkSession.getActiveSession() or start_session()
    with temporary_scratch(spark):
        arguments.run(spark, arguments)


def _build(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build and write all six marts, resuming an incomplete build."""
    settings = _build_settings(arguments)
    built_marts = build_marts(spark, settings, arguments.rebuild)
    print("Built:", ", ".join(built_marts) or "nothing, all marts were finished")
    build_report(spark, settings).show()


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build all six marts as catalog tables in the target namespace."""
    publish_marts(spark, _build_settings(arguments))
    print("Published in:", arguments.target)


def _reconcile(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Reconcile the totals of a build's stored marts against its source."""
    reconcile_build(spark, _build_settings(arguments)).orderBy("mart", "measure").show(
        100, False
    )


def _erase(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rewrite a build's events and marts to a new location, excluding the given clients."""
    clients_df = spark.read.parquet(arguments.clients)
    cleaned_build = erase_clients(
        _build_settings(arguments), clients_df, arguments.destination
    )
    summarize_table_sizes(spark, cleaned_build).show()
    print(
        "To complete the erasure, delete the old events, the old marts and the client list."
    )


def _backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Backfill the daily funnel mart for a date range, skipping completed days."""
    job = FunnelBackfill(
        spark, arguments.shards, arguments.target, arguments.rules, arguments.date
    )
    print("Days built:", len(job.run(arguments.first_day, arguments.last_day)))


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge incoming events into the daily shards, skipping those already stored."""
    inserted_df = merge_feed(read_events(spark, arguments.source), arguments.shards)
    print("Events inserted:", inserted_df.count())


def _upsert(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Upsert events into an incremental mart, creating it on first use."""
    mart = IncrementalMart(
        spark, arguments.mart, arguments.target, arguments.rules, arguments.buckets
    )
    apply_events = mart.upsert if mart.table.revisions() else mart.create
    apply_events(read_events(spark, arguments.source), arguments.date)
    if arguments.compact:
        mart.table.compact()
    print("Revision:", mart.table.revisions()[-1])


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    result_df = named_queries()[arguments.name](spark, arguments.data)
    if arguments.target:
        result_df.write.parquet(arguments.target)
    else:
        result_df.show(truncate=40)


def _build_settings(arguments: argparse.Namespace) -> BuildSettings:
    if arguments.folders:
        source = DailyFolders(arguments.folders, *arguments.days, arguments.format)
    else:
        source = (
            NamedTable(arguments.table)
            if arguments.table
            else ParquetTable(arguments.source)
        )
    return BuildSettings(
        source, arguments.target, arguments.rules, arguments.shard_day, arguments.date
    )


def _load_site_rules(path: str) -> SiteRules:
    try:
        return SiteRules(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trailmart", description="Clickstream marts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--rules", required=True, type=_load_site_rules, help="SiteRules as JSON"
    )
    common_args.add_argument("--target", required=True, help="the folder to write to")
    today = datetime.now(timezone.utc).date()
    common_args.add_argument(
        "--date", type=date.fromisoformat, default=today, help="the build date"
    )

    mart_args = argparse.ArgumentParser(add_help=False, parents=[common_args])
    source_group = mart_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="a Parquet table of events")
    source_group.add_argument(
        "--table", help="the name of a catalog table or view of events"
    )
    source_group.add_argument(
        "--folders", help="the root of the export's daily folders"
    )
    mart_args.add_argument(
        "--days", nargs=2, metavar="yyyyMMdd", help="the first and last folder"
    )
    mart_args.add_argument(
        "--format", choices=("json", "parquet"), default="json", help="of folders"
    )
    mart_args.add_argument(
        "--shard-day", required=True, help="yyyyMMdd of the single-day funnel mart"
    )

    build = subparsers.add_parser("build", parents=[mart_args], help=_build.__doc__)
    build.add_argument(
        "--rebuild", action="store_true", help="replace finished marts too"
    )
    build.set_defaults(run=_build)

    for name, handler in (("publish", _publish), ("reconcile", _reconcile)):
        subparsers.add_parser(
            name, parents=[mart_args], help=handler.__doc__
        ).set_defaults(run=handler)

    erase = subparsers.add_parser("erase", parents=[mart_args], help=_erase.__doc__)
    erase.add_argument(
        "--clients", required=True, help="a Parquet table with user_pseudo_id"
    )
    erase.add_argument(
        "--destination", required=True, help="the folder for the new tables"
    )
    erase.set_defaults(run=_erase)

    backfill = subparsers.add_parser(
        "backfill", parents=[common_args], help=_backfill.__doc__
    )
    backfill.add_argument(
        "--shards", required=True, help="the folder of the daily shards"
    )
    backfill.add_argument("--first-day", required=True, help="yyyyMMdd")
    backfill.add_argument("--last-day", required=True, help="yyyyMMdd")
    backfill.set_defaults(run=_backfill)

    merge = subparsers.add_parser("merge", help=_merge.__doc__)
    merge.add_argument("--source", required=True, help="a Parquet table of events")
    merge.add_argument("--shards", required=True, help="the folder of the daily shards")
    merge.set_defaults(run=_merge)

    upsert = subparsers.add_parser(
        "upsert", parents=[common_args], help=_upsert.__doc__
    )
    upsert.add_argument("mart", choices=INCREMENTAL_SPECS)
    upsert.add_argument("--source", required=True, help="a Parquet table of events")
    upsert.add_argument(
        "--compact", action="store_true", help="then merge its changed folders"
    )
    upsert.add_argument(
        "--buckets", type=int, default=DEFAULT_BUCKETS, help="of the user mart"
    )
    upsert.set_defaults(run=_upsert)

    query = subparsers.add_parser("query", help=_query.__doc__)
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument("--data", required=True, help="the folder of the input tables")
    query.add_argument(
        "--target", help="a new folder for the result; by default it is shown"
    )
    query.set_defaults(run=_query)
    return parser
