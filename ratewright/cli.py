"""Load vendor rate feeds into a warehouse, build and export its star schema, and query it."""

import argparse
import datetime as dt
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from ratewright.operators.checks import WHOLE_ROW
from ratewright.plans.aliases import merge_aliases
from ratewright.plans.build import ChecksFailedError, build_marts, register_views
from ratewright.plans.export import export_marts
from ratewright.plans.full_run import run_all
from ratewright.plans.ingest import ingest, load_properties, preview_ingest
from ratewright.plans.refresh import LOOKBACK_DAYS, repair_since
from ratewright.quality.quarantine import reprocess_quarantine
from ratewright.quality.suite import CheckSuite
from ratewright.reports import REPORTS, run_report
from ratewright.session import get_session
from ratewright.sinks.versions import ConcurrentWriteError
from ratewright.sinks.warehouse import Warehouse
from ratewright.sources.feeds import FEEDS, Feed, parse_feed_list
from ratewright.sources.quoting import MalformedFileError
from ratewright.streaming.loading import DropFolderIngest

_SUMMARY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 on a failed check, a malformed file or a concurrent write."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ratewright").setLevel(logging.INFO)
    spark = get_session(
        args.master, dict(setting.partition("=")[::2] for setting in args.conf)
    )
    try:
        args.job(Warehouse.at(spark, args.warehouse, args.grain), args)
    except ChecksFailedError as exc:
        print(f"stopped by {exc}", file=sys.stderr)
        return 1
    except (ConcurrentWriteError, MalformedFileError) as exc:
        print(f"refused: {exc}", file=sys.stderr)
        return 1
    return 0


def _run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Ingest, build and export."""
    report = run_all(
        warehouse,
        args.feeds,
        args.exports,
        force=args.force,
        loaded_at=args.loaded_at,
        run_id=args.run_id,
        feeds=args.feed_list,
        lookback_days=args.lookback_days,
        full_refresh=args.full_refresh,
    )
    _show_summaries(report.loads, report.build.check_report(), report.exports)


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load vendor files into the landing and quarantine tables."""
    _show_summaries(
        ingest(warehouse, args.feeds, args.loaded_at, args.run_id, args.feed_list)
    )


def _preview(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show what loading vendor files would change."""
    _show_summaries(preview_ingest(warehouse, args.feeds, args.feed_list))


def _load_properties(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Overwrite the property table from a CSV file."""
    load_properties(warehouse, args.file)


def _build(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build or refresh the star schema and run its data quality checks."""
    result = build_marts(
        warehouse,
        force=args.force,
        lookback_days=args.lookback_days,
        full_refresh=args.full_refresh,
    )
    _show_summaries(result.check_report(), result.summary())
    if not args.force:
        result.raise_on_failure()


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export the star schema as Parquet."""
    _show_summaries(export_marts(warehouse, args.exports))


def _repair(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Backfill the fact table with recently loaded rates, regardless of rate date."""
    repair_since(warehouse, args.loaded_since)


def _reprocess(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Repair quarantined records and load those still missing from landing."""
    with warehouse.claimed():
        _write_or_show(
            reprocess_quarantine(warehouse.landing, warehouse.quarantine.read()), args
        )


def _merge_codes(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Remap rates with misspelt property codes to the canonical code."""
    _write_or_show(merge_aliases(warehouse), args)


def _unlock(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Release a stale warehouse lock left by a killed writer."""
    warehouse.unlock()


def _watch(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Ingest each new JSON Lines file in a directory once."""
    job = DropFolderIngest(warehouse, f"{warehouse.path}/streams/drops")
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(warehouse.spark.readStream.text(args.drops), **trigger).awaitTermination()
    _write_or_show(job.ledger.read(), args)


def _violations(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show the violations of a data quality check."""
    suite = CheckSuite(register_views(warehouse))
    _write_or_show(suite.violations(args.model, args.check, args.column), args)


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a report on the warehouse's tables."""
    _write_or_show(run_report(warehouse, args.name), args)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Query the warehouse's tables and models by name."""
    register_views(warehouse)
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _show_summaries(*summaries: DataFrame) -> None:
    for summary in summaries:
        summary.show(_SUMMARY_ROWS, truncate=False)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _load_feed_list(path: str) -> list[Feed]:
    try:
        return parse_feed_list(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _build_parser() -> argparse.ArgumentParser:
    parse_timestamp = dt.datetime.fromisoformat

    common_options = argparse.ArgumentParser(add_help=False)
    common_options.add_argument(
        "--warehouse", required=True, help="folder of the warehouse"
    )
    common_options.add_argument(
        "--grain",
        choices=("month", "day"),
        default="month",
        help="the warehouse's partition size",
    )
    common_options.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    common_options.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )

    feed_options = argparse.ArgumentParser(add_help=False)
    feed_options.add_argument(
        "--feeds", required=True, help="folder of the delivered files"
    )
    feed_options.add_argument(
        "--feed-list", type=_load_feed_list, default=FEEDS, help="TOML file of feeds"
    )

    ingest_options = argparse.ArgumentParser(add_help=False, parents=[feed_options])
    ingest_options.add_argument(
        "--loaded-at", type=parse_timestamp, help="default: now, in UTC"
    )
    ingest_options.add_argument(
        "--run-id", help="repeat an id to restart a load that died"
    )

    build_options = argparse.ArgumentParser(add_help=False)
    build_options.add_argument(
        "--force", action="store_true", help="go on after a failed check"
    )
    build_options.add_argument(
        "--full-refresh", action="store_true", help="rebuild the whole fact"
    )
    build_options.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)

    export_options = argparse.ArgumentParser(add_help=False)
    export_options.add_argument(
        "--exports", required=True, help="folder for the Parquet exports"
    )

    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    output_options.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )

    parser = argparse.ArgumentParser(prog="ratewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable, *options: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, parents=[common_options, *options], help=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command("run", _run, ingest_options, build_options, export_options)
    add_command("ingest", _ingest, ingest_options)
    add_command("load-properties", _load_properties).add_argument("file")
    add_command("build", _build, build_options)
    add_command("export", _export, export_options)
    add_command("preview", _preview, feed_options)
    add_command("repair", _repair).add_argument(
        "--loaded-since", type=parse_timestamp, required=True
    )
    add_command("reprocess", _reprocess, output_options)
    add_command("merge-codes", _merge_codes, output_options)
    add_command("unlock", _unlock)
    watch_parser = add_command("watch", _watch, output_options)
    watch_parser.add_argument(
        "--drops", required=True, help="folder in which the files arrive"
    )
    watch_parser.add_argument(
        "--every", help="keep watching at this interval, such as '10 minutes'"
    )
    violations_parser = add_command("violations", _violations, output_options)
    violations_parser.add_argument("model")
    violations_parser.add_argument("check")
    violations_parser.add_argument("column", nargs="?", default=WHOLE_ROW)
    report_parser = add_command("report", _report, output_options)
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    add_command("sql", _sql, output_options).add_argument("statement")
    return parser
