"""Load football tracking deliveries into Parquet tables, and run reports on them."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchtrace import catalog
from pitchtrace.plans.loading import DeliveryError, load_deliveries
from pitchtrace.plans.merges import apply_matches
from pitchtrace.plans.strict_load import StrictLoad
from pitchtrace.plans.views import run_sql
from pitchtrace.session import get_session, get_local_session
from pitchtrace.sources import files
from pitchtrace.sources.inbox import FileInbox
from pitchtrace.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in catalog.discover_jobs().items():
            print(f"{name:31}{catalog.summary(job)}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pitchtrace").setLevel(logging.INFO)
    spark = get_local_session(options.cores) if options.cores else get_session()
    try:
        result_df = options.action(spark, options)
    except DeliveryError as exc:
        raise SystemExit(str(exc)) from exc
    if options.save:
        result_df.write.parquet(options.save)
        result_df = spark.read.parquet(options.save)
    result_df.show(options.rows, truncate=False)


def _load_command(spark: SparkSession, options: Namespace) -> DataFrame:
    input_dirs = options.tracking, options.metadata
    manifest_df = _build_manifest(spark, options, *input_dirs)
    if not options.whole_matches:
        return load_deliveries(
            manifest_df,
            *input_dirs,
            options.output,
            strict=options.strict,
            by_match=options.by_match,
            keep_unknown_fields=options.keep_unknown_fields,
        )
    if options.strict or options.by_match or options.keep_unknown_fields:
        raise SystemExit("--whole-matches does not go with the other ways to load")
    loader = StrictLoad(Store(spark, options.output))
    loader.run(FileInbox(manifest_df, *input_dirs))
    return loader.report()


def _replace_command(spark: SparkSession, options: Namespace) -> DataFrame:
    inbox = FileInbox(
        _build_manifest(spark, options, options.tracking), options.tracking
    )
    return apply_matches(Store(spark, options.store), inbox)


def _build_manifest(
    spark: SparkSession, options: Namespace, *input_dirs: str
) -> DataFrame:
    if options.manifest:
        return files.read_manifest(spark, options.manifest)
    if options.matches:
        match_rows = [(match_id,) for match_id in dict.fromkeys(options.matches)]
        return files.build_manifest(
            spark.createDataFrame(match_rows, "match_id string")
        )
    return files.build_manifest(files.list_delivered_matches(spark, *input_dirs))


def _run_command(spark: SparkSession, options: Namespace) -> DataFrame:
    job = catalog.discover_jobs()[options.job]
    if options.output is None:
        return job(spark, options.folder)
    if "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} writes no tables of its own; --save keeps its result"
        )
    return job(spark, options.folder, output=options.output)


def _sql_command(spark: SparkSession, options: Namespace) -> DataFrame:
    return run_sql(spark, options.folder, options.text)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pitchtrace", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name all jobs")

    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    common.add_argument(
        "--save", metavar="PATH", help="a new folder for the result, as Parquet"
    )
    common.add_argument(
        "--cores", type=int, help="size a session for this machine, not a cluster"
    )

    delivery = ArgumentParser(add_help=False, parents=[common])
    delivery.add_argument("tracking", help="folder of <match>_tracking.txt files")
    match_selection = delivery.add_mutually_exclusive_group()
    match_selection.add_argument(
        "--matches", nargs="+", metavar="ID", help="default: all delivered matches"
    )
    match_selection.add_argument(
        "--manifest", help="CSV file with match_id, metadata_file, tracking_file"
    )

    load = commands.add_parser(
        "load", parents=[delivery], help="load delivered files into a store"
    )
    load.set_defaults(action=_load_command)
    load.add_argument("metadata", help="folder of <match>_metadata.json files")
    load.add_argument("output", help="folder for the eight tables")
    for flag, help_text in {
        "--strict": "write nothing if a file is missing or anything in one is unsound",
        "--by-match": "give each match its own folder, so that it can be replaced later",
        "--keep-unknown-fields": "turn undeclared metadata fields into columns too",
        "--whole-matches": "take each match whole or not at all, and resume after a stop",
    }.items():
        load.add_argument(flag, action="store_true", help=help_text)

    replace = commands.add_parser(
        "replace",
        parents=[delivery],
        help="add or replace matches in a store's two fact tables",
    )
    replace.set_defaults(action=_replace_command)
    replace.add_argument("store", help="folder that was loaded with --by-match")

    run = commands.add_parser(
        "run", parents=[common], help="run a job on a folder of tables"
    )
    run.set_defaults(action=_run_command)
    run.add_argument(
        "job",
        choices=list(catalog.discover_jobs()),
        metavar="job",
        help="as named by list",
    )
    run.add_argument("folder", help="folder of <table>.parquet tables")
    run.add_argument("--output", help="folder for the tables that the job writes")

    sql = commands.add_parser(
        "sql", parents=[common], help="run Spark SQL on a store's tables"
    )
    sql.set_defaults(action=_sql_command)
    sql.add_argument("folder", help="folder of <table>.parquet tables")
    sql.add_argument("text", help="the statement")
    return parser
