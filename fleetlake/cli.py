"""Command-line interface: ``python -m fleetlake <command>``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.analytics import jobs as analytics_jobs
from fleetlake.functions.times import timestamp_literal
from fleetlake.incremental import jobs as incremental_jobs
from fleetlake.incremental.changes import merge_changes
from fleetlake.incremental.facts import load_rentals
from fleetlake.incremental.loads import IncrementalTable
from fleetlake.incremental.update import update_lake
from fleetlake.maintenance import jobs as maintenance_jobs
from fleetlake.maintenance.compaction import compact
from fleetlake.maintenance.erasure import erase_clients
from fleetlake.maintenance.versions import expire, roll_back, versions
from fleetlake.models import jobs as model_jobs
from fleetlake.plans import jobs as lake_jobs
from fleetlake.plans import publish
from fleetlake.plans.ingest import ingest
from fleetlake.plans.organize import organize
from fleetlake.plans.refresh import refresh
from fleetlake.plans.run import Outcome, Run, Status
from fleetlake.quality import jobs as quality_jobs
from fleetlake.quality.copies import verify_copies
from fleetlake.quality.gate import DEFAULT_THRESHOLDS, audit_and_publish_orders
from fleetlake.schema import (
    CLIENTS,
    LINES,
    ORDER_CHANGES,
    ORDERS,
    ORGANIZED_TABLES,
    SOURCE_TABLES,
)
from fleetlake.session import build_session
from fleetlake.sources.database import Connection, Database
from fleetlake.sources.extracts import ExtractSource
from fleetlake.sources.lake import Lake, Layer, StoredTables
from fleetlake.sources.tables import Tables
from fleetlake.streaming import jobs as stream_jobs
from fleetlake.streaming.runner import StreamOptions

# Read credentials from the environment to keep them out of process lists and shell history.
DB_USER_ENV_VAR = "FLEETLAKE_DB_USER"
DB_PASSWORD_ENV_VAR = "FLEETLAKE_DB_PASSWORD"


def _get_public_functions(*modules: object) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(function) is module and not name.startswith("_")
    }


JOBS: dict[str, Callable[..., DataFrame]] = _get_public_functions(
    lake_jobs,
    quality_jobs,
    incremental_jobs,
    analytics_jobs,
    model_jobs,
    maintenance_jobs,
)
STREAMS = _get_public_functions(stream_jobs)

PUBLISH_TARGETS = {
    "revenue": publish.REVENUE_STAR,
    "rentals": publish.RENTAL_STAR,
    "performance": publish.PERFORMANCE_STAR,
    "ready-made": publish.SUMMARY_DATASETS,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetlake").setLevel(logging.INFO)
    return args.command(SparkSession.getActiveSession() or build_session(), args) or 0


def _open_source(spark: SparkSession, args: argparse.Namespace) -> Tables:
    if args.extracts:
        return ExtractSource(spark, args.extracts, args.format)
    if missing := [
        name
        for name in (DB_USER_ENV_VAR, DB_PASSWORD_ENV_VAR)
        if name not in os.environ
    ]:
        raise SystemExit(f"Set {' and '.join(missing)} to read from MySQL")
    host, database = args.mysql
    connection = Connection.mysql(
        host,
        database,
        os.environ[DB_USER_ENV_VAR],
        os.environ[DB_PASSWORD_ENV_VAR],
        args.port,
    )
    return Database(spark, connection, args.connections)


def _report_outcomes(outcomes: Sequence[Outcome]) -> int:
    """Print each dataset's outcome and return 1 if any failed."""
    for outcome in outcomes:
        detail = f"{outcome.row_count} rows" if outcome.stored else outcome.reason
        gaps = "".join(f", {table} is {gap}" for table, gap in outcome.gaps.items())
        print(f"{outcome.status:8}{outcome.layer}/{outcome.dataset}: {detail}{gaps}")
    return int(any(outcome.status is Status.FAILED for outcome in outcomes))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    result = refresh(
        _open_source(spark, args),
        Lake.at(spark, args.lake),
        args.tables,
        resume=args.resume,
    )
    _report_outcomes(result.outcomes)
    return 1 if result.failures else 0


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    return _report_outcomes(
        ingest(
            Run(),
            _open_source(spark, args),
            Lake.at(spark, args.lake).ingestion,
            args.tables,
        )
    )


def _organize(spark: SparkSession, args: argparse.Namespace) -> int:
    lake = Lake.at(spark, args.lake)
    return _report_outcomes(
        organize(Run(), StoredTables(lake.ingestion), lake.organization, args.tables)
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> int:
    lake = Lake.at(spark, args.lake)
    datasets = [dataset for name in args.only for dataset in PUBLISH_TARGETS[name]]
    return _report_outcomes(
        publish.publish(Run(), StoredTables(lake.organization), lake.query, datasets)
    )


def _verify(spark: SparkSession, args: argparse.Namespace) -> int:
    ingestion = Lake.at(spark, args.lake).ingestion
    if not (tables := ingestion.datasets()):
        raise SystemExit(f"Nothing has been ingested into {args.lake}")
    results = verify_copies(
        _open_source(spark, args), StoredTables(ingestion), tables
    ).collect()
    for table, source_rows, copied_rows, same_columns, same_rows in sorted(results):
        print(
            f"{'equal' if same_columns and same_rows else 'differs':8}{table}: {copied_rows} of {source_rows} rows"
        )
    return (
        0 if all(result.same_columns and result.same_rows for result in results) else 1
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    load = IncrementalTable(Lake.at(spark, args.lake).ingestion).load(
        _open_source(spark, args).read(ORDERS)
    )
    print(
        f"Run {load.run} added {load.row_count} rows, up to {load.high_water_mark}"
        if load
        else "Nothing new"
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    months = merge_changes(
        Lake.at(spark, args.lake).organization,
        _open_source(spark, args).read(ORDER_CHANGES),
    )
    print(f"Changed orders of {len(months)} recording months")


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    update = update_lake(_open_source(spark, args), Lake.at(spark, args.lake))
    print(
        f"Update {update.number} took {', '.join(update.changed_tables)}"
        if update.changed_tables
        else "Nothing new"
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake.at(spark, args.lake)
    orders, lines = map(StoredTables(lake.organization).read, (ORDERS, LINES))
    months = load_rentals(
        lake.query,
        orders.where(F.col("dt_registro") >= timestamp_literal(args.since)),
        lines,
    )
    print(f"Rewrote {len(months)} months of the rental fact")


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    source = _open_source(spark, args)
    thresholds = {check: getattr(args, check) for check in DEFAULT_THRESHOLDS}
    audit = audit_and_publish_orders(
        Lake.at(spark, args.lake).organization,
        source.read(ORDERS),
        source.read(CLIENTS),
        thresholds,
    )
    print(
        f"Held in {audit.held_in}: too many {', '.join(audit.failed)}"
        if audit.failed
        else "Published"
    )
    return int(bool(audit.failed))


def _get_layer(spark: SparkSession, args: argparse.Namespace) -> Layer:
    return getattr(Lake.at(spark, args.lake), args.layer)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        "Compacted"
        if compact(_get_layer(spark, args), args.dataset, args.by, args.rows_per_file)
        else "Already compact"
    )


def _versions(spark: SparkSession, args: argparse.Namespace) -> int:
    layer = _get_layer(spark, args)
    if args.restore is not None:
        roll_back(layer, args.dataset, args.restore)
    folders_to_delete = (
        [] if args.keep is None else expire(layer, args.dataset, args.keep)
    )
    for version in versions(layer, args.dataset):
        print(f"{version.state:8}{version.number}")
    return _report_folders_to_delete(folders_to_delete)


def _erase(spark: SparkSession, args: argparse.Namespace) -> int:
    erasure = erase_clients(Lake.at(spark, args.lake), spark.read.parquet(args.clients))
    for dataset in erasure.rewritten:
        print(f"erased  {dataset}")
    return _report_folders_to_delete(erasure.leftovers)


def _report_folders_to_delete(folders: Sequence[str]) -> int:
    """Print the folders that must be deleted with the storage system's tools and return 1 if there are any."""
    for folder in folders:
        print(f"delete  {folder}")
    return int(bool(folders))


def _parse_job_settings(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into keyword arguments using the job's type hints."""
    type_hints, settings = get_type_hints(job), {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in list(inspect.signature(job).parameters)[2:]:
            raise SystemExit(f"{job.__name__} has no parameter {name}")
        value_type = (get_args(type_hints[name]) or [type_hints[name]])[0]
        parse = date.fromisoformat if value_type is date else value_type
        settings[name] = (
            list(map(parse, raw_value.split(",")))
            if get_origin(type_hints[name]) is Sequence
            else parse(raw_value)
        )
    return settings


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    options = StreamOptions(args.files_per_batch, args.every)
    STREAMS[args.stream](
        args.landing, Lake.at(spark, args.lake), options
    ).awaitTermination()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    lake_kwargs = (
        {"lake_dir": args.lake}
        if "lake_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(spark, args.data, **lake_kwargs | _parse_job_settings(job, args.set))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--lake", required=True, metavar="FOLDER", help="the lake's root"
    )

    source_parser = argparse.ArgumentParser(add_help=False)
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--extracts", metavar="FOLDER", help="read one file or folder per table"
    )
    source_group.add_argument(
        "--mysql",
        nargs=2,
        metavar=("HOST", "DATABASE"),
        help=f"read as ${DB_USER_ENV_VAR} with ${DB_PASSWORD_ENV_VAR}",
    )
    source_parser.add_argument(
        "--format",
        choices=["parquet", "orc"],
        default="parquet",
        help="of the extracts",
    )
    source_parser.add_argument("--port", type=int, default=3306, help="of MySQL")
    source_parser.add_argument(
        "--connections", type=int, default=8, help="to MySQL, per large table"
    )

    parser = argparse.ArgumentParser(
        prog="fleetlake", description="Build and query a vehicle-rental lakehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable | None, description: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    refresh_parser = add_command(
        "refresh", _refresh, "rebuild all three layers", source_parser, lake_parser
    )
    refresh_parser.add_argument(
        "--resume", action="store_true", help="go on with an unfinished refresh"
    )
    refresh_parser.add_argument(
        "--tables", nargs="+", default=SOURCE_TABLES, metavar="TABLE", help="to ingest"
    )

    ingest_parser = add_command(
        "ingest",
        _ingest,
        "copy source tables to the ingestion layer",
        source_parser,
        lake_parser,
    )
    ingest_parser.add_argument(
        "--tables", nargs="+", default=SOURCE_TABLES, metavar="TABLE"
    )
    organize_parser = add_command(
        "organize",
        _organize,
        "clean ingested tables into the organization layer",
        lake_parser,
    )
    organize_parser.add_argument(
        "--tables", nargs="+", default=ORGANIZED_TABLES, metavar="TABLE"
    )
    publish_parser = add_command(
        "publish",
        _publish,
        "write the query layer from the organization layer",
        lake_parser,
    )
    publish_parser.add_argument(
        "--only", nargs="+", choices=PUBLISH_TARGETS, default=list(PUBLISH_TARGETS)
    )
    add_command(
        "verify",
        _verify,
        "check by checksum that the ingested tables equal the source",
        source_parser,
        lake_parser,
    )

    add_command(
        "load",
        _load,
        "ingest the orders recorded since the last load",
        source_parser,
        lake_parser,
    )
    add_command(
        "merge",
        _merge,
        "merge the change log into the organized orders",
        source_parser,
        lake_parser,
    )
    add_command(
        "update",
        _update,
        "take what is new in the source into the stored stars",
        source_parser,
        lake_parser,
    )
    backfill_parser = add_command(
        "backfill",
        _backfill,
        "add lately recorded organized orders to the rental fact",
        lake_parser,
    )
    backfill_parser.add_argument(
        "--since",
        required=True,
        type=date.fromisoformat,
        metavar="DAY",
        help="of recording",
    )
    audit_parser = add_command(
        "audit",
        _audit,
        "organize the orders, but publish them only if they pass the checks",
        source_parser,
        lake_parser,
    )
    for check, threshold in DEFAULT_THRESHOLDS.items():
        audit_parser.add_argument(
            f"--{check.replace('_', '-')}",
            type=Fraction,
            default=threshold,
            metavar="SHARE",
        )

    dataset_parser = argparse.ArgumentParser(add_help=False)
    dataset_parser.add_argument("layer", choices=["ingestion", "organization", "query"])
    dataset_parser.add_argument("dataset")
    compact_parser = add_command(
        "compact",
        _compact,
        "rewrite a dataset and its deltas into few ordered files",
        dataset_parser,
        lake_parser,
    )
    compact_parser.add_argument("--by", default="nr_pedido", metavar="COLUMN")
    compact_parser.add_argument("--rows-per-file", type=int, default=10_000_000)
    versions_parser = add_command(
        "versions",
        _versions,
        "list, restore or expire a dataset's versions",
        dataset_parser,
        lake_parser,
    )
    versions_parser.add_argument("--restore", type=int, metavar="VERSION")
    versions_parser.add_argument(
        "--keep",
        type=int,
        metavar="COUNT",
        help="expire all but so many and the current one",
    )
    erase_parser = add_command(
        "erase", _erase, "erase clients' personal data from all layers", lake_parser
    )
    erase_parser.add_argument(
        "--clients", required=True, metavar="PARQUET", help="with the column cd_cliente"
    )

    stream_parser = add_command(
        "stream", _stream, "keep a dataset current from landing files", lake_parser
    )
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--landing",
        required=True,
        metavar="FOLDER",
        help="with one sub-folder per table",
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; else stop when caught up",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=StreamOptions.files_per_batch
    )

    add_command("jobs", None, "list the jobs that 'run' knows")
    run_parser = add_command("run", _run, "run one job or report")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="a lake, or Parquet extracts"
    )
    run_parser.add_argument(
        "--lake", metavar="FOLDER", help="where a job that stores datasets puts them"
    )
    run_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the whole result, as Parquet",
    )
    run_parser.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="such as cutoff=2025-01-01",
    )
    run_parser.add_argument(
        "--rows", type=int, default=40, help="to show if there is no --output"
    )
    return parser
