"""Job entry points that build part of a lake and return the result.

Jobs read from ``data_dir``, which is a lake or a folder of raw Parquet extracts. They write to the lake at
``lake_dir``, or to a new lake in the shared folder if it is omitted.
"""

import warnings
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.text import ACTIVE
from fleetlake.operators.relational import union_all
from fleetlake.plans import dimensions, publish, summaries
from fleetlake.plans.ingest import ingest
from fleetlake.plans.inventory import build_inventory, schema_report
from fleetlake.plans.organize import clean, open_organized, open_raw, organize
from fleetlake.plans.refresh import refresh
from fleetlake.plans.rentals import VehicleJoinMode
from fleetlake.plans.run import Dataset, Run, Status
from fleetlake.schema import (
    CLIENTS,
    CORE_TABLES,
    EMPLOYEES,
    LINES,
    ORDERS,
    ORGANIZED_TABLES,
    SOURCE_TABLES,
    VEHICLES,
)
from fleetlake.session import scratch_folder, create_small_df
from fleetlake.sources.lake import Lake, Layer, StoredTables
from fleetlake.sources.tables import Tables


def ingest_source_tables(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    tables: Sequence[str] = SOURCE_TABLES,
) -> DataFrame:
    """Copy the source tables to the ingestion layer and report each outcome. Failures are isolated per table."""
    outcomes = ingest(
        Run(), open_raw(spark, data_dir), Lake.at(spark, lake_dir).ingestion, tables
    )
    return create_small_df(
        spark,
        [
            (
                outcome.dataset,
                outcome.status.value,
                outcome.row_count,
                outcome.column_count,
                outcome.reason,
            )
            for outcome in outcomes
        ],
        "table_name string, outcome string, row_count bigint, column_count int, error string",
    )


def organize_all_tables(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    tables: Sequence[str] = ORGANIZED_TABLES,
) -> DataFrame:
    """Ingest and organize the tables, and report input and output row counts. Failures are isolated per table."""
    lake, run = Lake.at(spark, lake_dir), Run()
    ingested = ingest(run, open_raw(spark, data_dir), lake.ingestion, tables)
    organized = organize(run, lake.ingestion, lake.organization, tables)
    report = [
        (
            (after.dataset, Status.WRITTEN.value, before.row_count, after.row_count)
            if after.stored
            else (after.dataset, Status.FAILED.value, None, None)
        )
        for before, after in zip(ingested, organized, strict=True)
    ]
    return create_small_df(
        spark,
        report,
        "table_name string, outcome string, rows_in bigint, rows_out bigint",
    )


def _organize_and_read(
    spark: SparkSession, data_dir: str, lake_dir: str | None, table: str
) -> DataFrame:
    lake, run = Lake.at(spark, lake_dir), Run()
    organize(run, open_raw(spark, data_dir), lake.organization, [table])
    run.raise_for_failures()
    return lake.organization.read(table)


def organize_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Organize orders: deduplicate, map status codes to labels, and add rental days and calculated amount."""
    return _organize_and_read(spark, data_dir, lake_dir, ORDERS)


def organize_order_lines(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Organize order lines: clean plates and full-length remarks, then deduplicate."""
    return _organize_and_read(spark, data_dir, lake_dir, LINES)


def organize_clients(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Organize clients: clean text, parse the sign-up date, then deduplicate."""
    return _organize_and_read(spark, data_dir, lake_dir, CLIENTS)


def organize_vehicles(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Organize vehicles and enrich them with model attributes."""
    return _organize_and_read(spark, data_dir, lake_dir, VEHICLES)


def organize_employees(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Organize employees: clean names, parse hire and termination dates, then deduplicate."""
    return _organize_and_read(spark, data_dir, lake_dir, EMPLOYEES)


def clients_deduplicated_before_cleaning(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Drop exact duplicate clients before cleaning, to reconcile with counts computed in that order."""
    return clean(open_raw(spark, data_dir).read(CLIENTS).distinct())


def _publish_and_read(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None,
    dataset: Dataset,
    tables: Tables | None = None,
) -> DataFrame:
    """Publish one dataset from ``tables`` (by default the organized tables in ``data_dir``) and read it back."""
    query_layer = Lake.at(spark, lake_dir).query
    run = Run()
    publish.publish(
        run,
        tables or open_organized(spark, data_dir),
        query_layer,
        [replace(dataset, optional=())],
    )
    run.raise_for_failures()
    return StoredTables(query_layer).read(dataset.name)


def _build_datasets(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None,
    datasets: Sequence[Dataset],
    link: VehicleJoinMode = VehicleJoinMode.LINES,
) -> tuple[Layer, list[str]]:
    """Publish ``datasets``, first materializing any upstream organized tables missing from ``data_dir``.

    Return the query layer and the names of the datasets written. Failures are raised after all other
    writes finish. A failed optional lookup table only emits a warning.
    """
    source_layer = Lake.at(spark, data_dir).organization
    lake = Lake.at(spark, lake_dir)
    run = Run()
    missing_tables = [
        table
        for table in publish.get_upstream_tables(datasets)
        if not source_layer.has(table)
    ]
    organize(run, open_raw(spark, data_dir), lake.organization, missing_tables)
    outcomes = publish.publish(
        run, StoredTables(source_layer, lake.organization), lake.query, datasets, link
    )
    run.raise_for_failures(publish.get_optional_tables(datasets))
    for outcome in outcomes:
        for table, reason in outcome.gaps.items():
            warnings.warn(
                f"{outcome.dataset} was written, but {table} is {reason}", stacklevel=3
            )
    return lake.query, [outcome.dataset for outcome in outcomes if outcome.stored]


def _build_and_read_last(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None,
    datasets: Sequence[Dataset],
    link: VehicleJoinMode = VehicleJoinMode.LINES,
) -> DataFrame:
    return StoredTables(
        _build_datasets(spark, data_dir, lake_dir, datasets, link)[0]
    ).read(datasets[-1].name)


def dim_time(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the time dimension of distinct rental start dates."""
    # Organizing does not change rental dates, so fall back to raw orders and avoid the deduplication shuffle.
    tables = StoredTables(
        Lake.at(spark, data_dir).organization, open_raw(spark, data_dir)
    )
    return _publish_and_read(spark, data_dir, lake_dir, publish.TIME, tables)


def dim_client(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the client dimension, with type code, type name and driving licence."""
    return _publish_and_read(spark, data_dir, lake_dir, publish.CLIENT)


def dim_vehicle(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the vehicle dimension, with model and maker."""
    return _publish_and_read(spark, data_dir, lake_dir, publish.VEHICLE)


def dim_location(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the location dimension, keeping each city's state code even if it is unmatched."""
    return _publish_and_read(spark, data_dir, lake_dir, publish.LOCATION)


def dim_location_known_states(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish a variant of the location dimension with unmatched state codes set to null."""
    build = partial(dimensions.location_dimension, keep_unknown_state=False)
    dataset = replace(publish.LOCATION, name="dim_localizacao_validada", build=build)
    return _publish_and_read(spark, data_dir, lake_dir, dataset)


def dim_agency(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the agency dimension, with city and state."""
    return _publish_and_read(spark, data_dir, lake_dir, publish.AGENCY)


def clients_per_type(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the number of clients of each type."""
    return _publish_and_read(spark, data_dir, lake_dir, publish.CLIENTS_PER_TYPE)


def client_order_lines(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish every order line with the client who ordered it."""
    return _publish_and_read(spark, data_dir, lake_dir, publish.CLIENT_LINES)


def client_lines_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lines to clients on order number = client code, and flag incorrect matches."""
    tables = open_organized(spark, data_dir)
    return summaries.join_lines_to_clients_by_order_number(
        tables.read(CLIENTS), tables.read(ORDERS), tables.read(LINES)
    )


def active_orders(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    status: str = ACTIVE,
) -> DataFrame:
    """Publish organized orders filtered by status label (active by default)."""
    return _build_and_read_last(
        spark, data_dir, lake_dir, [publish.filtered_orders(status)]
    )


def order_totals(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish all organized orders with their calculated total (rental days times amount)."""
    return _build_and_read_last(spark, data_dir, lake_dir, [publish.CALCULATED_ORDERS])


def publish_query_layer(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the four summary datasets and return their row counts and control totals."""
    return publish.control_totals(
        *_build_datasets(spark, data_dir, lake_dir, publish.SUMMARY_DATASETS)
    )


def star_revenue(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    link: VehicleJoinMode = VehicleJoinMode.LINES,
) -> DataFrame:
    """Build the revenue star and return its fact: revenue and days per client and vehicle."""
    return _build_and_read_last(spark, data_dir, lake_dir, publish.REVENUE_STAR, link)


def star_rentals(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    link: VehicleJoinMode = VehicleJoinMode.LINES,
) -> DataFrame:
    """Build the rental star schema and return its fact table: one row per order and vehicle."""
    return _build_and_read_last(spark, data_dir, lake_dir, publish.RENTAL_STAR, link)


def rental_fact_complete(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish a rental fact table that keeps every order and flags unmatched clients, vehicles and agencies."""
    return _publish_and_read(spark, data_dir, lake_dir, publish.COMPLETE_RENTALS)


def star_vehicle_performance(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    link: VehicleJoinMode = VehicleJoinMode.LINES,
) -> DataFrame:
    """Build the performance star schema and return its fact table: rentals, days and revenue per vehicle and agency."""
    return _build_and_read_last(
        spark, data_dir, lake_dir, publish.PERFORMANCE_STAR, link
    )


def facts_old_key_comparison(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compare row counts and revenue of the three facts when joined via order lines and on the legacy order-number key."""
    root = lake_dir or scratch_folder(spark, "lake")
    run = Run()
    datasets = [publish.CLIENT, publish.VEHICLE, publish.AGENCY, *publish.FACTS]
    layers = {
        join_mode: Layer(spark, join_mode, f"{root}/comparison/{join_mode}")
        for join_mode in VehicleJoinMode
    }
    for join_mode, layer in layers.items():
        publish.publish(
            run, open_organized(spark, data_dir), layer, datasets, join_mode
        )
    run.raise_for_failures()
    fact_names = [fact.name for fact in publish.FACTS]
    revenue = F.col("control_total").alias("revenue")
    return union_all(
        publish.control_totals(layer, fact_names).select(
            F.lit(join_mode.value).alias("link"), "dataset", "row_count", revenue
        )
        for join_mode, layer in layers.items()
    )


def lake_full_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh all three layers and return the row count and revenue of every dimension and fact table."""
    lake = Lake.at(spark, lake_dir)
    refresh(open_raw(spark, data_dir), lake).raise_for_failures()
    dataset_names = [dataset.name for dataset in publish.STAR_DATASETS]
    return publish.control_totals(lake.query, dataset_names).withColumnRenamed(
        "control_total", "revenue"
    )


def layer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every dataset in the lake at ``data_dir`` with its row count, file count and size in bytes."""
    return build_inventory(Lake.at(spark, data_dir))


def layer_schema_report(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = CORE_TABLES
) -> DataFrame:
    """List the columns of the raw tables with their cleaning rules."""
    return schema_report(spark, open_raw(spark, data_dir), tables)
