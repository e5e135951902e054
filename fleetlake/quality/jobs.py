"""Entry points for data quality reports. ``data_dir`` is a lake or a directory of raw Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.incremental.changes import MUTABLE_COLUMNS, get_latest_changes
from fleetlake.operators.relational import known_in
from fleetlake.plans.ingest import ingest
from fleetlake.plans.organize import deduplicate_orders, open_organized, open_raw
from fleetlake.plans.rentals import open_rentals
from fleetlake.plans.run import Run
from fleetlake.quality import anomalies, chronology, copies, keys, orders, values
from fleetlake.schema import CORE_TABLES, LINES, ORDER_CHANGES, ORDERS, VEHICLES
from fleetlake.sources.extracts import ExtractSource
from fleetlake.sources.lake import Lake, StoredTables


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's exact duplicates, rows that differ only in case or whitespace, and duplicate keys."""
    return keys.duplicate_rows(open_raw(spark, data_dir))


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client, vehicle and model keys that still have conflicting rows after cleaning."""
    return keys.conflicting_keys(open_raw(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values, whose rows a join would drop or fill with nulls."""
    return keys.orphan_references(open_raw(spark, data_dir))


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coverage and fan-out of the correct join keys with the incorrect ones used in legacy reports."""
    return keys.join_key_audit(open_raw(spark, data_dir))


def rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date strings and status codes that cleaning converts to null or unknown."""
    return values.rejected_values(open_raw(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the large tables: nulls, blanks, distinct values, skew and maximum string length."""
    return values.column_profile(open_raw(spark, data_dir))


def quarantine_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write accepted and quarantined orders to the organization layer; return the quarantined ones with reasons."""
    result = orders.screen_orders(
        open_raw(spark, data_dir).read(ORDERS),
        open_organized(spark, data_dir),
        Lake.at(spark, lake_dir).organization,
    )
    return result.quarantined.select("nr_pedido", "reasons", "vl_total")


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly order revenue with the rental fact table, breaking down excluded revenue by reason."""
    return orders.revenue_reconciliation(open_organized(spark, data_dir))


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose amount differs from the sum of their lines' daily rates times the days rented."""
    tables = open_organized(spark, data_dir)
    return orders.total_mismatches(tables.read(ORDERS), tables.read(LINES))


def vehicle_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals that overlap another order for the same vehicle."""
    return anomalies.find_double_bookings(open_rentals(spark, data_dir))


def daily_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose daily rate is an outlier for the vehicle's model."""
    tables = open_organized(spark, data_dir)
    return anomalies.daily_rate_outliers(tables.read(LINES), tables.read(VEHICLES))


def orders_outside_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders dated before client signup, employee hire or vehicle acquisition, or after employee termination."""
    return chronology.orders_outside_lifetimes(open_organized(spark, data_dir))


def change_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that are no-ops, have out-of-order timestamps, or conflict with whether their order exists."""
    raw_source = open_raw(spark, data_dir)
    return chronology.audit_change_log(
        raw_source.read(ORDERS), raw_source.read(ORDER_CHANGES)
    )


def order_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the change log merge: return the orders it would insert, delete or update, and the changed columns."""
    raw_source = open_raw(spark, data_dir)
    change_log = raw_source.read(ORDER_CHANGES)
    affected_orders = known_in(
        deduplicate_orders(raw_source.read(ORDERS)), change_log, "nr_pedido"
    ).select("nr_pedido", *MUTABLE_COLUMNS)
    return copies.row_differences(
        affected_orders,
        get_latest_changes(change_log).where(~F.col("deleted")),
        ["nr_pedido"],
    )


def verify_ingestion(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest missing tables, then verify all by checksum against ``data_dir``, which must hold extracts, not a lake."""
    source = ExtractSource(spark, data_dir)
    ingestion = Lake.at(spark, lake_dir).ingestion
    run = Run()
    ingest(
        run,
        source,
        ingestion,
        [table for table in CORE_TABLES if not ingestion.has(table)],
    )
    run.raise_for_failures()
    return copies.verify_copies(source, StoredTables(ingestion), CORE_TABLES)
