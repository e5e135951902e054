"""The organization layer: cleaned, typed and deduplicated tables.

Cleaning runs before deduplication, so rows that differ only in case or leading and trailing spaces are duplicates.
Conflicting rows with the same key are all kept, and are resolved when the dimensions are built.
"""

from collections.abc import Iterable
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from fleetlake.functions.text import clean_text, status_label, strict_date
from fleetlake.functions.times import days_between
from fleetlake.operators.relational import (
    deduplicate_and_range_partition,
    min_per_key,
    lookup,
)
from fleetlake.plans.run import Dataset, Outcome, Run
from fleetlake.schema import KEYS, LINES, MODELS, ORDERS, ORGANIZED_TABLES, VEHICLES
from fleetlake.sources.extracts import ExtractSource
from fleetlake.sources.lake import Lake, Layer, StoredTables
from fleetlake.sources.tables import Tables

# Prefix for model columns whose names collide with vehicle columns.
MODEL_PREFIX = "modelo_"


class CleaningRule(StrEnum):
    """The cleaning transformation applied to a column."""

    STATUS = "status"
    DATE = "date"
    TEXT = "text"
    NONE = "none"


def get_cleaning_rule(field: StructField) -> CleaningRule:
    """Infer a column's cleaning rule from its name and type. Source date columns have ``data`` in their names."""
    if field.name == "status":
        return CleaningRule.STATUS
    if "data" in field.name.lower():
        return CleaningRule.DATE
    return (
        CleaningRule.TEXT
        if isinstance(field.dataType, StringType)
        else CleaningRule.NONE
    )


def clean(table: DataFrame) -> DataFrame:
    """Apply each column's cleaning rule in a single projection. Supports any batch or streaming DataFrame."""
    return table.withColumns(
        {
            field.name: _clean_column(field)
            for field in table.schema
            if get_cleaning_rule(field) is not CleaningRule.NONE
        }
    )


def _clean_column(field: StructField) -> Column:
    column = F.col(f"`{field.name}`")
    rule = get_cleaning_rule(field)
    if rule is CleaningRule.STATUS:
        return status_label(column)
    if rule is CleaningRule.TEXT:
        return clean_text(column)
    is_temporal = isinstance(
        field.dataType, DateType | TimestampType | TimestampNTZType
    )
    return F.to_date(column) if is_temporal else strict_date(column.cast("string"))


def with_rental_measures(orders: DataFrame) -> DataFrame:
    """Add the rental duration in days (may be fractional or negative) and the calculated total (days times amount)."""
    return orders.withColumn(
        "qt_dias", days_between("dt_locacao", "dt_entrega")
    ).withColumn("valor_total_calculado", F.col("qt_dias") * F.col("vl_total"))


def organize_table(table: DataFrame) -> DataFrame:
    """Clean and deduplicate a table."""
    return clean(table).distinct()


def organize_orders(orders: DataFrame) -> DataFrame:
    """Clean and deduplicate orders, then add rental measures."""
    return with_rental_measures(organize_table(orders))


def organize_vehicles(vehicles: DataFrame, models: DataFrame) -> DataFrame:
    """Clean and deduplicate vehicles, then left-join model attributes. The join never changes the row count."""
    attributes = [column for column in models.columns if column.lower() != "cd_modelo"]
    vehicle_columns = {column.lower() for column in vehicles.columns}
    renames = {
        column: MODEL_PREFIX + column if column.lower() in vehicle_columns else column
        for column in attributes
    }
    model_lookup = min_per_key(
        clean(models), "cd_modelo", *attributes
    ).withColumnsRenamed(renames)
    return lookup(organize_table(vehicles), model_lookup, "cd_modelo", "left").select(
        *vehicles.columns, *renames.values()
    )


def organized_dataset(table: str) -> Dataset:
    """Return the dataset definition that cleans and deduplicates a table. Orders and vehicles also gain columns.

    Orders and lines are range-partitioned by order number, so updates can skip files outside the affected key ranges.
    """
    if table == VEHICLES:
        return Dataset(
            VEHICLES, (VEHICLES, MODELS), organize_vehicles, optional=(MODELS,)
        )
    if table not in (ORDERS, LINES):
        return Dataset(table, (table,), organize_table)

    def build_range_partitioned(raw_df: DataFrame) -> DataFrame:
        deduplicated = deduplicate_and_range_partition(clean(raw_df), *KEYS[table])
        return with_rental_measures(deduplicated) if table == ORDERS else deduplicated

    return Dataset(table, (table,), build_range_partitioned, ordered_by=KEYS[table])


def organize(
    run: Run, raw: Tables, organization: Layer, tables: Iterable[str] = ORGANIZED_TABLES
) -> list[Outcome]:
    """Overwrite the organized version of each raw table."""
    return run.write(raw, organization, map(organized_dataset, tables))


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Organize orders, deduplicating by order number only, since rows that share it are duplicates.

    Comparing only the key lets Spark prune the other columns from a scan, leaves the rows partitioned
    for the join to order lines, and keeps streaming state small.
    """
    return with_rental_measures(clean(orders.dropDuplicates(["nr_pedido"])))


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Clean order lines and deduplicate them by key, like ``deduplicate_orders``.

    Including the plate lets Spark optimize this step away when a query needs only each order's plates.
    """
    return clean(lines).dropDuplicates(["nr_pedido", "nr_item", "nr_placa"])


class OrganizedView:
    """A table source that organizes raw tables on read, without materializing them."""

    def __init__(self, raw: Tables):
        self._raw = raw

    def read(self, name: str) -> DataFrame:
        if name == ORDERS:
            return deduplicate_orders(self._raw.read(name))
        if name == LINES:
            return deduplicate_lines(self._raw.read(name))
        # Vehicles are returned without model attributes; callers that need them must join the models.
        return organize_table(self._raw.read(name))


def open_raw(spark: SparkSession, data_dir: str) -> Tables:
    """Open the raw tables in ``data_dir``, preferring its ingestion layer and falling back to Parquet extracts."""
    return StoredTables(
        Lake.at(spark, data_dir).ingestion, ExtractSource(spark, data_dir)
    )


def open_organized(spark: SparkSession, data_dir: str) -> Tables:
    """Open the organized tables in ``data_dir``. Tables missing from the organization layer are organized on read."""
    return StoredTables(
        Lake.at(spark, data_dir).organization, OrganizedView(open_raw(spark, data_dir))
    )
