"""Change data capture (CDC) merges for orders.

Each change record contains the order's full after-image. The change with the highest change number takes precedence.
Timestamps and arrival order are ignored because neither is monotonic.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.times import month_start
from fleetlake.operators.relational import (
    deduplicate_and_range_partition,
    make_key_prefilter,
    touched_by,
)
from fleetlake.plans.organize import clean, with_rental_measures
from fleetlake.schema import ORDERS
from fleetlake.session import materialize, staged_briefly
from fleetlake.sources.lake import Layer
from fleetlake.sources.partitioned import KeyedDataset, Partitioning

DELETED_ORDERS = "loc_pedido_locacao_deleted"

MUTABLE_COLUMNS = (
    "cd_cliente",
    "cd_agencia",
    "dt_locacao",
    "dt_entrega",
    "vl_total",
    "status",
)

# Available only in the original order record; the change log does not include them.
IMMUTABLE_COLUMNS = ("cd_funcionario", "dt_registro")

# Sentinel that sorts the original order record before all of its changes.
INITIAL_CHANGE_NUMBER = -(2**63)

# Changes never move an order to another partition, and most affect only the latest few partitions.
RECORDING_MONTH = Partitioning(
    "recording_month", lambda: month_start("dt_registro"), order=("nr_pedido",)
)
RECORDING_YEAR = Partitioning("recording_year", lambda: F.year("dt_registro"))


def is_delete() -> Column:
    """Return whether a change is a delete. Any other operation is an upsert."""
    return F.col("tp_operacao") == "D"


def get_latest_changes(change_log: DataFrame) -> DataFrame:
    """Return each order's latest change in a raw log, cleaned like an order, with ``nr_alteracao`` and ``deleted``."""
    change = F.struct("nr_alteracao", is_delete().alias("deleted"), *MUTABLE_COLUMNS)
    latest = change_log.groupBy("nr_pedido").agg(
        F.max_by(change, "nr_alteracao").alias("change")
    )
    return with_rental_measures(clean(latest.select("nr_pedido", "change.*")))


def apply_changes(orders: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply ``get_latest_changes`` output to organized orders, returning the key, mutable and derived columns."""
    columns = ["nr_pedido", *MUTABLE_COLUMNS, "qt_dias", "valor_total_calculado"]
    unchanged = orders.join(latest_changes, "nr_pedido", "left_anti")
    return unchanged.select(columns).unionByName(
        latest_changes.where(~F.col("deleted")).select(columns)
    )


def get_orders_dataset(organization: Layer) -> KeyedDataset:
    """Return the organized orders dataset, keyed and partitioned for merges."""
    return KeyedDataset(organization, ORDERS, ("nr_pedido",), RECORDING_MONTH)


def with_change_number(orders: DataFrame) -> DataFrame:
    """Add a null ``nr_alteracao`` column if it is missing, as it is before the first merge."""
    return (
        orders
        if "nr_alteracao" in orders.columns
        else orders.withColumn("nr_alteracao", F.lit(None).cast("long"))
    )


def append_new_orders(
    organization: Layer, incoming: DataFrame, labels: Mapping[str, Any] | None = None
) -> int:
    """Append the distinct, organized orders that are neither stored nor deleted, and return the number appended.

    If a change arrived before its order, keep the change and backfill only the columns missing from the change log.
    """
    orders = get_orders_dataset(organization)
    tombstones = _get_tombstones_dataset(organization)
    organization.declare(ORDERS, incoming.schema)
    datasets = (
        [orders, tombstones] if organization.recover(DELETED_ORDERS) else [orders]
    )
    with staged_briefly(incoming, organization.spark) as batch:
        prefilter, new_orders = make_key_prefilter(
            batch, "nr_pedido"
        ), with_change_number(batch)
        for dataset in datasets:
            incomplete = (
                prefilter(dataset.read())
                .where(F.col("dt_registro").isNull())
                .join(batch, "nr_pedido", "left_semi")
            )
            if not incomplete.isEmpty():
                originals = batch.select("nr_pedido", *IMMUTABLE_COLUMNS)
                backfilled = incomplete.drop(*IMMUTABLE_COLUMNS).join(
                    originals, "nr_pedido"
                )
                dataset.upsert(backfilled, replacing=incomplete.unionByName(backfilled))
            new_orders = new_orders.join(
                prefilter(dataset.read()), "nr_pedido", "left_anti"
            )

        partition_column = organization.record(ORDERS).partition_by
        output = (
            RECORDING_MONTH.arrange(new_orders)
            if partition_column
            else new_orders.hint("rebalance").sortWithinPartitions("nr_pedido")
        )
        return organization.append(ORDERS, output, labels)


def _get_tombstones_dataset(organization: Layer) -> KeyedDataset:
    return KeyedDataset(organization, DELETED_ORDERS, ("nr_pedido",), RECORDING_YEAR)


def merge_changes(organization: Layer, change_log: DataFrame) -> list[str | None]:
    """Merge a batch of the raw change log into the stored orders and return the rewritten recording months.

    Batches may arrive out of order or be replayed. Deletes leave a tombstone, so an older change cannot reinsert
    the order and a newer one can recover its immutable columns.
    """
    orders = get_orders_dataset(organization)
    organization.recover(ORDERS)
    live_orders = with_change_number(orders.read())
    pending = _prepare_merge(organization, live_orders, change_log)
    return orders.upsert(
        pending.where(~F.col("deleted")).select(live_orders.columns), replacing=pending
    )


def write_merged_orders(
    organization: Layer, raw_orders: DataFrame, change_log: DataFrame
) -> int:
    """Organize all orders and merge the raw change log in one shuffle and one write. Return the row count."""
    originals = with_change_number(clean(raw_orders))
    pending = _prepare_merge(organization, originals, change_log).select(
        *originals.columns, "deleted"
    )
    versions = deduplicate_and_range_partition(
        originals.withColumn("deleted", F.lit(False)).unionByName(pending), "nr_pedido"
    )
    is_last = F.col("nr_alteracao").eqNullSafe(
        F.max("nr_alteracao").over(Window.partitionBy("nr_pedido"))
    )
    current = with_rental_measures(
        versions.withColumn("is_last", is_last).where(
            F.col("is_last") & ~F.col("deleted")
        )
    )
    output = RECORDING_MONTH.tag(
        current.select(with_change_number(with_rental_measures(raw_orders)).columns)
    )
    month_column = RECORDING_MONTH.column
    return organization.overwrite(
        ORDERS,
        output.sortWithinPartitions(month_column, *RECORDING_MONTH.order),
        month_column,
    )


def _prepare_merge(
    organization: Layer, live_orders: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Return the latest changes not yet applied to ``live_orders``, after writing tombstones for the deletes."""
    tombstones = _get_tombstones_dataset(organization)
    tombstone_columns = ["nr_pedido", "nr_alteracao", *IMMUTABLE_COLUMNS]
    tombstones.declare(live_orders.select(tombstone_columns))
    latest_changes = materialize(get_latest_changes(change_log))
    existing_state = (
        live_orders.select(*tombstone_columns, F.lit(True).alias("is_live"))
        .unionByName(tombstones.read(), allowMissingColumns=True)
        .transform(make_key_prefilter(latest_changes, "nr_pedido"))
        .transform(touched_by, latest_changes, "nr_pedido")
        .groupBy("nr_pedido")
        .agg(
            F.max("nr_alteracao").alias("applied"),
            *(
                F.max(column).alias(column)
                for column in ("is_live", *IMMUTABLE_COLUMNS)
            ),
        )
    )

    change_number = F.col("nr_alteracao")
    applied_number = F.col("applied")
    # Tombstones are written first, so an interrupted merge can leave orders that still need to be deleted.
    is_incomplete_delete = (
        (change_number == applied_number) & F.col("deleted") & F.col("is_live")
    )
    is_pending = (
        applied_number.isNull()
        | (change_number > applied_number)
        | is_incomplete_delete
    )
    pending = materialize(
        latest_changes.join(existing_state, "nr_pedido", "left").where(is_pending)
    )
    tombstones.upsert(pending.where("deleted").select(tombstone_columns))
    return pending
