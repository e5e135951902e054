"""Incremental refresh that propagates source changes through all three layers into the stored star schemas.

Every step is idempotent. The affected rental keys are saved before any star schema changes, and the checkpoint is
committed only after all of them are updated, so the next update completes one that was interrupted at any point.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.incremental.changes import (
    append_new_orders,
    merge_changes,
    write_merged_orders,
)
from fleetlake.incremental.loads import LOAD_RUN_COLUMN, IncrementalTable, load_new_rows
from fleetlake.operators.relational import (
    known_in,
    make_key_prefilter,
    touched_by,
    union_all,
)
from fleetlake.plans import publish
from fleetlake.plans.facts import DIMENSION_KEYS, RENTAL_COLUMNS
from fleetlake.plans.ingest import ingest
from fleetlake.plans.organize import organize, organize_orders, organize_table
from fleetlake.plans.publish import BRIDGE, PERFORMANCE, RENTALS, REVENUE, STAR_DATASETS
from fleetlake.plans.run import Dataset, Run
from fleetlake.schema import KEYS, LINES, ORDER_CHANGES, ORDERS
from fleetlake.session import materialize
from fleetlake.sources.lake import Lake, Layer, StoredTables
from fleetlake.sources.tables import Tables

UPDATE_LABEL = "update"
PROGRESS = "update_progress"

# Append-only tables are loaded incrementally by key. Master tables are reloaded in full when they change.
APPEND_ONLY_TABLE_KEYS = {LINES: KEYS[LINES], ORDER_CHANGES: ("nr_alteracao",)}
MASTER_TABLES = tuple(
    table
    for table in publish.get_upstream_tables(STAR_DATASETS)
    if table not in BRIDGE.inputs
)

# The dimensions that facts depend on, keyed by the rental's foreign key column.
DIMENSIONS = {
    "cd_cliente": publish.CLIENT,
    "nr_placa": publish.VEHICLE,
    "cd_agencia": publish.AGENCY,
}
RENTAL_KEYS = ["nr_pedido", *DIMENSIONS]


@dataclass(frozen=True)
class Update:
    """The result of an update. Update 1 is a full build; an update with no changes keeps the previous number."""

    number: int
    changed_tables: list[str]


def update_lake(source: Tables, lake: Lake) -> Update:
    """Incrementally sync the lake with the source, so that each star schema matches a full rebuild.

    New orders are detected by record timestamp, and new order lines and changes by key. A master table is reloaded
    only if its checksum changed. Raises on any failure. After a full refresh, the next update restarts at update 1.
    """
    state = lake.query.hidden("state")
    checkpoint = _progress(lake) or {UPDATE_LABEL: 0, "checksums": {}, "loads": {}}
    checksums = _compute_checksums(source)
    run = Run(labels={UPDATE_LABEL: checkpoint[UPDATE_LABEL] + 1})
    changed_tables = [
        table
        for table, checksum in checksums.items()
        if checkpoint["checksums"].get(table) != checksum
    ]
    changed_masters = [table for table in MASTER_TABLES if table in changed_tables]
    ingest(run, source, lake.ingestion, changed_masters)
    run.raise_for_failures()
    IncrementalTable(lake.ingestion).load(source.read(ORDERS))
    for table in APPEND_ONLY_TABLE_KEYS.keys() & changed_tables:
        load_new_rows(
            lake.ingestion, table, source.read(table), APPEND_ONLY_TABLE_KEYS[table]
        )

    latest_loads = {
        table: max(map(int, lake.ingestion.partitions(table)), default=0)
        for table in (ORDERS, *APPEND_ONLY_TABLE_KEYS)
    }
    pending = {
        table: lake.ingestion.read(table)
        .where(F.col(LOAD_RUN_COLUMN) > checkpoint["loads"].get(table, 0))
        .drop(LOAD_RUN_COLUMN)
        for table, load_run in latest_loads.items()
        if load_run != checkpoint["loads"].get(table)
    }
    if not changed_masters and not pending:
        return Update(checkpoint[UPDATE_LABEL], [])
    empty_orders_df = lake.query.spark.range(0).select(
        F.lit(None).cast("long").alias("nr_pedido")
    )
    if checkpoint[UPDATE_LABEL]:
        _organize_new_rows(run, lake, pending, bool(changed_masters))
        _update_stars(
            run, lake, [empty_orders_df, *pending.values()], bool(changed_masters)
        )
    else:
        state.overwrite(PROGRESS, empty_orders_df)
        _run_full_build(run, lake)
    empty_keys_df = lake.query.read(BRIDGE.name).select(RENTAL_KEYS).limit(0)
    state.overwrite(
        PROGRESS,
        empty_keys_df,
        labels={**run.labels, "checksums": checksums, "loads": latest_loads},
    )
    return Update(run.labels[UPDATE_LABEL], [*pending, *changed_masters])


def _progress(lake: Lake) -> Mapping[str, Any] | None:
    """Return the last checkpoint, or None if it is missing or another job has overwritten its rentals or loads."""
    checkpoint = lake.query.hidden("state").recover(PROGRESS)
    bridge = lake.query.recover(BRIDGE.name)
    if not (
        checkpoint and checkpoint.labels and bridge and UPDATE_LABEL in bridge.labels
    ):
        return None
    table_metadata = [
        lake.ingestion.recover(table) for table in checkpoint.labels["loads"]
    ]
    last_load = IncrementalTable(lake.ingestion).last_load()
    partitioned_by_run = all(
        metadata and metadata.partition_by == LOAD_RUN_COLUMN
        for metadata in table_metadata
    )
    return (
        checkpoint.labels
        if partitioned_by_run
        and (last_load.run if last_load else 0) >= checkpoint.labels["loads"][ORDERS]
        else None
    )


def _compute_checksums(source: Tables) -> dict[str, str]:
    def compute_checksum(table: str) -> DataFrame:
        row_hash = (
            F.xxhash64(*APPEND_ONLY_TABLE_KEYS[table])
            if table in APPEND_ONLY_TABLE_KEYS
            else F.xxhash64(F.to_json(F.struct("*")))
        )
        checksum = F.concat_ws(
            " ", F.count("*"), F.sum(F.col("hash").cast("decimal(38)"))
        )
        return (
            source.read(table)
            .select(row_hash.alias("hash"))
            .agg(F.lit(table).alias("table"), checksum.alias("total"))
        )

    return dict(
        union_all(
            map(compute_checksum, (*MASTER_TABLES, *APPEND_ONLY_TABLE_KEYS))
        ).collect()
    )


def _run_full_build(run: Run, lake: Lake) -> None:
    raw = StoredTables(lake.ingestion)
    organize(run, raw, lake.organization, [LINES, *MASTER_TABLES])
    write_merged_orders(lake.organization, raw.read(ORDERS), raw.read(ORDER_CHANGES))
    publish.publish(run, StoredTables(lake.organization), lake.query, STAR_DATASETS)
    run.raise_for_failures()


def _organize_new_rows(
    run: Run, lake: Lake, pending: dict[str, DataFrame], masters_changed: bool
) -> None:
    if masters_changed:
        organize(run, lake.ingestion, lake.organization, MASTER_TABLES)
        run.raise_for_failures()
    if LINES in pending:
        lake.organization.amend(LINES, organize_table(pending[LINES]), KEYS[LINES])
    if ORDERS in pending:
        append_new_orders(lake.organization, organize_orders(pending[ORDERS]))
    if ORDER_CHANGES in pending:
        merge_changes(lake.organization, pending[ORDER_CHANGES])


def _update_stars(
    run: Run, lake: Lake, pending_dfs: Sequence[DataFrame], masters_changed: bool
) -> None:
    query_layer = lake.query
    state = lake.query.hidden("state")
    organized = StoredTables(lake.organization)
    order_keys_df = materialize(
        union_all(df.select("nr_pedido") for df in pending_dfs).distinct()
    )
    prefilter = make_key_prefilter(order_keys_df, "nr_pedido")
    bridge_df = query_layer.read(BRIDGE.name)
    changed_dfs = (
        touched_by(prefilter(organized.read(table)), order_keys_df, "nr_pedido")
        for table in BRIDGE.inputs
    )
    updates_df = materialize(BRIDGE.build(*changed_dfs))

    affected_dfs = [
        state.read(PROGRESS),
        touched_by(prefilter(bridge_df), order_keys_df, "nr_pedido"),
        updates_df,
    ]
    for foreign_key, dimension in DIMENSIONS.items() if masters_changed else ():
        old_df = query_layer.read(dimension.name)
        new_df = dimension.build(*map(organized.read, dimension.inputs))
        changed_keys_df = (
            old_df.union(new_df)
            .groupBy(*new_df.columns)
            .count()
            .where("count = 1")
            .select(new_df.columns[0])
        )
        affected_dfs.append(
            known_in(
                bridge_df, materialize(changed_keys_df.toDF(foreign_key)), foreign_key
            )
        )
    affected_keys_df = union_all(
        df.select(RENTAL_KEYS) for df in affected_dfs
    ).distinct()
    state.overwrite(PROGRESS, affected_keys_df, labels=state.record(PROGRESS).labels)

    dimensions_to_rebuild = (
        [publish.LOCATION, *DIMENSIONS.values()] if masters_changed else []
    )
    publish.publish(run, organized, query_layer, [publish.TIME, *dimensions_to_rebuild])
    run.raise_for_failures()
    query_layer.amend(BRIDGE.name, updates_df, ["nr_pedido"], order_keys_df, run.labels)
    _recompute_affected_facts(query_layer, state.read(PROGRESS), run.labels)


def _recompute_affected_facts(
    query_layer: Layer, affected_keys_df: DataFrame, labels: Mapping[str, Any]
) -> None:
    """Recompute fact rows for the affected orders, client-vehicle pairs and vehicles from the stored rentals."""
    rentals_df = query_layer.read(BRIDGE.name)

    def refresh_fact(fact: Dataset, candidates_df: DataFrame, *grain: str) -> None:
        grain_keys_df = materialize(affected_keys_df.select(*grain).distinct())
        df = fact.build(
            touched_by(candidates_df, grain_keys_df, *grain),
            *map(query_layer.read, fact.inputs[1:])
        )
        keys_df = grain_keys_df.withColumnsRenamed(RENTAL_COLUMNS)
        query_layer.amend(
            fact.name,
            fact.partitioning.tag(df) if fact.partitioning else df,
            keys_df.columns,
            keys_df,
            labels,
        )

    refresh_fact(
        RENTALS,
        rentals_df.transform(make_key_prefilter(affected_keys_df, "nr_pedido")),
        "nr_pedido",
    )
    refresh_fact(REVENUE, rentals_df, *DIMENSION_KEYS)
    refresh_fact(PERFORMANCE, rentals_df, "nr_placa")
