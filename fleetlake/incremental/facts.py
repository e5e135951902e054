"""Incremental updates to stored fact tables. All updates are idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.incremental.changes import apply_changes, get_latest_changes
from fleetlake.operators.relational import lookup, make_key_prefilter, touched_by
from fleetlake.plans.facts import (
    DIMENSION_KEYS,
    RENTAL_MONTH,
    rental_fact,
    revenue_fact,
)
from fleetlake.plans.rentals import rentals
from fleetlake.schema import (
    DIM_AGENCY,
    DIM_CLIENT,
    DIM_VEHICLE,
    RENTAL_FACT,
    REVENUE_FACT,
)
from fleetlake.session import materialize
from fleetlake.sources.lake import Layer
from fleetlake.sources.partitioned import KeyedDataset

# The revenue fact stores its update count in a label; applied changes are partitioned by the same update number.
UPDATES = "revenue_updates"
APPLIED_CHANGES = "fato_receita_changes"

# Above this fraction of affected vehicles, prefiltering the orders shuffles more rows than it saves.
LARGE_UPDATE_FRACTION = 0.25


def get_rental_fact_dataset(query_layer: Layer) -> KeyedDataset:
    """Return the rental fact dataset, partitioned by pick-up month as in the rental star schema."""
    return KeyedDataset(
        query_layer, RENTAL_FACT, ("id_locacao", "id_veiculo"), RENTAL_MONTH
    )


def update_revenue_fact(
    query_layer: Layer, orders: DataFrame, lines: DataFrame, change_log: DataFrame
) -> DataFrame | None:
    """Recompute revenue for the client-vehicle pairs affected by new changes in the raw log, and return those pairs.

    ``orders`` are the organized orders the stored fact was built from. Changes applied since then are tracked in the
    lake, so the log can be batched arbitrarily and replayed. If there are no new changes, write nothing and return
    None. A changed order affects its vehicles under both its previous client and the client in the change record.
    """
    state = query_layer.hidden("state")
    last_update = query_layer.recover(REVENUE_FACT).labels.get(UPDATES, 0)
    new_changes = get_latest_changes(change_log)
    orders_before = orders
    if last_update:
        state.recover(APPLIED_CHANGES)
        committed = state.read(APPLIED_CHANGES).where(F.col(UPDATES) <= last_update)
        latest = F.max_by(F.struct(*new_changes.columns[1:]), "nr_alteracao").alias(
            "applied"
        )
        applied = committed.groupBy("nr_pedido").agg(latest)
        is_newer = F.col("applied").isNull() | (
            F.col("nr_alteracao") > F.col("applied.nr_alteracao")
        )
        new_changes = (
            new_changes.join(applied, "nr_pedido", "left")
            .where(is_newer)
            .drop("applied")
        )
        orders_before = apply_changes(orders, applied.select("nr_pedido", "applied.*"))
    new_changes = materialize(new_changes)
    if new_changes.isEmpty():
        return None

    prefilter = make_key_prefilter(new_changes, "nr_pedido")
    former_clients = prefilter(orders_before).select(
        "nr_pedido", F.col("cd_cliente").alias("former_client")
    )
    pairs = materialize(
        lookup(
            prefilter(lines),
            new_changes.join(former_clients, "nr_pedido", "left"),
            "nr_pedido",
        )
        .select(
            F.explode(F.array("former_client", "cd_cliente")).alias("cd_cliente"),
            "nr_placa",
        )
        .dropna()
        .distinct()
    )
    orders_after = apply_changes(orders_before, new_changes).select(
        "nr_pedido", "cd_cliente", "vl_total", "qt_dias"
    )
    if (
        pairs.select("nr_placa").distinct().count()
        > LARGE_UPDATE_FRACTION * query_layer.read(DIM_VEHICLE).count()
    ):
        candidates = rentals(orders_after, lines)
    else:
        candidates = _build_rentals_for_orders(
            _get_orders_for_pairs(pairs, orders_after, lines), lines
        )
    affected_rentals = touched_by(candidates, pairs, *pairs.columns)
    recomputed = revenue_fact(
        affected_rentals, query_layer.read(DIM_CLIENT), query_layer.read(DIM_VEHICLE)
    )
    affected_keys = pairs.withColumnsRenamed(DIMENSION_KEYS)

    # These changes count as applied only once the fact is committed with their update number.
    state.overwrite_partitions(
        APPLIED_CHANGES,
        new_changes.withColumn(UPDATES, F.lit(last_update + 1)),
        UPDATES,
    )
    query_layer.amend(
        REVENUE_FACT,
        recomputed,
        affected_keys.columns,
        affected_keys,
        {UPDATES: last_update + 1},
    )
    return affected_keys


def _get_orders_for_pairs(
    pairs: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the orders matching the client-vehicle pairs, typically a small subset of a large client's orders."""
    matching_lines = touched_by(
        lines.select("nr_pedido", "nr_placa"), pairs, "nr_placa"
    )
    candidates = lookup(
        matching_lines, touched_by(orders, pairs, "cd_cliente"), "nr_pedido"
    )
    return (
        touched_by(candidates, pairs, *pairs.columns).select(orders.columns).distinct()
    )


def load_rentals(
    query_layer: Layer, orders: DataFrame, lines: DataFrame
) -> list[str | None]:
    """Upsert new or late-arriving organized ``orders`` into the rental fact and return the rewritten months.

    Only affected partitions are rewritten, preserving their other rows. Dimensions are read from ``query_layer``.
    """
    fact = get_rental_fact_dataset(query_layer)
    dimensions = [
        query_layer.read(name) for name in (DIM_CLIENT, DIM_VEHICLE, DIM_AGENCY)
    ]
    query_layer.recover(RENTAL_FACT)
    if query_layer.has(RENTAL_FACT):
        return fact.upsert(
            materialize(
                rental_fact(_build_rentals_for_orders(orders, lines), *dimensions)
            )
        )
    fact.overwrite(rental_fact(rentals(orders, lines), *dimensions))
    return query_layer.partitions(RENTAL_FACT)


def _build_rentals_for_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build ``rentals`` for a subset of orders, prefiltering to avoid shuffling unrelated order lines."""
    materialized_orders = materialize(orders)
    return rentals(
        materialized_orders,
        lines.transform(make_key_prefilter(materialized_orders, "nr_pedido")),
    )
