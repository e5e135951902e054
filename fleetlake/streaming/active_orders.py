"""Active order totals per agency, maintained incrementally from the order and order change streams.

When an order is closed, reassigned or deleted, its previous contribution must be retracted. The latest version of
each order is therefore stored in a state table in the lake, which each micro-batch prefilters by its order numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.money import MONEY, sum_money
from fleetlake.functions.text import ACTIVE, status_label
from fleetlake.incremental.changes import INITIAL_CHANGE_NUMBER, is_delete
from fleetlake.operators.relational import make_key_prefilter
from fleetlake.schema import ORDER_CHANGES, ORDERS
from fleetlake.session import staged_briefly
from fleetlake.sources.lake import Layer
from fleetlake.sources.partitioned import KeyedDataset
from fleetlake.streaming import runner
from fleetlake.streaming.runner import BATCH_LABEL, StreamOptions

LATEST_VERSIONS = "latest_order_versions"


def active_orders_table(query_layer: Layer) -> KeyedDataset:
    """Return the dataset of active order count and amount per agency. Agencies with no active orders are omitted."""
    return KeyedDataset.in_buckets(
        query_layer, "pedidos_ativos_agencia", ("cd_agencia",)
    )


def track_active_orders(
    orders_path: str, changes_path: str, query_layer: Layer, options: StreamOptions
) -> StreamingQuery:
    """Maintain ``active_orders_table``. Duplicate and stale changes are ignored, even after a delete."""
    is_active = status_label("status") == ACTIVE
    orders_df = runner.read_landing_stream(
        query_layer.spark, orders_path, ORDERS, options
    )
    changes_df = runner.read_landing_stream(
        query_layer.spark, changes_path, ORDER_CHANGES, options
    )
    versions_df = _versions(
        orders_df, F.lit(INITIAL_CHANGE_NUMBER), is_active
    ).unionByName(
        _versions(changes_df, F.col("nr_alteracao"), is_active & ~is_delete())
    )
    table = active_orders_table(query_layer)
    state_layer = query_layer.hidden("state")
    table.declare(versions_df.select("part.*"))
    state_layer.declare(LATEST_VERSIONS, versions_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The state table is committed last, so a batch retried before that commit computes the same deltas.
        if runner.has_batch(state_layer, LATEST_VERSIONS, batch_id):
            return
        with (
            staged_briefly(batch_df, query_layer.spark) as incoming_df,
            staged_briefly(
                _get_newer_versions(incoming_df, state_layer.read(LATEST_VERSIONS)),
                query_layer.spark,
            ) as updates_df,
        ):
            runner.merge_batch_once(
                table, _compute_deltas(updates_df), _agency_totals, batch_id
            )
            state_layer.amend(
                LATEST_VERSIONS,
                updates_df,
                ["nr_pedido"],
                labels={BATCH_LABEL: batch_id},
            )

    return runner.start(
        versions_df.writeStream.foreachBatch(process_batch),
        query_layer,
        table.name,
        options,
    )


def _versions(rows: DataFrame, sequence: Column, is_active: Column) -> DataFrame:
    """Select each order version's ``sequence`` number and its contribution (``part``) to the agency totals."""
    amount = F.when(is_active, F.col("vl_total")).cast(MONEY)
    contribution = F.struct(
        "cd_agencia",
        is_active.cast("long").alias("active_orders"),
        amount.alias("active_amount"),
    )
    return rows.select(
        "nr_pedido", sequence.alias("sequence"), contribution.alias("part")
    )


def _get_newer_versions(incoming_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each order's latest incoming version if it is newer than any stored version.

    The ``former`` column holds the contribution that it replaces.
    """
    contribution = F.max_by("part", "sequence").alias("part")
    latest_df = incoming_df.groupBy("nr_pedido").agg(
        F.max("sequence").alias("sequence"), contribution
    )
    previous_df = stored.transform(make_key_prefilter(incoming_df, "nr_pedido")).toDF(
        "nr_pedido", "known", "former"
    )
    is_newer = F.col("known").isNull() | (F.col("sequence") > F.col("known"))
    return (
        latest_df.join(previous_df, "nr_pedido", "left").where(is_newer).drop("known")
    )


def _compute_deltas(updates_df: DataFrame) -> DataFrame:
    retractions_df = updates_df.select(
        "former.cd_agencia",
        -F.col("former.active_orders"),
        -F.col("former.active_amount"),
    )
    return (
        updates_df.select("part.*")
        .union(retractions_df)
        .where(F.col("active_orders") != 0)
    )


def _agency_totals(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("cd_agencia")
        .agg(
            F.sum("active_orders").alias("active_orders"),
            sum_money("active_amount").alias("active_amount"),
        )
        .where(F.col("active_orders") > 0)
    )
