"""Job entry points for the orders and change log in ``data_dir``.

Jobs that persist data write to the lake at ``lake_dir``, or to a new lake in the shared folder by default.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.incremental import changes, facts, history
from fleetlake.plans import publish
from fleetlake.plans.organize import (
    OrganizedView,
    open_organized,
    open_raw,
    organize_orders,
)
from fleetlake.plans.run import Run
from fleetlake.schema import LINES, ORDER_CHANGES, ORDERS, REVENUE_FACT
from fleetlake.sources.lake import Lake

STATUS_HISTORY = "loc_pedido_status_historico"


def merge_order_changes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the lake's organized orders and return them, running an initial load if needed."""
    raw = open_raw(spark, data_dir)
    organization = Lake.at(spark, lake_dir).organization
    orders = changes.get_orders_dataset(organization)
    if organization.recover(ORDERS) is None:
        orders.overwrite(changes.with_change_number(organize_orders(raw.read(ORDERS))))
    changes.merge_changes(organization, raw.read(ORDER_CHANGES))
    return changes.with_change_number(orders.read())


def revenue_fact_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert revenue fact rows affected by new changes. The first run builds the fact from the original orders."""
    raw = open_raw(spark, data_dir)
    query_layer = Lake.at(spark, lake_dir).query
    organized = OrganizedView(raw)
    metadata = query_layer.recover(REVENUE_FACT)
    if not (metadata and facts.UPDATES in metadata.labels):
        run = Run(labels={facts.UPDATES: 0})
        publish.publish(
            run,
            organized,
            query_layer,
            [publish.CLIENT, publish.VEHICLE, publish.REVENUE],
        )
        run.raise_for_failures()
    lines = open_organized(spark, data_dir).read(LINES)
    facts.update_revenue_fact(
        query_layer, organized.read(ORDERS), lines, raw.read(ORDER_CHANGES)
    )
    return query_layer.read(REVENUE_FACT)


def order_status_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish each order's status history as validity periods."""
    raw = open_raw(spark, data_dir)
    query_layer = Lake.at(spark, lake_dir).query
    query_layer.overwrite(
        STATUS_HISTORY,
        history.build_status_history(raw.read(ORDERS), raw.read(ORDER_CHANGES)),
    )
    return query_layer.read(STATUS_HISTORY)


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much late-arriving orders and changes restated each month's revenue after month-end close."""
    raw = open_raw(spark, data_dir)
    return history.compute_revenue_restatement(
        raw.read(ORDERS), raw.read(ORDER_CHANGES)
    )


def orders_as_of(
    spark: SparkSession, data_dir: str, moment: date | None = None
) -> DataFrame:
    """Reconstruct the orders as of ``moment``, which defaults to the start of the year of the latest pick-up."""
    raw = open_raw(spark, data_dir)
    orders = raw.read(ORDERS)
    moment = (
        moment
        or orders.agg(F.trunc(F.max("dt_locacao"), "year")).first()[0]
        or date.max
    )
    return history.orders_as_of(orders, raw.read(ORDER_CHANGES), moment)


def recording_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order recording lag per pick-up month to show when a month can be closed."""
    return history.compute_recording_completeness(
        open_raw(spark, data_dir).read(ORDERS)
    )
