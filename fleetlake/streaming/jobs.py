"""Entry points for streaming from a ``landing`` directory, with one subdirectory per table, into a lake.

Static tables are read from the lake's organization layer. Each function starts and returns a streaming query.
"""

from pyspark.sql.streaming import StreamingQuery

from fleetlake.schema import CLIENTS, LINES, ORDER_CHANGES, ORDERS, VEHICLES
from fleetlake.sources.lake import Lake
from fleetlake.streaming import active_orders, orders
from fleetlake.streaming.runner import StreamOptions


def organize_orders(landing: str, lake: Lake, options: StreamOptions) -> StreamingQuery:
    """Append each new order to the organization layer."""
    return orders.organize_orders(f"{landing}/{ORDERS}", lake.organization, options)


def daily_agency_revenue(
    landing: str, lake: Lake, options: StreamOptions
) -> StreamingQuery:
    """Maintain order count and revenue per agency and pickup date."""
    return orders.track_daily_revenue(f"{landing}/{ORDERS}", lake.query, options)


def client_order_lines(
    landing: str, lake: Lake, options: StreamOptions
) -> StreamingQuery:
    """Append each order line, enriched with client and client type, once both the line and its order have arrived."""
    clients_df = lake.organization.read(CLIENTS)
    return orders.join_client_lines(
        f"{landing}/{ORDERS}", f"{landing}/{LINES}", clients_df, lake.query, options
    )


def vehicle_performance(
    landing: str, lake: Lake, options: StreamOptions
) -> StreamingQuery:
    """Maintain rental count, rental days and revenue per vehicle."""
    lines_df = lake.organization.read(LINES)
    vehicles_df = lake.organization.read(VEHICLES)
    table = orders.vehicle_totals_table(lake.query, fleet_size=vehicles_df.count())
    return orders.track_vehicle_totals(
        f"{landing}/{ORDERS}", lines_df, vehicles_df, table, options
    )


def active_orders_by_agency(
    landing: str, lake: Lake, options: StreamOptions
) -> StreamingQuery:
    """Maintain active order count and amount per agency as orders are inserted, updated and deleted."""
    return active_orders.track_active_orders(
        f"{landing}/{ORDERS}", f"{landing}/{ORDER_CHANGES}", lake.query, options
    )
