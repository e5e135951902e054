"""Precomputed datasets for the query layer. Each function takes organized tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import ACTIVE, INACTIVE, UNKNOWN
from fleetlake.operators.relational import min_per_key, lookup
from fleetlake.plans.run import NotApplicable

CLIENT_LINE_COLUMNS = (
    "cd_cliente",
    "nm_cliente",
    "cd_tp_cliente",
    "vl_diaria",
    "nr_pedido",
    "nr_item",
)


def clients_per_type(clients: DataFrame) -> DataFrame:
    """Count clients per type code, including unknown codes. Clients without a type are grouped under null."""
    if "cd_tp_cliente" not in map(str.lower, clients.columns):
        raise NotApplicable("the clients have no cd_tp_cliente column")
    deduped_clients = min_per_key(clients, "cd_cliente", "cd_tp_cliente")
    return deduped_clients.groupBy("cd_tp_cliente").agg(
        F.count("*").alias("total_clientes")
    )


def client_lines(clients: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return order lines with their daily rate and client details, dropping lines with no matching client."""
    if "cd_tp_cliente" not in map(str.lower, clients.columns):
        clients = clients.withColumn("cd_tp_cliente", F.lit(None).cast("long"))
    deduped_clients = min_per_key(clients, "cd_cliente", "nm_cliente", "cd_tp_cliente")
    lines_with_client_key = lookup(
        lines, orders.select("nr_pedido", "cd_cliente"), "nr_pedido"
    )
    return lookup(lines_with_client_key, deduped_clients, "cd_cliente").select(
        *CLIENT_LINE_COLUMNS
    )


def join_lines_to_clients_by_order_number(
    clients: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Join lines to clients on order number = client code, reproducing the join in legacy reports.

    The two keys are unrelated, so ``right_client`` flags whether the matched client actually placed the order.
    """
    deduped_clients = min_per_key(clients, "cd_cliente", "nm_cliente", "cd_tp_cliente")
    correct_matches = orders.where(F.col("cd_cliente") == F.col("nr_pedido")).select(
        "cd_cliente", F.lit(True).alias("right_client")
    )
    flagged_clients = deduped_clients.join(
        correct_matches, "cd_cliente", "left"
    ).withColumns(
        {
            "nr_pedido": F.col("cd_cliente"),
            "right_client": F.col("right_client").isNotNull(),
        }
    )
    return lookup(lines, flagged_clients, "nr_pedido").select(
        *CLIENT_LINE_COLUMNS, "right_client"
    )


def orders_with_status(orders: DataFrame, status: str = ACTIVE) -> DataFrame:
    """Filter orders by status label. For stored orders, the predicate is pushed down to the scan."""
    if status not in (ACTIVE, INACTIVE, UNKNOWN):
        raise ValueError(
            f"Organized orders are {ACTIVE}, {INACTIVE} or {UNKNOWN}, never {status!r}"
        )
    return orders.where(F.col("status") == status)


def orders_with_total(orders: DataFrame) -> DataFrame:
    """Add ``total_calculado``, calculated as rental days times the order amount."""
    return orders.withColumn("total_calculado", F.col("qt_dias") * F.col("vl_total"))
