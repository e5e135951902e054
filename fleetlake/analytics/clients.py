"""Client segmentation, retention and identity resolution.

Except in identity resolution, any client code on an order counts as a client, even if it is not in the clients table.
"""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.money import MONEY, sum_money, ratio, sum_or_zero
from fleetlake.functions.times import month_index, month_start
from fleetlake.operators.components import connected_components
from fleetlake.operators.intervals import merge_periods
from fleetlake.operators.ordered import OrderedGroups, sum_before
from fleetlake.operators.quantiles import exact_quantiles
from fleetlake.operators.relational import lookup
from fleetlake.session import checkpoint, materialize

SCORE_LEVELS = 5


def filter_dated_client_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null client code and pick-up time."""
    return orders.dropna(subset=["cd_cliente", "dt_locacao"])


def classify_revenue_abc(
    orders: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank clients with positive revenue and assign ABC classes by the cumulative share of higher-ranked clients."""
    client_revenue = materialize(
        orders.dropna(subset=["cd_cliente"])
        .groupBy("cd_cliente")
        .agg(sum_money("vl_total").alias("revenue"))
        .where(F.col("revenue") > 0)
    )
    ranked = OrderedGroups.of(
        client_revenue.withColumn("descending", -F.col("revenue")),
        [],
        ["descending", "cd_cliente"],
    )
    total_revenue = client_revenue.agg(F.sum("revenue")).scalar()
    preceding_revenue = F.col("revenue_ahead")
    return ranked.with_measures(
        clients_ahead=sum_before(F.lit(1)), revenue_ahead=sum_before("revenue")
    ).rows.select(
        "cd_cliente",
        "revenue",
        (F.col("clients_ahead") + 1).alias("ranking"),
        ratio(preceding_revenue + F.col("revenue"), total_revenue).alias(
            "cumulative_share"
        ),
        F.when(preceding_revenue * 100 < total_revenue * a_percent, "A")
        .when(preceding_revenue * 100 < total_revenue * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute recency, order count and total spend per client.

    Recency is the number of days from the client's latest pick-up to the latest pick-up across all clients.
    """
    client_metrics = checkpoint(
        filter_dated_client_orders(orders)
        .groupBy("cd_cliente")
        .agg(
            F.max(F.to_date("dt_locacao")).alias("last_day"),
            F.count("*").alias("order_count"),
            sum_money("vl_total").alias("spend"),
        )
    )
    (as_of_date,) = client_metrics.agg(F.max("last_day")).first()
    return client_metrics.select(
        "cd_cliente",
        F.datediff(F.lit(as_of_date), "last_day").alias("recency_days"),
        "order_count",
        "spend",
    )


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5 by the fraction of clients with a strictly worse value.

    Ties get the same score. A client outranks at least k/5 of all clients if and only if its metric exceeds the k-th
    exact quintile, so twelve thresholds determine all scores without a global ranking.
    """
    client_metrics = compute_rfm_metrics(orders)
    metric_cols = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("spend"),
    }
    unpivoted = client_metrics.unpivot(
        [],
        [metric.cast(MONEY).alias(name) for name, metric in metric_cols.items()],
        "score",
        "value",
    )
    quantiles = {
        f"step_{level}": Fraction(level, SCORE_LEVELS)
        for level in range(1, SCORE_LEVELS)
    }
    thresholds = {
        name: cutoffs
        for name, *cutoffs in exact_quantiles(
            unpivoted, "score", "value", quantiles
        ).collect()
    }

    def score_metric(name: str) -> Column:
        return sum(
            (
                (metric_cols[name] > cutoff).cast("int")
                for cutoff in thresholds.get(name, ())
            ),
            F.lit(1),
        )

    return client_metrics.withColumns(
        {name: score_metric(name) for name in metric_cols}
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active clients, retention rate and revenue by cohort (first rental month) and month offset."""
    client_months = (
        filter_dated_client_orders(orders)
        .groupBy("cd_cliente", month_start("dt_locacao").alias("month"))
        .agg(F.sum("vl_total").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("cd_cliente"))
        )
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_size = F.first("active_clients").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        client_months.groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("active_clients"), sum_money("revenue").alias("revenue")
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_clients") / F.col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "active_clients",
            "cohort_size",
            "retention",
            "revenue",
        )
    )


def merge_rental_periods(
    orders: DataFrame, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Merge each client's orders that overlap or are at most ``max_gap`` apart, so renewals form one rental period."""
    intervals = orders.where(
        F.col("cd_cliente").isNotNull() & (F.col("dt_entrega") >= F.col("dt_locacao"))
    ).select(
        "cd_cliente",
        F.col("dt_locacao").alias("start"),
        F.col("dt_entrega").alias("end"),
        F.lit(1).alias("order_count"),
        F.col("vl_total").alias("revenue"),
    )
    return merge_periods(
        intervals, "cd_cliente", max_gap, sums=["order_count", "revenue"]
    ).select(
        "cd_cliente",
        F.col("start").alias("spell_start"),
        F.col("end").alias("spell_end"),
        "order_count",
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
    )


def resolve_client_identities(clients: DataFrame) -> DataFrame:
    """Cluster client codes that are transitively linked by a shared driving licence or email address.

    The cluster ID is its lowest client code. Empty values and all-zero licences are placeholders and never match.
    Each client is linked only to the lowest code sharing an identifier, so the edge count is linear, not quadratic.
    """
    licence = F.when(
        F.col("nr_habilitacao").rlike("[^0]"), F.col("nr_habilitacao")
    ).alias("licence")
    identifiers = clients.unpivot(
        "cd_cliente", [licence, "ds_email"], "kind", "value"
    ).where(F.col("value") != "")
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(
            F.min("cd_cliente").alias("left"), F.max("cd_cliente").alias("last_holder")
        )
        .where(F.col("left") != F.col("last_holder"))
    )
    edges = lookup(identifiers, shared_identifiers, ["kind", "value"]).select(
        "left", F.col("cd_cliente").alias("right")
    )

    members = connected_components(edges).withColumnRenamed("node", "cd_cliente")
    clusters = members.groupBy("component").agg(
        F.min("cd_cliente").alias("least"), F.count("*").alias("size")
    )
    return (
        clients.select("cd_cliente")
        .distinct()
        .join(lookup(members, clusters, "component"), "cd_cliente", "left")
        .select(
            "cd_cliente",
            F.coalesce("least", "cd_cliente").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def build_golden_records(clients: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one record per ``resolve_client_identities`` cluster, with orders and revenue summed across its codes.

    Name and email each take the non-empty value with the latest sign-up date. Ties are broken by the highest client
    code, then the highest value.
    """

    def build_recency_key(column: str) -> Column:
        return F.when(
            F.col(column) != "",
            F.struct("data_cadastro", "cd_cliente", F.col(column).alias("value")),
        )

    contact_cols = ("nm_cliente", "ds_email")
    client_details = clients.groupBy("cd_cliente").agg(
        *(F.max(build_recency_key(column)).alias(column) for column in contact_cols),
        F.min("data_cadastro").alias("data_cadastro"),
    )
    sales = orders.groupBy("cd_cliente").agg(
        F.count("*").alias("orders"), F.sum("vl_total").alias("revenue")
    )
    return (
        resolve_client_identities(clients)
        .join(client_details, "cd_cliente")
        .join(sales, "cd_cliente", "left")
        .groupBy("cluster_id", "cluster_size")
        .agg(
            *(F.max(column)["value"].alias(column) for column in contact_cols),
            F.min("data_cadastro").alias("first_sign_up"),
            sum_or_zero("orders").alias("order_count"),
            sum_money("revenue").alias("revenue"),
        )
    )
