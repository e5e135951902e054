"""Order revenue by location, month, client type and manager."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.money import MONEY, sum_money, ratio
from fleetlake.functions.text import ACTIVE, INACTIVE, UNKNOWN
from fleetlake.functions.times import (
    interval_literal,
    month_index,
    month_start,
    seconds_between,
)
from fleetlake.operators.hierarchy import subtree_totals
from fleetlake.operators.intervals import split_by_month
from fleetlake.operators.relational import min_per_key, lookup

REVENUE_STATUS_COLUMNS = {
    "revenue_active": ACTIVE,
    "revenue_inactive": INACTIVE,
    "revenue_unknown": UNKNOWN,
}


def rollup_by_location(
    orders: DataFrame, agencies: DataFrame, cities: DataFrame
) -> DataFrame:
    """Roll up yearly orders, distinct clients and revenue per known agency, with city, state and overall subtotals."""
    agency_locations = (
        min_per_key(agencies, "cd_agencia", "cd_cidade")
        .join(min_per_key(cities, "cd_cidade", "cd_estado"), "cd_cidade", "left")
        .withColumnsRenamed(
            {
                "cd_agencia": "id_agencia",
                "cd_cidade": "id_cidade",
                "cd_estado": "id_estado",
            }
        )
    )
    orders_with_year = orders.select(
        F.year("dt_locacao").alias("ano"),
        F.col("cd_agencia").alias("id_agencia"),
        "cd_cliente",
        "vl_total",
    )
    rollup_cols = ["ano", "id_estado", "id_cidade", "id_agencia"]
    level = (
        F.when(F.grouping("id_estado") == 1, "total")
        .when(F.grouping("id_cidade") == 1, "state")
        .when(F.grouping("id_agencia") == 1, "city")
        .otherwise("agency")
    )
    return (
        lookup(orders_with_year, agency_locations, "id_agencia")
        .groupingSets(
            [rollup_cols[:depth] for depth in range(1, len(rollup_cols) + 1)],
            *rollup_cols,
        )
        .agg(
            level.alias("level"),
            F.count("*").alias("order_count"),
            F.count_distinct("cd_cliente").alias("client_count"),
            sum_money("vl_total").alias("revenue"),
        )
        .select("level", *rollup_cols, "order_count", "client_count", "revenue")
    )


def compute_agency_monthly_growth(orders: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue per agency, with month-over-month and year-over-year growth.

    Missing months between an agency's first and last order are filled with zero revenue.
    """
    monthly_revenue = (
        orders.dropna(subset=["cd_agencia", "dt_locacao"])
        .groupBy("cd_agencia", month_start("dt_locacao").alias("month_start"))
        .agg(sum_money("vl_total").alias("revenue"))
    )
    agency_window = Window.partitionBy("cd_agencia").orderBy("month_start")
    months_to_fill = (
        month_index(F.lead("month_start").over(agency_window))
        - month_index("month_start")
        - 1
    )
    gap_filled_revenue = (
        monthly_revenue.withColumn("empty_months", F.coalesce(months_to_fill, F.lit(0)))
        .withColumn("later", F.explode(F.sequence(F.lit(0), "empty_months")))
        .select(
            "cd_agencia",
            F.add_months("month_start", "later").alias("month_start"),
            F.when(F.col("later") == 0, F.col("revenue")).otherwise(0).alias("revenue"),
        )
    )

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = F.lag("revenue", lag_months).over(agency_window)
        return ratio(F.col("revenue") - prior_revenue, prior_revenue)

    ytd_window = Window.partitionBy("cd_agencia", F.year("month_start")).orderBy(
        "month_start"
    )
    return gap_filled_revenue.withColumns(
        {
            "year_to_date": F.sum("revenue").over(ytd_window).cast(MONEY),
            "month_growth": compute_growth(1),
            "year_growth": compute_growth(12),
        }
    )


def compute_monthly_earned_revenue(orders: DataFrame) -> DataFrame:
    """Compute ``billed``, ``earned`` and month-end ``deferred`` revenue per agency and month.

    Orders are billed at pick-up and recognized on a straight-line basis until return, or immediately if they have no
    duration. Cumulative earned revenue is truncated to whole cents at each month end, so an order's monthly amounts
    sum exactly to its total.
    """
    pickup = F.col("dt_locacao")
    intervals = orders.where(pickup.isNotNull()).withColumns(
        {
            "start": pickup,
            "end": F.greatest(
                "dt_entrega", pickup + interval_literal(timedelta(seconds=1))
            ),
        }
    )

    def compute_earned_as_of(timestamp_col: str) -> Column:
        cent_seconds = F.col("vl_total") * 100 * seconds_between(pickup, timestamp_col)
        return F.call_function("div", cent_seconds, F.col("length")) * Decimal("0.01")

    cumulative_window = Window.partitionBy("cd_agencia").orderBy("month_start")
    return (
        split_by_month(intervals.withColumn("length", seconds_between("start", "end")))
        .groupBy("cd_agencia", "month_start")
        .agg(
            sum_money(F.when(F.col("start") == pickup, F.col("vl_total"))).alias(
                "billed"
            ),
            sum_money(
                compute_earned_as_of("end") - compute_earned_as_of("start")
            ).alias("earned"),
        )
        .withColumn(
            "deferred",
            F.sum(F.col("billed") - F.col("earned"))
            .over(cumulative_window)
            .cast(MONEY),
        )
    )


def aggregate_by_client_type(orders: DataFrame, dim_client: DataFrame) -> DataFrame:
    """Aggregate monthly orders, clients and revenue by client type, with a revenue breakdown by order status.

    Clients missing from ``dim_client`` are excluded.
    """
    revenue_cols = {"revenue": F.col("vl_total")} | {
        name: F.when(F.col("status") == status, F.col("vl_total"))
        for name, status in REVENUE_STATUS_COLUMNS.items()
    }
    client_months = orders.groupBy(
        F.col("cd_cliente").alias("id_cliente"),
        month_start("dt_locacao").alias("month_start"),
    ).agg(
        F.count("*").alias("orders"),
        *(F.sum(amount).alias(name) for name, amount in revenue_cols.items()),
    )
    return (
        lookup(client_months, dim_client, "id_cliente")
        .groupBy(
            F.col("id_tipo_cliente").alias("cd_tp_cliente"),
            "month_start",
            "tipo_cliente",
        )
        .agg(
            F.sum("orders").alias("order_count"),
            F.count("*").alias("client_count"),
            *(sum_money(name).alias(name) for name in revenue_cols),
        )
    )


def rollup_by_manager(employees: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each employee's own revenue and their team's size, order count and revenue.

    A team consists of the employee and all their direct and indirect reports.
    """
    sales = orders.groupBy("cd_funcionario").agg(
        F.count("*").alias("orders"), sum_money("vl_total").alias("revenue")
    )
    employee_nodes = (
        min_per_key(employees, "cd_funcionario", "cd_gerente")
        .join(sales, "cd_funcionario", "left")
        .select(
            F.col("cd_funcionario").alias("node"),
            F.col("cd_gerente").alias("parent"),
            F.lit(1).cast("long").alias("members"),
            F.coalesce("orders", F.lit(0)).alias("orders"),
            F.coalesce("revenue", F.lit(0)).alias("revenue"),
        )
    )
    return subtree_totals(employee_nodes, ["members", "orders", "revenue"]).select(
        F.col("node").alias("cd_funcionario"),
        F.col("members").alias("team_size"),
        F.col("orders").alias("team_orders"),
        F.col("revenue").cast(MONEY).alias("team_revenue"),
        F.col("own.revenue").alias("own_revenue"),
    )
