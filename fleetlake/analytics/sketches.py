"""Approximate aggregations that use mergeable, bounded-size sketches to avoid large shuffles."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import normalize_key
from fleetlake.functions.times import hours_between, month_start
from fleetlake.operators.relational import union_all
from fleetlake.schema import LINES, ORDERS
from fleetlake.sources.tables import Tables

CLIENT_SKETCHES = "client_sketches"

# 2**13 HyperLogLog registers: at most 8 KB per sketch, for a standard error of about 1.1%.
HLL_LG_CONFIG_K = 13

JOIN_KEYS = {
    ORDERS: ("cd_cliente", "cd_agencia", "cd_funcionario"),
    LINES: ("nr_placa",),
}

# Pre-merge partial sketches in this many groups so that no single task merges a sketch from every input split.
MERGE_GROUPS = 256


def client_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of client codes per agency and month.

    Duplicates do not affect the sketch, so raw orders need no deduplication.
    """
    return (
        orders.dropna(subset=["cd_cliente", "cd_agencia", "dt_locacao"])
        .groupBy("cd_agencia", month_start("dt_locacao").alias("month_start"))
        .agg(F.hll_sketch_agg("cd_cliente", HLL_LG_CONFIG_K).alias("clients"))
    )


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct clients per agency and month, per agency, per month and overall."""
    level = F.get(
        F.lit(["agency_month", "agency", "month", "total"]), F.grouping_id().cast("int")
    )
    return (
        sketches.cube("cd_agencia", "month_start")
        .agg(
            level.alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("client_estimate"),
        )
        .select("level", "cd_agencia", "month_start", "client_estimate")
    )


def estimate_order_quantiles(orders: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 of order amount, rental days and recording delay per agency, within ``rank_error``."""
    measures = [
        F.col("vl_total").cast("double").alias("amount"),
        F.col("qt_dias").alias("days"),
        hours_between("dt_locacao", "dt_registro").alias("delay_hours"),
    ]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        orders.unpivot("cd_agencia", measures, "measure", "value")
        .where(F.col("value").isNotNull())
        .groupBy("cd_agencia", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_hot_keys(
    raw_tables: Tables,
    join_keys: Mapping[str, Sequence[str]] = JOIN_KEYS,
    min_share: float = 0.01,
) -> DataFrame:
    """Find hot keys that account for at least ``min_share`` of a column's non-null raw rows.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. It is sized to keep the
    error within 20% of ``min_share``, and keys are reported once their estimate reaches 75% of ``min_share``. Keys
    whose true share is below half of ``min_share`` are never reported.
    """
    num_counters = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    key_values = union_all(
        raw_tables.read(table).unpivot(
            [],
            [normalize_key(name).alias(name) for name in key_cols],
            "column_name",
            "value",
        )
        for table, key_cols in join_keys.items()
    )
    return (
        key_values.where(F.col("value").isNotNull())
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
            F.count("*").alias("values"),
        )
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("values").alias("value_count"),
        )
        .select(
            "column_name",
            "value_count",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")),
        )
        .where(F.col("count") >= 0.75 * min_share * F.col("value_count"))
        .select(
            "column_name",
            F.col("item").alias("key_value"),
            F.col("count").alias("row_estimate"),
            "value_count",
        )
    )
