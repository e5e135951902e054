"""Order-level checks: orders dropped from the star schemas, their revenue impact, and billing mismatches."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fleetlake.functions.money import MONEY, sum_or_zero
from fleetlake.functions.text import concat_matching_names
from fleetlake.functions.times import days_between, month_start
from fleetlake.operators.relational import flag_known
from fleetlake.plans.rentals import has_only_short_orders
from fleetlake.schema import AGENCIES, CLIENTS, LINES, ORDERS, VEHICLES
from fleetlake.sources.lake import Layer
from fleetlake.sources.tables import Tables

log = logging.getLogger(__name__)

SCREENED_ORDERS = "loc_pedido_locacao_screened"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


@dataclass(frozen=True)
class ScreeningResult:
    """The stored accepted and quarantined orders, with counts per quarantine reason."""

    accepted: DataFrame
    quarantined: DataFrame
    orders_per_reason: dict[str, int]


def _with_reference_checks(orders: DataFrame, organized_source: Tables) -> DataFrame:
    """Flag whether each order's client and agency exist, and count its distinct plates and those matching a vehicle."""
    lines = organized_source.read(LINES)
    plate = F.col("nr_placa")
    count_distinct = (
        (lambda column: F.size(F.collect_set(column)))
        if has_only_short_orders(lines)
        else F.count_distinct
    )
    plate_counts = (
        flag_known(
            lines.where(plate.isNotNull()),
            organized_source.read(VEHICLES),
            "nr_placa",
            "known",
        )
        .groupBy("nr_pedido")
        .agg(
            count_distinct(plate).alias("plates"),
            count_distinct(F.when(F.col("known"), plate)).alias("known_plates"),
        )
    )
    return (
        orders.join(plate_counts, "nr_pedido", "left")
        .fillna(0, ["plates", "known_plates"])
        .transform(
            flag_known, organized_source.read(CLIENTS), "cd_cliente", "known_client"
        )
        .transform(
            flag_known, organized_source.read(AGENCIES), "cd_agencia", "known_agency"
        )
    )


def _quarantine_conditions() -> dict[str, Column]:
    return {
        "unknown_client": ~F.col("known_client"),
        "unknown_agency": ~F.col("known_agency"),
        "no_vehicle": F.col("known_plates") == 0,
        "missing_time": F.col("dt_locacao").isNull() | F.col("dt_entrega").isNull(),
        "negative_span": F.col("dt_entrega") < F.col("dt_locacao"),
        "missing_amount": F.col("vl_total").isNull(),
    }


def screen_orders(
    raw_orders: DataFrame, organized_source: Tables, target: Layer
) -> ScreeningResult:
    """Deduplicate raw orders and write each as accepted, or as quarantined with all applicable reasons.

    Both sets are partitions of one dataset produced by a single write, so every order is always in exactly one.
    """
    conditions = _quarantine_conditions()
    observation = Observation()
    screened_df = (
        _with_reference_checks(
            raw_orders.dropDuplicates(["nr_pedido"]), organized_source
        )
        .observe(
            observation,
            *(
                F.count_if(condition).alias(reason)
                for reason, condition in conditions.items()
            )
        )
        .select(*raw_orders.columns, concat_matching_names(conditions).alias("reasons"))
        .withColumn(
            "verdict", F.when(F.col("reasons") == "", ACCEPTED).otherwise(QUARANTINED)
        )
    )
    target.overwrite(SCREENED_ORDERS, screened_df, partition_by="verdict")
    log.info("Orders in quarantine, per reason: %s", observation.get)

    stored_df = target.read(SCREENED_ORDERS)
    return ScreeningResult(
        accepted=stored_df.where(F.col("verdict") == ACCEPTED).drop(
            "verdict", "reasons"
        ),
        quarantined=stored_df.where(F.col("verdict") == QUARANTINED).drop("verdict"),
        orders_per_reason=observation.get,
    )


def revenue_reconciliation(organized_source: Tables) -> DataFrame:
    """Split monthly order revenue into the amount included in the rental fact table and exclusions by reason.

    An order with both known and unknown plates falls into two categories, with its amount allocated pro rata.
    """
    plate_count = F.col("plates")
    known_plate_count = F.col("known_plates")
    order_exclusion_reason = F.when(plate_count == 0, "no_plate").when(
        ~F.col("known_client"), "unknown_client"
    )
    known_plate_category = F.when(F.col("known_agency"), "in_fact").otherwise(
        "unknown_agency"
    )

    def build_allocation(category: Column, share: Column) -> Column:
        return F.struct(category.alias("fate"), share.alias("share"))

    allocations = F.when(
        order_exclusion_reason.isNotNull(),
        F.array(build_allocation(order_exclusion_reason, F.lit(1.0))),
    ).otherwise(
        F.array(
            build_allocation(
                F.lit("unknown_vehicle"),
                F.try_divide(plate_count - known_plate_count, plate_count),
            ),
            build_allocation(
                known_plate_category, F.try_divide(known_plate_count, plate_count)
            ),
        )
    )
    return (
        _with_reference_checks(organized_source.read(ORDERS), organized_source)
        .select(
            month_start("dt_locacao").alias("month_start"),
            "vl_total",
            F.inline(allocations),
        )
        .where(F.col("share") > 0)
        .groupBy("month_start", "fate")
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero(F.col("vl_total") * F.col("share")).alias("amount"),
        )
    )


def total_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return organized orders whose amount differs from billed days times the sum of their lines' daily rates.

    Billed days are rounded up, with a minimum of one. Orders missing a timestamp, an amount or any line's rate
    cannot be checked and are excluded.
    """
    daily_totals = (
        lines.groupBy("nr_pedido")
        .agg(
            F.sum("vl_diaria").cast(MONEY).alias("daily_total"),
            F.every(F.isnotnull("vl_diaria")).alias("priced"),
        )
        .where("priced")
    )
    return (
        orders.where(F.col("dt_entrega") >= F.col("dt_locacao"))
        .join(daily_totals, "nr_pedido")
        .withColumn(
            "billed_days",
            F.greatest(F.ceil(days_between("dt_locacao", "dt_entrega")), F.lit(1)),
        )
        .withColumn(
            "expected_total", (F.col("billed_days") * F.col("daily_total")).cast(MONEY)
        )
        .withColumn(
            "difference", (F.col("vl_total") - F.col("expected_total")).cast(MONEY)
        )
        .where(F.col("difference") != 0)
        .select(
            "nr_pedido",
            "billed_days",
            "daily_total",
            "expected_total",
            "vl_total",
            "difference",
        )
    )
