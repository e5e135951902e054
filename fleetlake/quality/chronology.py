"""Temporal consistency checks for orders and their change log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import concat_matching_names
from fleetlake.incremental.changes import (
    MUTABLE_COLUMNS,
    INITIAL_CHANGE_NUMBER,
    is_delete,
)
from fleetlake.operators.ordered import OrderedGroups, previous_row
from fleetlake.operators.relational import known_in, min_per_key, lookup
from fleetlake.schema import CLIENTS, EMPLOYEES, LINES, ORDERS, VEHICLES
from fleetlake.sources.tables import Tables


def audit_change_log(orders: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return raw changes that are inconsistent with their order's previous version, with all their ``findings``.

    The merge accepts all of these changes, so this audit is what surfaces gaps or errors in the change feed.
    """

    def select_versions(
        df: DataFrame, sequence: Column, operation: Column, timestamp_column: str
    ) -> DataFrame:
        values = F.struct(*MUTABLE_COLUMNS)
        columns = "nr_pedido", "nr_alteracao", "tp_operacao", "known_at", "values"
        return (
            df.select("nr_pedido", sequence, operation, timestamp_column, values)
            .toDF(*columns)
            .distinct()
        )

    baseline = known_in(
        select_versions(
            orders, F.lit(INITIAL_CHANGE_NUMBER), F.lit("I"), "dt_registro"
        ),
        change_log,
        "nr_pedido",
    )
    changes = select_versions(
        change_log, F.col("nr_alteracao"), F.col("tp_operacao"), "dt_alteracao"
    )
    history = OrderedGroups.of(
        baseline.unionByName(changes), ["nr_pedido"], ["nr_alteracao"], like=change_log
    )

    existed_before = F.coalesce(F.col("previous.tp_operacao") != "D", F.lit(False))
    is_insert = F.col("tp_operacao") == "I"
    checks = {
        "insert_of_present_order": is_insert & existed_before,
        "update_of_absent_order": ~is_insert & ~is_delete() & ~existed_before,
        "delete_of_absent_order": is_delete() & ~existed_before,
        "changes_nothing": existed_before
        & ~is_delete()
        & (F.col("values") == F.col("previous.values")),
        "clock_runs_backwards": F.col("known_at") < F.col("previous.known_at"),
    }
    return (
        history.with_measures(
            previous=previous_row("tp_operacao", "known_at", "values")
        )
        .rows.select(
            "nr_alteracao",
            "nr_pedido",
            "tp_operacao",
            concat_matching_names(checks).alias("findings"),
        )
        .where(F.col("findings") != "")
    )


def orders_outside_lifetimes(organized_source: Tables) -> DataFrame:
    """Return orders picked up outside the validity period of their client, employee or any of their vehicles.

    If a key has conflicting dates, the earliest is used. Null dates never count as violations.
    """

    def read_min_dates(table: str, key: str, *columns: str) -> DataFrame:
        return min_per_key(organized_source.read(table), key, *columns)

    latest_acquisitions = (
        lookup(
            organized_source.read(LINES),
            read_min_dates(VEHICLES, "nr_placa", "data_aquisicao"),
            "nr_placa",
        )
        .groupBy("nr_pedido")
        .agg(F.max("data_aquisicao").alias("data_aquisicao"))
    )
    pickup_date = F.to_date("dt_locacao")
    checks = {
        "before_client_signed_up": pickup_date < F.col("data_cadastro"),
        "before_employee_was_hired": pickup_date < F.col("data_admissao"),
        "after_employee_left": pickup_date > F.col("data_desligamento"),
        "before_vehicle_was_bought": pickup_date < F.col("data_aquisicao"),
    }
    employment_dates = read_min_dates(
        EMPLOYEES, "cd_funcionario", "data_admissao", "data_desligamento"
    )
    return (
        organized_source.read(ORDERS)
        .join(latest_acquisitions, "nr_pedido", "left")
        .transform(
            lookup,
            read_min_dates(CLIENTS, "cd_cliente", "data_cadastro"),
            "cd_cliente",
            "left",
        )
        .transform(lookup, employment_dates, "cd_funcionario", "left")
        .select(
            "nr_pedido",
            pickup_date.alias("rental_day"),
            concat_matching_names(checks).alias("reasons"),
        )
        .where(F.col("reasons") != "")
    )
