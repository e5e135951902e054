"""The query layer: dataset definitions, dependencies and write order."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake import schema
from fleetlake.functions.text import ACTIVE
from fleetlake.operators.relational import make_key_prefilter, union_all
from fleetlake.plans import dimensions, facts, summaries
from fleetlake.plans.rentals import VehicleJoinMode, rentals, rentals_by_order_number
from fleetlake.plans.run import Dataset, Outcome, Run
from fleetlake.schema import (
    AGENCIES,
    CITIES,
    CLIENT_TYPES,
    CLIENTS,
    LINES,
    MAKERS,
    MODELS,
    ORDERS,
    STATES,
    VEHICLES,
)
from fleetlake.session import session_settings
from fleetlake.sources.lake import Layer
from fleetlake.sources.tables import Tables

# Sorting this many rentals by month takes on the order of 100 MB per task; more would spill to disk.
RENTALS_PER_TASK = 2_000_000


def _build_bridge(orders: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    return (
        rentals_by_order_number(orders) if lines is None else rentals(orders, lines)
    ).select(
        "nr_pedido",
        "nr_placa",
        "cd_cliente",
        "cd_agencia",
        "dt_locacao",
        "dt_entrega",
        "qt_dias",
        "status",
        "amount",
    )


def filtered_orders(status: str = ACTIVE) -> Dataset:
    """Return the dataset definition for orders with the given status label."""
    return Dataset(
        schema.FILTERED_ORDERS,
        (ORDERS,),
        partial(summaries.orders_with_status, status=status),
    )


TIME = Dataset(schema.DIM_TIME, (ORDERS,), dimensions.time_dimension)
CLIENT = Dataset(
    schema.DIM_CLIENT,
    (CLIENTS, CLIENT_TYPES),
    dimensions.client_dimension,
    optional=(CLIENT_TYPES,),
)
VEHICLE = Dataset(
    schema.DIM_VEHICLE,
    (VEHICLES, MODELS, MAKERS),
    dimensions.vehicle_dimension,
    optional=(MODELS, MAKERS),
)
LOCATION = Dataset(schema.DIM_LOCATION, (CITIES, STATES), dimensions.location_dimension)
AGENCY = Dataset(
    schema.DIM_AGENCY, (AGENCIES, CITIES, STATES), dimensions.agency_dimension
)

BRIDGE = Dataset(schema.RENTAL_BRIDGE, (ORDERS, LINES), _build_bridge)
BRIDGES = {
    VehicleJoinMode.LINES: BRIDGE,
    VehicleJoinMode.ORDER_NUMBER: replace(BRIDGE, inputs=(ORDERS,)),
}

# Each star schema requires the lookups it reports on: client types for revenue, models and makers for performance.
REVENUE = Dataset(
    schema.REVENUE_FACT,
    (BRIDGE.name, CLIENT.name, VEHICLE.name),
    facts.revenue_fact,
    requires=CLIENT.optional,
)
RENTALS = Dataset(
    schema.RENTAL_FACT,
    (BRIDGE.name, CLIENT.name, VEHICLE.name, AGENCY.name),
    facts.rental_fact,
    facts.RENTAL_MONTH,
)
PERFORMANCE = Dataset(
    schema.PERFORMANCE_FACT,
    (BRIDGE.name, VEHICLE.name, AGENCY.name),
    facts.performance_fact,
    requires=VEHICLE.optional,
)

COMPLETE_RENTALS = Dataset(
    "fato_locacao_completo",
    (ORDERS, LINES, CLIENTS, VEHICLES, AGENCIES),
    facts.complete_rental_fact,
    facts.RENTAL_MONTH,
)

CLIENTS_PER_TYPE = Dataset(
    schema.CLIENTS_PER_TYPE, (CLIENTS,), summaries.clients_per_type
)
CLIENT_LINES = Dataset(
    schema.CLIENT_LINES, (CLIENTS, ORDERS, LINES), summaries.client_lines
)
CALCULATED_ORDERS = Dataset(
    schema.CALCULATED_ORDERS, (ORDERS,), summaries.orders_with_total
)

REVENUE_STAR = (TIME, CLIENT, VEHICLE, REVENUE)
RENTAL_STAR = (LOCATION, CLIENT, VEHICLE, AGENCY, RENTALS)
PERFORMANCE_STAR = (LOCATION, VEHICLE, AGENCY, PERFORMANCE)
SUMMARY_DATASETS = (
    CLIENTS_PER_TYPE,
    CLIENT_LINES,
    filtered_orders(),
    CALCULATED_ORDERS,
)
STAR_DATASETS = tuple(dict.fromkeys((*REVENUE_STAR, *RENTAL_STAR, *PERFORMANCE_STAR)))
FACTS = (REVENUE, RENTALS, PERFORMANCE)
ALL_DATASETS = (*STAR_DATASETS, *SUMMARY_DATASETS)

# The column summed to compute each dataset's control total.
CONTROL_COLUMNS = {
    schema.CLIENTS_PER_TYPE: "total_clientes",
    schema.CLIENT_LINES: "vl_diaria",
    schema.FILTERED_ORDERS: "vl_total",
    schema.CALCULATED_ORDERS: "total_calculado",
    schema.REVENUE_FACT: "receita_total",
    schema.RENTAL_FACT: "valor_total",
    schema.PERFORMANCE_FACT: "total_receita",
}


@dataclass(frozen=True)
class _FactInputs:
    """Resolve fact inputs: source tables from the organization layer, published datasets from the query layer."""

    organized: Tables
    query: Layer

    def read(self, name: str) -> DataFrame:
        return (self.organized if name in schema.SOURCE_TABLES else self.query).read(
            name
        )


def get_upstream_tables(datasets: Iterable[Dataset]) -> list[str]:
    """Return the organized tables that ``datasets`` depend on."""
    inputs = {name for dataset in datasets for name in dataset.inputs}
    if BRIDGE.name in inputs:
        inputs.update(BRIDGE.inputs)
    return [table for table in schema.ORGANIZED_TABLES if table in inputs]


def get_optional_tables(datasets: Sequence[Dataset]) -> set[str]:
    """Return the optional lookup tables of ``datasets``, excluding any that one of them requires."""
    required = {name for dataset in datasets for name in dataset.requires}
    return {name for dataset in datasets for name in dataset.optional} - required


def publish(
    run: Run,
    organized: Tables,
    query_layer: Layer,
    datasets: Iterable[Dataset] = ALL_DATASETS,
    join_mode: VehicleJoinMode = VehicleJoinMode.LINES,
) -> list[Outcome]:
    """Overwrite each dataset in the query layer once, writing dimensions before the facts that depend on them.

    Joining orders to lines is the most expensive step. Multiple facts share it through a materialized bridge table;
    a single fact computes it inline.
    """
    unique_datasets = list(dict.fromkeys(datasets))
    base_datasets = [
        dataset for dataset in unique_datasets if BRIDGE.name not in dataset.inputs
    ]
    fact_datasets = [
        dataset for dataset in unique_datasets if BRIDGE.name in dataset.inputs
    ]
    if len(fact_datasets) > 1 and join_mode == VehicleJoinMode.LINES:
        base_datasets.insert(0, BRIDGE)
        fact_datasets = [_from_bridge(fact) for fact in fact_datasets]
    else:
        fact_datasets = [_without_bridge(fact, join_mode) for fact in fact_datasets]
    outcomes = run.write(organized, query_layer, base_datasets)
    with session_settings(
        query_layer.spark, _bridge_split_settings(query_layer, outcomes)
    ):
        return outcomes + run.write(
            _FactInputs(organized, query_layer), query_layer, fact_datasets
        )


def _bridge_split_settings(
    query_layer: Layer, outcomes: Iterable[Outcome]
) -> dict[str, str]:
    """Return the Spark config override, if needed, to read the newly written bridge table with enough partitions."""
    config_key = "spark.sql.files.minPartitionNum"
    spark = query_layer.spark
    target_partitions = (
        sum(
            outcome.row_count or 0
            for outcome in outcomes
            if outcome.dataset == BRIDGE.name
        )
        // RENTALS_PER_TASK
        + 1
    )
    current_partitions = int(
        spark.conf.get(config_key, None) or spark.sparkContext.defaultParallelism
    )
    return (
        {config_key: str(target_partitions)}
        if target_partitions > current_partitions
        else {}
    )


def _from_bridge(fact: Dataset) -> Dataset:
    """Configure a fact to be built from the materialized bridge table.

    Each task reads a full input split, which is large enough to write one file per month without a shuffle.
    """
    if fact not in FACTS:
        return fact
    sort_columns = (facts.RENTAL_MONTH.column, "id_locacao") if fact == RENTALS else ()
    return replace(
        fact, build=partial(fact.build, stored=True), ordered_by=sort_columns
    )


def _without_bridge(fact: Dataset, join_mode: VehicleJoinMode) -> Dataset:
    bridge = BRIDGES[join_mode]

    def build(*inputs: DataFrame) -> DataFrame:
        bridge_df = bridge.build(*inputs[: len(bridge.inputs)])
        dimension_dfs = inputs[len(bridge.inputs) :]
        if join_mode == VehicleJoinMode.ORDER_NUMBER and fact in FACTS:
            # These facts drop unmatched plates, so filter out orders whose number matches no plate before the shuffle.
            vehicles = dimension_dfs[fact.inputs[1:].index(VEHICLE.name)]
            numeric_plates = vehicles.select(
                F.col("id_veiculo").try_cast("long").alias("nr_pedido")
            )
            bridge_df = bridge_df.transform(
                make_key_prefilter(numeric_plates, "nr_pedido")
            )
        return fact.build(bridge_df, *dimension_dfs)

    return replace(fact, inputs=(*bridge.inputs, *fact.inputs[1:]), build=build)


def control_totals(query_layer: Layer, names: Iterable[str]) -> DataFrame:
    """Return each stored dataset's row count and the sum of its main measure (null for dimensions)."""

    def compute_totals(name: str) -> DataFrame:
        total = F.sum(CONTROL_COLUMNS[name]) if name in CONTROL_COLUMNS else F.lit(None)
        return query_layer.read(name).agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            total.cast("double").alias("control_total"),
        )

    return union_all(map(compute_totals, names))
