"""Entry points for business reports. ``data_dir`` is either a lake or a directory of raw Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.analytics import clients, fleet, occupancy, revenue, sketches
from fleetlake.plans.dimensions import client_dimension, vehicle_dimension
from fleetlake.plans.organize import open_organized, open_raw
from fleetlake.plans.rentals import open_rentals
from fleetlake.schema import (
    AGENCIES,
    CITIES,
    CLIENT_TYPES,
    CLIENTS,
    EMPLOYEES,
    MAKERS,
    MODELS,
    ORDERS,
    VEHICLES,
)
from fleetlake.sources.lake import Lake


def revenue_rollup_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly orders, clients and revenue per agency, with city, state and overall subtotals."""
    tables = open_organized(spark, data_dir)
    return revenue.rollup_by_location(
        tables.read(ORDERS), tables.read(AGENCIES), tables.read(CITIES)
    )


def agency_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly and year-to-date revenue per agency, with month-over-month and year-over-year growth."""
    return revenue.compute_agency_monthly_growth(
        open_organized(spark, data_dir).read(ORDERS)
    )


def agency_earned_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate order amounts across rental months and report billed, earned and deferred revenue per agency."""
    return revenue.compute_monthly_earned_revenue(
        open_organized(spark, data_dir).read(ORDERS)
    )


def revenue_by_client_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each client type's monthly revenue, with one column per order status."""
    tables = open_organized(spark, data_dir)
    dim_client = client_dimension(tables.read(CLIENTS), tables.read(CLIENT_TYPES))
    return revenue.aggregate_by_client_type(tables.read(ORDERS), dim_client)


def manager_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders and revenue for each employee, including their direct and indirect reports."""
    tables = open_organized(spark, data_dir)
    return revenue.rollup_by_manager(tables.read(EMPLOYEES), tables.read(ORDERS))


def client_revenue_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clients by revenue and assign ABC classes by cumulative share."""
    return clients.classify_revenue_abc(open_organized(spark, data_dir).read(ORDERS))


def client_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score clients from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return clients.compute_rfm_scores(open_organized(spark, data_dir).read(ORDERS))


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and revenue over time for each monthly cohort of new clients."""
    return clients.compute_cohort_retention(
        open_organized(spark, data_dir).read(ORDERS)
    )


def client_rental_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each client's overlapping and back-to-back orders into continuous rental periods."""
    return clients.merge_rental_periods(open_organized(spark, data_dir).read(ORDERS))


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster client codes that belong to the same person, matching on driving licence or email address."""
    return clients.resolve_client_identities(
        open_organized(spark, data_dir).read(CLIENTS)
    )


def client_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each person's client codes into one golden record with their latest details and total revenue."""
    tables = open_organized(spark, data_dir)
    return clients.build_golden_records(tables.read(CLIENTS), tables.read(ORDERS))


def model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vehicle models by fleet size, rentals and revenue per vehicle."""
    rentals = open_rentals(spark, data_dir)
    tables = open_organized(spark, data_dir)
    dim_vehicle = vehicle_dimension(
        tables.read(VEHICLES), tables.read(MODELS), tables.read(MAKERS)
    )
    return fleet.compute_model_performance(rentals, dim_vehicle)


def revenue_cube_type_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rentals and revenue over a cube of body type, fuel type and year."""
    rentals = open_rentals(spark, data_dir)
    tables = open_organized(spark, data_dir)
    return fleet.cube_by_type_and_fuel(rentals, tables.read(VEHICLES))


def top_vehicles_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten vehicles by revenue for each agency."""
    rentals = open_rentals(spark, data_dir)
    tables = open_organized(spark, data_dir)
    return fleet.get_top_vehicles_per_agency(
        rentals, tables.read(VEHICLES), tables.read(AGENCIES)
    )


def vehicle_age_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rentals and revenue per vehicle by model and vehicle age."""
    rentals = open_rentals(spark, data_dir)
    tables = open_organized(spark, data_dir)
    return fleet.compute_performance_by_age(rentals, tables.read(VEHICLES))


def vehicle_monthly_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of each month that each vehicle was rented."""
    rentals = open_rentals(spark, data_dir)
    tables = open_organized(spark, data_dir)
    return occupancy.compute_monthly_utilization(rentals, tables.read(VEHICLES))


def vehicle_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List idle periods of a week or more between a vehicle's rentals."""
    rentals = open_rentals(spark, data_dir)
    tables = open_organized(spark, data_dir)
    return occupancy.find_idle_gaps(rentals, tables.read(VEHICLES))


def dormant_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active vehicles that were never picked up or were last picked up more than 90 days ago."""
    rentals = open_rentals(spark, data_dir)
    tables = open_organized(spark, data_dir)
    return occupancy.find_dormant_vehicles(
        rentals, tables.read(ORDERS), tables.read(VEHICLES)
    )


def agency_peak_vehicles_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent rentals per agency and day, for fleet capacity planning."""
    return occupancy.compute_agency_daily_peaks(open_rentals(spark, data_dir))


def vehicle_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle transfers from one agency to another between consecutive rentals."""
    rentals = open_rentals(spark, data_dir)
    tables = open_organized(spark, data_dir)
    return occupancy.summarize_transfers(rentals, tables.read(VEHICLES))


def approx_distinct_clients(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a client sketch per agency and month, then use them to estimate distinct clients at each grouping level."""
    query_layer = Lake.at(spark, lake_dir).query
    query_layer.overwrite(
        sketches.CLIENT_SKETCHES,
        sketches.client_sketches(open_raw(spark, data_dir).read(ORDERS)),
    )
    return sketches.estimate_distinct_clients(
        query_layer.read(sketches.CLIENT_SKETCHES)
    )


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of order amount, rental duration and recording delay per agency."""
    return sketches.estimate_order_quantiles(
        open_organized(spark, data_dir).read(ORDERS)
    )


def approx_hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client, agency, employee and plate keys that account for about 1% or more of order or order line rows."""
    return sketches.find_hot_keys(open_raw(spark, data_dir))
