"""Entry points for the model jobs. ``data_dir`` is either a data lake or a directory of raw Parquet extracts.

Each job returns its predictions and logs its evaluation report. The default dates hold out the second half
of 2024, or its last four weeks, for evaluation; pass today's date to generate future predictions.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlake.models import (
    client_return,
    daily_rate,
    demand,
    recommendations,
    segments,
)
from fleetlake.models.result import ModelResult
from fleetlake.plans.organize import open_organized
from fleetlake.plans.rentals import open_rentals
from fleetlake.schema import LINES, ORDERS, VEHICLES

log = logging.getLogger(__name__)

CUTOFF = date(2024, 7, 1)
FIRST_FORECAST_DAY = date(2024, 12, 4)


def _report_and_get_predictions(title: str, result: ModelResult) -> DataFrame:
    for row in result.report.collect():
        log.info("%s: %s", title, row.asDict())
    return result.predictions


def predict_daily_rate(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict a daily rate for every order line on or after ``cutoff``, training on earlier lines."""
    tables = open_organized(spark, data_dir)
    result = daily_rate.predict_daily_rate(
        tables.read(ORDERS), tables.read(LINES), tables.read(VEHICLES), cutoff
    )
    return _report_and_get_predictions("Daily rates", result)


def predict_client_return(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Estimate each client's probability of renting again in the 180 days from ``cutoff``."""
    orders = open_organized(spark, data_dir).read(ORDERS)
    return _report_and_get_predictions(
        "Returning clients", client_return.predict_client_return(orders, cutoff)
    )


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five segments by recency, frequency and monetary value (RFM)."""
    return _report_and_get_predictions(
        "Client segment",
        segments.segment_clients(open_organized(spark, data_dir).read(ORDERS)),
    )


def forecast_agency_demand(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast each agency's orders for the 28 days from ``first_day``."""
    return _report_and_get_predictions(
        "Agency demand",
        demand.forecast_demand(open_organized(spark, data_dir).read(ORDERS), first_day),
    )


def recommend_models(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend five vehicle models per client, excluding those the client rented before ``cutoff``."""
    rentals = open_rentals(spark, data_dir)
    tables = open_organized(spark, data_dir)
    result = recommendations.recommend_models(rentals, tables.read(VEHICLES), cutoff)
    return _report_and_get_predictions("Recommendations", result)
