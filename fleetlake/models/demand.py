"""Top-down forecast of daily orders per agency.

Daily counts for a single agency are mostly noise, so a Poisson regression fits weekday, seasonality and trend
effects on network-wide totals. The forecast is then allocated to agencies by their recent share of orders.
"""

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.times import timestamp_literal
from fleetlake.models.result import ModelResult
from fleetlake.session import checkpoint, materialize

DAYS_PER_YEAR = 365.25

# Number of Fourier harmonics used for yearly seasonality.
SEASON_HARMONICS = 3

# Half-life of an order's weight when computing agency shares.
SHARE_HALF_LIFE_DAYS = 180

# Half-life of both the sample weights and the trend feature in the network-wide regression.
NETWORK_HALF_LIFE_DAYS = 730

# Approximate lookback window for level shifts in network-wide demand.
LEVEL_DAYS = 180

# Prior scales, in log space, for each effect and for the daily residual noise.
# The shorter the history, the more strongly they shrink the effects towards zero.
WEEKDAY_REACH = 0.5
TREND_REACH = 0.5
LEVEL_REACH = 0.15
SEASON_REACH = 0.15
DAY_NOISE = 0.1


def forecast_demand(
    orders: DataFrame, first_day: date, horizon_days: int = 28
) -> ModelResult:
    """Forecast ``horizon_days`` starting at ``first_day`` for each agency with prior orders, using only prior data.

    The report compares the sum of squared errors with a naive baseline: demand lagged by one horizon.
    """
    demand = materialize(
        orders.dropna(subset=["cd_agencia", "dt_locacao"])
        .groupBy("cd_agencia", F.to_date("dt_locacao").alias("rental_day"))
        .agg(F.count("*").alias("orders"))
    )
    history = demand.where(F.col("rental_day") < first_day)
    weight = F.col("orders") * F.pow(
        0.5, F.datediff(F.lit(first_day), "rental_day") / SHARE_HALF_LIFE_DAYS
    )
    last_order_day, total_weight = history.agg(
        F.max("rental_day"), F.sum(weight)
    ).first()

    days = [first_day + timedelta(days=offset) for offset in range(horizon_days)]
    network_forecast = (
        _forecast_network_demand(history, last_order_day, days)
        if last_order_day
        else [0.0] * horizon_days
    )
    forecast = (
        history.groupBy("cd_agencia")
        .agg((F.sum(weight) / (total_weight or 1)).alias("share"))
        .select(
            "cd_agencia",
            "share",
            F.posexplode(F.lit(network_forecast)).alias("offset", "network"),
        )
        .withColumn("rental_day", F.date_add(F.lit(first_day), "offset"))
    )

    def get_lagged_demand(lag_days: int, output_col: str) -> DataFrame:
        lagged_df = demand.select(
            "cd_agencia",
            F.date_add("rental_day", lag_days).alias("rental_day"),
            "orders",
        )
        return lagged_df.where(
            F.col("rental_day").between(days[0], days[-1])
        ).withColumnRenamed("orders", output_col)

    join_keys = ["cd_agencia", "rental_day"]
    predictions = (
        forecast.join(get_lagged_demand(0, "actual_orders"), join_keys, "left")
        .join(get_lagged_demand(horizon_days, "baseline_orders"), join_keys, "left")
        .fillna(0, ["actual_orders", "baseline_orders"])
        .select(
            *join_keys,
            "actual_orders",
            "baseline_orders",
            (F.col("share") * F.col("network")).alias("forecast_orders")
        )
    )
    report = predictions.agg(
        F.sum("actual_orders").alias("actual_orders"),
        F.sum((F.col("forecast_orders") - F.col("actual_orders")) ** 2).alias(
            "squared_error"
        ),
        F.sum((F.col("baseline_orders") - F.col("actual_orders")) ** 2).alias(
            "baseline_squared_error"
        ),
    )
    return ModelResult(predictions, report)


def _forecast_network_demand(
    history: DataFrame, last_order_day: date, days: list[date]
) -> list[float]:
    """Forecast total orders across all agencies for each of ``days``."""
    train_df = materialize(
        _build_daily_training_data(history, last_order_day, days[0])
    ).withColumn("features", _calendar_features())
    total_weight, weighted_orders = train_df.agg(
        F.sum("weight"), F.sum(F.col("weight") * F.col("label"))
    ).first()
    penalty = 1 / (1 + weighted_orders) + DAY_NOISE**2 / total_weight
    regression = GeneralizedLinearRegression(
        family="poisson", regParam=penalty, tol=1e-3, weightCol="weight"
    )
    model = regression.fit(checkpoint(train_df))

    future_df = (
        history.sparkSession.range(0, -len(days), -1, 1)
        .toDF("age")
        .withColumn("features", _calendar_features())
    )
    return [
        orders
        for _, orders in sorted(
            model.transform(future_df).select("age", "prediction").collect(),
            reverse=True,
        )
    ]


def _build_daily_training_data(
    history: DataFrame, last_order_day: date, first_day: date
) -> DataFrame:
    """Return ``age``, order count (``label``) and ``weight`` for each day since the first order, zero-filling gaps.

    A day's weight also grows with the cumulative time-decayed order count, which indicates whether the business was
    operating yet. Empty days after a placeholder date such as 1900-01-01 therefore get negligible weight.
    """
    age, label = F.col("age"), F.col("label")
    daily_totals = history.groupBy(
        F.datediff(timestamp_literal(first_day), "rental_day").alias("age")
    ).agg(F.sum("orders").alias("label"))
    # An unpartitioned window is safe here: there is at most one row per day, regardless of order volume.
    window = Window.orderBy(age.desc())
    cumulative_orders = F.sum(
        label
        * F.pow(0.5, (age - (first_day - last_order_day).days) / NETWORK_HALF_LIFE_DAYS)
    ).over(window)
    spans = daily_totals.withColumns(
        {
            "begun": -F.expm1(-cumulative_orders),
            "length": age - F.lead(age, 1, 0).over(window),
        }
    )
    exploded_df = spans.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )
    filled_df = exploded_df.withColumns(
        {
            "age": age - F.col("later"),
            "label": F.when(F.col("later") == 0, label).otherwise(0),
        }
    )
    return filled_df.select(
        age,
        label,
        (F.col("begun") * F.pow(0.5, age / NETWORK_HALF_LIFE_DAYS)).alias("weight"),
    )


def _calendar_features() -> Column:
    """Build the weekday, damped trend, recent level and seasonality features, each multiplied by its prior scale."""
    age = F.col("age")
    features = [
        WEEKDAY_REACH * (F.pmod(age, F.lit(7)) == weekday).cast("double")
        for weekday in range(7)
    ]
    features.append(TREND_REACH * F.pow(0.5, age / NETWORK_HALF_LIFE_DAYS))
    features.append(LEVEL_REACH / (1 + F.exp(6 * (age / LEVEL_DAYS - 1))))
    for harmonic in range(1, SEASON_HARMONICS + 1):
        features += [
            SEASON_REACH * trig_fn(2 * math.pi * harmonic * age / DAYS_PER_YEAR)
            for trig_fn in (F.sin, F.cos)
        ]
    return array_to_vector(F.array(*features))
