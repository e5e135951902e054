"""Log-linear daily rate model with vehicle, agency, seasonality and trend features."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.times import timestamp_literal, month_start
from fleetlake.models.result import ModelResult
from fleetlake.operators.relational import min_per_key, lookup
from fleetlake.session import materialize

CATEGORICAL_FEATURES = (
    "cd_modelo",
    "tp_automovel",
    "tp_combustivel",
    "cd_agencia",
    "month_of_year",
)

# Huber loss is linear beyond this log-scale residual, limiting the effect of outliers such as misplaced decimal points.
HUBER_DELTA = 0.1
IRLS_ITERATIONS = 2

# The trend is roughly linear within this many years of the cutoff and is smoothly damped beyond that.
TREND_YEARS = 10

# L2 regularization shrinks the rate multipliers of rare vehicle models and agencies towards 1.
RIDGE_PENALTY = 0.001


def predict_daily_rate(
    orders: DataFrame, lines: DataFrame, vehicles: DataFrame, cutoff: date
) -> ModelResult:
    """Train on positive rates before ``cutoff`` and predict a rate for every order line on or after it.

    The report compares the median absolute error with a baseline that always predicts the median training rate.
    """
    features_df = materialize(_build_line_features(orders, lines, vehicles, cutoff))
    train_df = features_df.where(
        F.col("is_past") & (F.col("vl_diaria") > 0)
    ).withColumn("log_rate", F.log("vl_diaria"))
    test_df = features_df.where(~F.col("is_past"))

    median_log_rate = train_df.agg(_median("log_rate")).first()[0]
    if median_log_rate is not None:
        scored_df = _fit(train_df).transform(test_df)
    elif test_df.isEmpty():
        scored_df = test_df.withColumn("prediction", F.lit(0.0))
    else:
        raise ValueError(
            f"No line before {cutoff} has a positive daily rate to learn from"
        )
    predicted_rate = F.exp("prediction").alias("predicted_rate")
    predictions = materialize(
        scored_df.select("nr_pedido", "nr_item", "vl_diaria", predicted_rate)
    )

    actual_rate = F.col("vl_diaria")
    report = predictions.where(actual_rate > 0).agg(
        F.count("*").alias("scored_lines"),
        _median(F.abs(actual_rate - F.col("predicted_rate"))).alias("median_error"),
        _median(F.abs(actual_rate - F.exp(F.lit(median_log_rate)))).alias(
            "baseline_median_error"
        ),
    )
    return ModelResult(predictions, report)


def _median(column: Column | str) -> Column:
    return F.percentile_approx(column, 0.5)


def _build_line_features(
    orders: DataFrame, lines: DataFrame, vehicles: DataFrame, cutoff: date
) -> DataFrame:
    """Build features for lines of dated orders. Categorical features are strings, with null as its own category."""
    years_from_cutoff = F.datediff(month_start("dt_locacao"), F.lit(cutoff)) / 365
    order_features = orders.where(F.col("dt_locacao").isNotNull()).select(
        "nr_pedido",
        "cd_agencia",
        F.month("dt_locacao").alias("month_of_year"),
        (TREND_YEARS * F.asinh(years_from_cutoff / TREND_YEARS)).alias("years"),
        (F.col("dt_locacao") < timestamp_literal(cutoff)).alias("is_past"),
    )
    vehicle_features = min_per_key(
        vehicles, "nr_placa", "cd_modelo", "tp_automovel", "tp_combustivel"
    )
    categorical_cols = [
        F.concat_ws("=", F.lit(name), name).alias(name) for name in CATEGORICAL_FEATURES
    ]
    return lookup(
        lookup(lines, order_features, "nr_pedido"), vehicle_features, "nr_placa", "left"
    ).select("nr_pedido", "nr_item", "vl_diaria", "is_past", "years", *categorical_cols)


def _fit(train_df: DataFrame) -> PipelineModel:
    """Fit a Huber regression on the log rate using iteratively reweighted least squares (IRLS).

    Lines with identical features and rate are aggregated into one weighted row. The fit is unchanged, but the
    training set scales with the distinct feature and rate combinations instead of the number of lines.
    """
    weighted_df = materialize(
        train_df.groupBy(
            *CATEGORICAL_FEATURES, "years", F.col("log_rate").alias("label")
        ).count()
    )
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in CATEGORICAL_FEATURES]
        for suffix in ("index", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=list(CATEGORICAL_FEATURES),
            outputCols=index_cols,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*one_hot_cols, "years"], outputCol="features"),
    ]
    encoder = Pipeline(stages=stages).fit(weighted_df)
    encoded_df = encoder.transform(weighted_df)
    regression = LinearRegression(weightCol="count", regParam=RIDGE_PENALTY)
    model = regression.fit(encoded_df)
    for _ in range(IRLS_ITERATIONS):
        weight_divisor = F.greatest(
            F.abs(F.col("label") - F.col("prediction")) / HUBER_DELTA, F.lit(1)
        )
        model = regression.fit(
            model.transform(encoded_df)
            .withColumn("count", F.col("count") / weight_divisor)
            .drop("prediction")
        )
    return PipelineModel([encoder, model])
