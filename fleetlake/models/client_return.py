"""Predict the probability that a client rents again soon, to identify churn risk."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.analytics.clients import filter_dated_client_orders
from fleetlake.models.result import ModelResult
from fleetlake.session import materialize

# Lookback windows, in days, for the order counts used alongside a client's lifetime count.
RECENT_WINDOWS = (90, 180, 365)


def predict_client_return(
    orders: DataFrame, cutoff: date, horizon_days: int = 180
) -> ModelResult:
    """For each client with an order before ``cutoff``, predict the probability of another within ``horizon_days``.

    The model is trained on a snapshot taken one horizon earlier, whose labels are known by the cutoff.
    The report gives the ROC AUC, the mean predicted probability and the observed return rate.
    """
    order_dates = materialize(
        filter_dated_client_orders(orders).select(
            "cd_cliente", F.to_date("dt_locacao").alias("day")
        )
    )
    train_df = materialize(
        _build_feature_snapshot(
            order_dates, cutoff - timedelta(days=horizon_days), horizon_days
        )
    )
    test_df = _build_feature_snapshot(order_dates, cutoff, horizon_days)
    predictions = materialize(
        test_df.select(
            "cd_cliente",
            "past_orders",
            "came_back",
            _fit(train_df).alias("probability"),
        )
    )
    return ModelResult(predictions, _evaluate_predictions(predictions))


def _build_feature_snapshot(
    order_dates: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Build features (``signals``) and the label (``came_back``) for clients with an order before ``as_of_date``."""
    days_ago = F.datediff(F.lit(as_of_date), "day")
    past_order_age = F.when(days_ago > 0, days_ago)
    features: list[Column] = [
        F.count(past_order_age),
        F.min(past_order_age),
        F.max(past_order_age),
    ]
    features += [
        F.count_if(past_order_age <= window_days) for window_days in RECENT_WINDOWS
    ]
    # Recency relative to the client's average order interval: the same gap is a stronger signal for a frequent renter.
    features.append(
        F.min(past_order_age) * F.count(past_order_age) / F.max(past_order_age)
    )
    return (
        order_dates.groupBy("cd_cliente")
        .agg(
            F.count(past_order_age).alias("past_orders"),
            F.bool_or(days_ago.between(1 - horizon_days, 0)).alias("came_back"),
            F.array(*map(F.log1p, features)).alias("signals"),
        )
        .where(F.col("past_orders") > 0)
    )


def _fit(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return it as a column expression over ``signals``."""
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("came_back")
    ).first()
    if num_positives in (0, num_examples):
        # With fewer than two classes there is nothing to separate, so use the Laplace-smoothed base rate.
        return F.lit((num_positives + 1) / (num_examples + 2))
    labelled_df = train_df.select(
        array_to_vector("signals").alias("features"), F.col("came_back").cast("double")
    )
    model = LogisticRegression(labelCol="came_back", regParam=0.001, tol=1e-4).fit(
        labelled_df
    )
    terms = (
        F.col("signals")[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    labelled_df = predictions.withColumn("label", F.col("came_back").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled_df
    )
    return labelled_df.agg(
        F.count("*").alias("clients"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_curve"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("share_came_back"),
    )
