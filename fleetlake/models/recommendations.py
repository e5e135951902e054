"""Vehicle model recommendations based on popularity among clients with the same preferred body type.

A client's preference (``taste``) is the body type with the most distinct models in their rental history. There is
no client-model cross join or per-client self-join, so the cost scales linearly with the rental history.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.times import timestamp_literal
from fleetlake.models.result import ModelResult
from fleetlake.operators.relational import min_per_key, lookup
from fleetlake.session import materialize

# Sentinel for the global preference group. Text in the organized layer is lowercase, so no body type collides with it.
EVERYONE = "EVERYONE"

CLIENT_MODEL_KEYS = ["cd_cliente", "cd_modelo"]


def recommend_models(
    rentals: DataFrame, vehicles: DataFrame, cutoff: date, top_k: int = 5
) -> ModelResult:
    """Rank ``top_k`` unseen models for each client who rented before ``cutoff``, using only pre-cutoff history.

    The report counts the clients who rent an unseen model on or after ``cutoff`` and compares the hits among
    them with those of a global popularity baseline.
    """
    vehicle_models = min_per_key(
        vehicles, "nr_placa", "cd_modelo", "tp_automovel"
    ).where(F.col("cd_modelo").isNotNull())
    is_past = F.col("dt_locacao") < timestamp_literal(cutoff)
    interactions = materialize(
        lookup(
            rentals.dropna(subset=["cd_cliente", "dt_locacao"]),
            vehicle_models,
            "nr_placa",
        )
        .groupBy(CLIENT_MODEL_KEYS)
        .agg(
            F.count_if(is_past).alias("past_rentals"),
            F.min(F.when(is_past, F.col("tp_automovel"))).alias("body"),
        )
    )
    history = interactions.where(F.col("past_rentals") > 0)
    clients = materialize(_get_client_preferences(history))
    popularity_ranks = materialize(_rank_models_by_popularity(history, clients))

    predictions = materialize(
        _select_top_unseen_models(clients, popularity_ranks, history, top_k)
    )
    baseline = _select_top_unseen_models(
        clients.withColumn("taste", F.lit(None).cast("string")),
        popularity_ranks,
        history,
        top_k,
    )
    candidates = popularity_ranks.where(F.col("taste") == EVERYONE)
    test_df = lookup(
        interactions.where(F.col("past_rentals") == 0),
        candidates,
        "cd_modelo",
        "left_semi",
    )
    report = (
        test_df.join(
            predictions.withColumnRenamed("ranking", "offered"),
            CLIENT_MODEL_KEYS,
            "left",
        )
        .join(
            baseline.withColumnRenamed("ranking", "popular"), CLIENT_MODEL_KEYS, "left"
        )
        .groupBy("cd_cliente")
        .agg(F.min("offered").alias("offered"), F.min("popular").alias("popular"))
        .join(clients, "cd_cliente", "left_semi")
        .agg(
            F.count("*").alias("clients"),
            F.count("offered").alias("hits"),
            F.count("popular").alias("baseline_hits"),
        )
    )
    return ModelResult(predictions, report)


def _get_client_preferences(history: DataFrame) -> DataFrame:
    """Return each client's preferred body type (``taste``, null if none is known) and ``models_tried`` count."""
    body_type_counts = history.groupBy("cd_cliente", "body").agg(
        F.count("*").alias("models"), F.sum("past_rentals").alias("rentals")
    )
    preference_order = F.struct(F.col("body").isNotNull(), "models", "rentals", "body")
    return body_type_counts.groupBy("cd_cliente").agg(
        F.max_by("body", preference_order).alias("taste"),
        F.sum("models").alias("models_tried"),
    )


def _with_preference_groups(clients: DataFrame) -> DataFrame:
    """Explode each row into the client's preference group (``tier`` 0), if any, and the global group (``tier`` 1)."""
    groups = F.posexplode(F.array("taste", F.lit(EVERYONE))).alias("tier", "taste")
    return clients.select(*clients.drop("taste").columns, groups).where(
        F.col("taste").isNotNull()
    )


def _rank_models_by_popularity(history: DataFrame, clients: DataFrame) -> DataFrame:
    """Rank models (``place``) within each preference group by the number of its clients who rented them."""
    client_counts = (
        _with_preference_groups(lookup(history, clients, "cd_cliente"))
        .groupBy("taste", "cd_modelo")
        .count()
    )
    window = Window.partitionBy("taste").orderBy(F.desc("count"), "cd_modelo")
    return client_counts.select(
        "taste", "cd_modelo", F.row_number().over(window).cast("long").alias("place")
    )


def _select_top_unseen_models(
    clients: DataFrame, popularity_ranks: DataFrame, history: DataFrame, top_k: int
) -> DataFrame:
    """Select each client's ``top_k`` unseen models, falling back to the global ranking to fill remaining slots.

    Only the first ``top_k`` + ``models_tried`` ranks of each group can qualify, so the rest are never joined.
    """
    candidate_ranks = _with_preference_groups(clients).withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("models_tried") + top_k))
    )
    unseen_models = (
        lookup(candidate_ranks, popularity_ranks, ["taste", "place"])
        .select(
            *CLIENT_MODEL_KEYS,
            (F.shiftleft(F.col("tier").cast("long"), 32) + F.col("place")).alias(
                "order"
            )
        )
        .unionByName(history.select(*CLIENT_MODEL_KEYS, F.lit(0).alias("order")))
        .groupBy(CLIENT_MODEL_KEYS)
        .agg(F.min("order").alias("order"))
        .where(F.col("order") > 0)
    )
    ranking = F.row_number().over(Window.partitionBy("cd_cliente").orderBy("order"))
    return unseen_models.select(
        "cd_cliente", ranking.alias("ranking"), "cd_modelo"
    ).where(F.col("ranking") <= top_k)
