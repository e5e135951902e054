"""Test that models beat their baselines on holdout data, avoid data leakage, and handle dirty or missing input."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.definitions import with_shared_ctes
from fleetlake.functions.times import timestamp_literal
from fleetlake.models import jobs
from fleetlake.models.client_return import predict_client_return
from fleetlake.models.daily_rate import predict_daily_rate
from fleetlake.models.demand import forecast_demand
from fleetlake.models.jobs import CUTOFF, FIRST_FORECAST_DAY
from fleetlake.models.recommendations import recommend_models
from fleetlake.models.segments import segment_clients
from fleetlake.plans.organize import open_organized
from fleetlake.plans.rentals import read_rentals
from fleetlake.schema import LINES, ORDERS, VEHICLES
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.made_up import line, order, vehicle, write_tables

ALL_JOBS = [
    jobs.predict_daily_rate,
    jobs.predict_client_return,
    jobs.client_segments,
    jobs.forecast_agency_demand,
    jobs.recommend_models,
]


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    return open_organized(spark, medium_dir)


def before(cutoff):
    return F.col("dt_locacao") < timestamp_literal(cutoff)


def test_daily_rate_error_is_under_quarter_of_baseline(tables):
    result = predict_daily_rate(
        tables.read(ORDERS), tables.read(LINES), tables.read(VEHICLES), CUTOFF
    )
    errors = [
        abs(float(rate) - predicted)
        for *_, rate, predicted in collect_rows(result.predictions)
        if rate and rate > 0
    ]
    report = result.report.first()
    assert report.median_error == pytest.approx(np.median(errors), rel=0.01)
    assert report.median_error < report.baseline_median_error / 4


def test_daily_rate_has_no_leakage_from_holdout_rates_or_order_amounts(
    spark, small_dir
):
    tables = open_organized(spark, small_dir)
    orders = tables.read(ORDERS)
    lines = tables.read(LINES)
    masked_lines = lines.join(
        orders.select("nr_pedido", before(CUTOFF).alias("past")), "nr_pedido"
    )
    masked_lines = masked_lines.withColumn(
        "vl_diaria", F.when(F.col("past"), F.col("vl_diaria"))
    )
    full_predictions, masked_predictions = (
        predict_daily_rate(*inputs, tables.read(VEHICLES), CUTOFF).predictions.drop(
            "vl_diaria"
        )
        for inputs in (
            (orders, lines),
            (orders.drop("vl_total", "valor_total_calculado"), masked_lines),
        )
    )
    assert_same_rows(full_predictions, masked_predictions)


def test_daily_rate_is_positive_for_every_holdout_line(spark, awkward_dir):
    predictions = jobs.predict_daily_rate(spark, awkward_dir)
    lines_sql = "SELECT nr_pedido, nr_item, vl_diaria FROM order_lines JOIN rental_orders USING (nr_pedido)"
    sql = with_shared_ctes(f"{lines_sql} WHERE dt_locacao >= '{CUTOFF}'")
    assert_matches_sql(predictions.drop("predicted_rate"), sql, awkward_dir)
    assert all(0 < rate < math.inf for *_, rate in collect_rows(predictions))


def test_daily_rate_raises_without_training_data(spark, small_dir):
    with pytest.raises(ValueError, match="to learn from"):
        jobs.predict_daily_rate(spark, small_dir, cutoff=date(2000, 1, 1))


def test_return_probabilities_have_high_auc_and_are_calibrated(tables):
    result = predict_client_return(tables.read(ORDERS), CUTOFF)
    clients = result.predictions.toPandas()
    positives, negatives = (
        clients.probability[clients.came_back == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2
    assert auc > 0.8
    assert result.report.first().area_under_curve == pytest.approx(auc, abs=0.005)
    assert clients.probability.mean() == pytest.approx(
        clients.came_back.mean(), abs=0.05
    )


def test_return_predictions_cover_all_existing_clients_without_leakage(
    spark, awkward_dir
):
    orders = open_organized(spark, awkward_dir).read(ORDERS)
    full, train_only = (
        predict_client_return(df, CUTOFF).predictions
        for df in (orders, orders.where(before(CUTOFF)))
    )
    sql = f"""
        SELECT
            cd_cliente, count(*) FILTER (dt_locacao < '{CUTOFF}') AS past_orders,
            bool_or(dt_locacao::DATE - DATE '{CUTOFF}' BETWEEN 0 AND 179) AS came_back
        FROM rental_orders WHERE cd_cliente IS NOT NULL GROUP BY cd_cliente HAVING past_orders > 0
    """
    assert_matches_sql(full.drop("probability"), with_shared_ctes(sql), awkward_dir)
    assert_same_rows(full.drop("came_back"), train_only.drop("came_back"))


@pytest.mark.parametrize("sample", ["small_dir", "medium_dir"])
def test_segments_are_compact_and_assign_clients_to_nearest_centroid(
    spark, request, sample
):
    result = segment_clients(
        open_organized(spark, request.getfixturevalue(sample)).read(ORDERS)
    )
    clients = result.predictions.toPandas()
    log_features = np.log1p(
        clients[["recency_days", "order_count", "spend"]].to_numpy(float).clip(min=0)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[clients.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids[None, :]) ** 2).sum(axis=2)

    assert (distances.argmin(axis=1) == clients.segment).mean() > 0.98
    assert (
        distances[np.arange(len(points)), clients.segment].sum()
        < 0.35 * (points**2).sum()
    )
    assert dict(collect_rows(result.report.select("segment", "clients"))) == Counter(
        clients.segment
    )


def test_tightly_clustered_clients_still_produce_five_segments(spark, tmp_path):
    similar_orders = [
        order(order_id, client=order_id, amount=100_000 + order_id)
        for order_id in range(1, 100)
    ]
    clients = jobs.client_segments(
        spark,
        write_tables(
            tmp_path, {ORDERS: [*similar_orders, order(0, client=0, amount=1)]}
        ),
    )
    assert {row.segment for row in clients.collect()} == set(range(5))


def test_forecast_beats_seasonal_naive_baseline_without_leakage(tables):
    orders = tables.read(ORDERS)
    full, train_only = (
        forecast_demand(df, FIRST_FORECAST_DAY)
        for df in (orders, orders.where(before(FIRST_FORECAST_DAY)))
    )
    daily = full.predictions.toPandas()
    forecasts = daily.forecast_orders, daily.baseline_orders
    model_sse, baseline_sse = (
        ((forecast - daily.actual_orders) ** 2).sum() for forecast in forecasts
    )
    assert model_sse < 0.65 * baseline_sse
    assert tuple(full.report.first()) == pytest.approx(
        (daily.actual_orders.sum(), model_sse, baseline_sse)
    )
    assert_same_rows(
        full.predictions.drop("actual_orders"),
        train_only.predictions.drop("actual_orders"),
    )


def test_forecast_is_unaffected_by_placeholder_dates(tables):
    orders = tables.read(ORDERS)
    placeholders = orders.where(before(date(2023, 1, 1))).withColumn(
        "dt_locacao", timestamp_literal(date(1, 1, 1))
    )
    clean_total, dirty_total = (
        forecast_demand(df, FIRST_FORECAST_DAY)
        .predictions.agg(F.sum("forecast_orders"))
        .first()[0]
        for df in (orders, orders.union(placeholders))
    )
    assert dirty_total == pytest.approx(clean_total, rel=0.001)


def forecast_total(orders):
    return (
        forecast_demand(orders, FIRST_FORECAST_DAY)
        .predictions.agg(F.sum("forecast_orders"))
        .first()[0]
    )


def test_forecast_is_stable_with_one_day_less_history_and_drops_after_six_inactive_months(
    tables,
):
    orders = tables.read(ORDERS)
    longer, shorter = (
        forecast_total(orders.where(~before(day)))
        for day in (date(2023, 7, 31), date(2023, 8, 1))
    )
    assert shorter == pytest.approx(longer, rel=0.02)
    assert forecast_total(orders.where(before(date(2024, 6, 1)))) < longer / 4


def test_forecast_covers_every_existing_agency_and_day(spark, awkward_dir):
    forecast = jobs.forecast_agency_demand(
        spark, awkward_dir, first_day=date(2024, 10, 1)
    )
    sql = """
        SELECT
            cd_agencia, rental_day, count(*) FILTER (dt_locacao::DATE = rental_day) AS actual_orders,
            count(*) FILTER (dt_locacao::DATE = rental_day - 28) AS baseline_orders
        FROM rental_orders, (SELECT DATE '2024-10-01' + range::INT AS rental_day FROM range(28))
        WHERE cd_agencia IS NOT NULL GROUP BY ALL HAVING min(dt_locacao) < '2024-10-01'
    """
    assert_matches_sql(
        forecast.drop("forecast_orders"), with_shared_ctes(sql), awkward_dir
    )
    assert all(0 <= orders < math.inf for *_, orders in collect_rows(forecast))


def rented_models(data_dir):
    """Return the vehicle models each client rented before the cutoff, and those rented on or after it."""
    sql = f"""
        SELECT DISTINCT dt_locacao < '{CUTOFF}', cd_cliente, cd_modelo FROM rentals JOIN vehicles USING (nr_placa)
        WHERE dt_locacao IS NOT NULL AND cd_cliente IS NOT NULL AND cd_modelo IS NOT NULL
    """
    history = defaultdict(set)
    holdout = defaultdict(set)
    for is_past, client, model in collect_rows(
        run_sql(with_shared_ctes(sql), data_dir)
    ):
        (history if is_past else holdout)[client].add(model)
    return history, holdout


def collect_recommendations(predictions):
    recommendations = defaultdict(list)
    for client, rank, model in sorted(collect_rows(predictions)):
        recommendations[client].append(model)
        assert rank == len(set(recommendations[client]))
    return recommendations


def test_recommendation_hit_rate_beats_popularity_baseline(tables, medium_dir):
    result = recommend_models(read_rentals(tables), tables.read(VEHICLES), CUTOFF)
    (history, holdout), recommendations = rented_models(
        medium_dir
    ), collect_recommendations(result.predictions)
    popularity = Counter(model for models in history.values() for model in models)
    popular_models = sorted(popularity, key=lambda model: (-popularity[model], model))

    relevant = {
        client: new
        for client, known in history.items()
        if (new := (holdout[client] & popularity.keys()) - known)
    }
    hits = sum(
        not new.isdisjoint(recommendations[client]) for client, new in relevant.items()
    )
    baseline_hits = sum(
        not new.isdisjoint(
            [model for model in popular_models if model not in history[client]][:5]
        )
        for client, new in relevant.items()
    )
    assert tuple(result.report.first()) == (len(relevant), hits, baseline_hits)
    assert hits > 1.5 * baseline_hits


def test_recommends_up_to_five_new_models_per_client(spark, awkward_dir):
    tables, (history, _) = open_organized(spark, awkward_dir), rented_models(
        awkward_dir
    )
    rentals = read_rentals(tables)
    recommendations, train_only_recommendations = (
        collect_recommendations(
            recommend_models(df, tables.read(VEHICLES), CUTOFF).predictions
        )
        for df in (rentals, rentals.where(before(CUTOFF)))
    )
    assert (
        recommendations == train_only_recommendations
        and recommendations.keys() <= history.keys()
    )
    for client, known in history.items():
        candidates = set().union(*history.values()) - known
        assert set(recommendations[client]) <= candidates and len(
            recommendations[client]
        ) == min(5, len(candidates))


@pytest.mark.parametrize("job", ALL_JOBS)
def test_empty_tables_produce_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    ("job", "rows"), list(zip(ALL_JOBS, (1, 1, 1, 28, 0), strict=True))
)
def test_jobs_handle_single_training_order(spark, tmp_path, job, rows):
    tables = {
        ORDERS: [
            order(1, start=datetime(2022, 6, 30)),
            order(2, start=datetime(2024, 12, 10)),
        ],
        LINES: [line(1, 1, "a"), line(2, 1, "unknown")],
        VEHICLES: [vehicle("a")],
    }
    predictions = collect_rows(job(spark, write_tables(tmp_path, tables)))
    assert len(predictions) == rows and all(
        0 <= value < math.inf for *_, value in predictions
    )
