"""Test skew-safe operators against brute-force results on data where one key has at least a third of the rows."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import components, relational
from fleetlake.operators.components import connected_components
from fleetlake.operators.hierarchy import subtree_totals
from fleetlake.operators.intervals import merge_periods, seconds_covered_per_month
from fleetlake.operators.ordered import (
    SLICE_COLUMN,
    OrderedGroups,
    next_row,
    previous_row,
    sum_before,
)
from fleetlake.operators.quantiles import exact_quantiles
from fleetlake.operators.relational import (
    flag_known,
    known_in,
    min_per_key,
    lookup,
    make_key_prefilter,
)
from fleetlake.session import session_settings, create_small_df, materialize
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

pytestmark = pytest.mark.usefixtures("spread_out")


def skewed_key(rng):
    return 20 if rng.random() < 0.5 else rng.randrange(40)


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def test_duplicate_keys_do_not_fan_out_and_null_keys_do_not_match(spark):
    df = create_small_df(spark, [(1,), (1,), (2,), (None,)], "key bigint")
    lookup_df = create_small_df(
        spark, [(1, "b"), (1, None), (1, "a"), (None, "c")], "key bigint, name string"
    )
    assert_same_rows(known_in(df, lookup_df, "key"), [(1,), (1,)])
    assert_same_rows(
        flag_known(df, lookup_df, "key", "known"),
        [(1, True), (1, True), (2, False), (None, False)],
    )
    assert_same_rows(min_per_key(lookup_df, "key", "name"), [(1, "a"), (None, "c")])


@pytest.mark.parametrize("kind", ["int", "smallint", "decimal(10,0)"])
def test_lookup_matches_equal_keys_of_different_types(spark, kind):
    df = spark.range(3).toDF("key")
    lookup_df = spark.range(1, 3).select(F.col("id").cast(kind).alias("key"))
    assert_same_rows(lookup(df, lookup_df, "key", "left_semi"), [(1,), (2,)])
    assert lookup(lookup_df, df, "key", "left_semi").count() == 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_enables_aqe_skew_join_between_aggregations(spark, how):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    df = spark.range(0, 200_000, 1, 8).select(key, F.col("id").alias("value"))
    lookup_df = (
        spark.range(2000)
        .groupBy((F.col("id") % 1000).alias("key"))
        .agg(F.max("id").alias("weight"))
    )
    measure = F.col("value") if how == "left_semi" else F.col("value") * F.col("weight")
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, thresholds):
        baseline, skew_safe = (
            joined.groupBy("key").agg(F.sum(measure))
            for joined in (
                df.join(lookup_df, "key", how),
                lookup(df, lookup_df, "key", how),
            )
        )
        assert sorted(skew_safe.collect()) == sorted(baseline.collect())
    assert "skew=true" in get_physical_plan(skew_safe)
    assert "skew=true" not in get_physical_plan(baseline)


def test_skew_is_detected_with_thousands_of_shuffle_partitions(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 300_000, 1, 8).select(key, F.xxhash64("id").alias("value"))
    settings = {
        "spark.sql.shuffle.partitions": "2500",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "300k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k",
    }
    with session_settings(spark, settings):
        joined = lookup(df, spark.range(1000).toDF("key"), "key").agg(F.max("value"))
        joined.collect()
    assert "skew=true" in get_physical_plan(joined)


def test_lookup_warns_when_aqe_is_disabled(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}), pytest.warns(
        match="adaptive.enabled=true"
    ):
        lookup(spark.range(1), spark.range(1), "id")


@pytest.mark.parametrize(
    "keys", [[], [None], [5, 6, 7], [5, 5, 70, None], [-(2**63), 5, 6, 900, 2**63 - 1]]
)
def test_key_prefilter_keeps_rows_matching_small_batch(spark, keys):
    stored_keys = [-(2**63), *range(1000), 2**63 - 1]
    df = create_small_df(
        spark, [("row", key) for key in stored_keys], "name string, key bigint"
    )
    prefilter = make_key_prefilter(
        create_small_df(spark, [(key,) for key in keys], "key bigint"), "key"
    )
    assert_same_rows(
        prefilter(df), [("row", key) for key in stored_keys if key in keys]
    )


def test_key_prefilter_does_not_broadcast_large_batch_or_widen_range_for_outlier(
    spark, monkeypatch
):
    monkeypatch.setattr(relational, "MOST_BROADCAST_KEYS", 2)
    batch = create_small_df(spark, [(3,), (9000,), (9002,)], "id bigint")
    filtered = materialize(spark.range(10_000)).transform(
        make_key_prefilter(batch, "id")
    )
    assert_same_rows(filtered, [(3,), (9000,), (9001,), (9002,)])
    assert "PushedFilters: [Or(" in get_physical_plan(
        filtered
    ) and "Exchange" not in get_physical_plan(filtered)


def test_small_groups_require_one_shuffle(spark):
    df = spark.range(5000).withColumn("key", F.col("id") % 1000)
    result = (
        OrderedGroups.of(df, ["key"], ["id"])
        .with_measures(before=sum_before("id"))
        .rows
    )
    assert get_physical_plan(result).count("Exchange") == 1
    assert_same_rows(result.where("id IN (7, 2007)"), [(7, 7, 0), (2007, 7, 1014)])


def test_window_measures_span_slices_of_hot_key(spark):
    rng = random.Random(1)
    rows = [
        (skewed_key(rng), position, rng.choice([None, -3, 1, 8]))
        for position in range(2000)
    ]
    groups = OrderedGroups.of(
        create_small_df(spark, rows, "key int, place int, value int"),
        ["key"],
        ["place"],
    )
    result = groups.with_measures(
        before=sum_before("value"), last=previous_row("value"), next=next_row("place")
    )

    expected = [
        (
            key,
            position,
            sum(value or 0 for _, value in group_rows[:index]),
            group_rows[index - 1][1] if index else None,
            group_rows[index + 1][0] if index + 1 < len(group_rows) else None,
        )
        for key, group_rows in group_by_key(rows).items()
        for index, (position, _) in enumerate(group_rows)
    ]
    assert_same_rows(
        result.rows.select("key", "place", "before", "last.value", "next.place"),
        expected,
    )
    assert (
        max(size for _, size in groups.sliced.groupBy(SLICE_COLUMN).count().collect())
        < len(rows) / 4
    )


def test_window_measures_skip_slices_emptied_by_filter(spark):
    groups = OrderedGroups.of(spark.range(1000), [], ["id"]).where(
        F.col("id").isin(3, 500, 999)
    )
    result = groups.with_measures(before=sum_before("id"), last=previous_row("id"))
    assert_same_rows(
        result.rows.select("id", "before", "last.id"),
        [(3, 0, None), (500, 3, 3), (999, 503, 500)],
    )


def test_exact_quantiles_match_nearest_rank(spark):
    rng = random.Random(2)
    rows = [(skewed_key(rng), rng.randrange(-50, 400)) for _ in range(1500)] + [(99, 7)]
    fractions = {"low": Fraction(1, 5), "middle": Fraction(1, 2), "top": Fraction(1)}
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(fraction * len(values)) - 1][0]
                for fraction in fractions.values()
            ),
        )
        for key, values in group_by_key(rows).items()
    ]
    df = create_small_df(spark, rows, "key int, value int")
    assert_same_rows(exact_quantiles(df, "key", "value", fractions), expected)


@pytest.fixture
def periods():
    rng = random.Random(3)
    starts = [
        datetime(2023, 11, 1) + timedelta(hours=6 * rng.randrange(900))
        for _ in range(300)
    ]
    rows = [
        (
            skewed_key(rng),
            start,
            start + timedelta(hours=rng.choice([0, 6, 6, 12, 48])),
            1,
        )
        for start in starts
    ]
    return [*rows, *rows[:20], (20, datetime(2023, 12, 20), datetime(2024, 3, 1), 1)]


PERIOD_COLUMNS = "key int, start timestamp_ntz, end timestamp_ntz, weight int"


@pytest.mark.parametrize("gap", [timedelta(0), timedelta(hours=24)])
def test_merge_periods_matches_sequential_merge(spark, periods, gap):
    expected = []
    for key, start, end, weight in sorted(periods):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            expected[-1][2:] = max(end, expected[-1][2]), expected[-1][3] + weight
        else:
            expected.append([key, start, end, weight])
    assert_same_rows(
        merge_periods(
            create_small_df(spark, periods, PERIOD_COLUMNS), "key", gap, ["weight"]
        ),
        expected,
    )


def test_seconds_covered_counts_overlaps_once_and_splits_by_month(spark, periods):
    hour = timedelta(hours=1)
    covered = {
        (key, start + step * hour)
        for key, start, end, _ in periods
        for step in range((end - start) // hour)
    }
    monthly_hours = Counter(
        (key, timestamp.date().replace(day=1)) for key, timestamp in covered
    )
    result = seconds_covered_per_month(
        create_small_df(spark, periods, PERIOD_COLUMNS), "key"
    )
    assert_same_rows(
        result,
        [(key, month, count * 3600) for (key, month), count in monthly_hours.items()],
    )


@pytest.mark.parametrize("edges_at_once", [1, 10_000])
def test_connected_components_finds_chain_star_cycle_and_pair(
    spark, monkeypatch, edges_at_once
):
    monkeypatch.setattr(components, "BATCHES_AT_ONCE", 1)
    chain = random.Random(4).sample(range(600), 600)
    star = [(1000, leaf) for leaf in range(1001, 1400)]
    edges = [
        *pairwise(chain),
        *star,
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_at_once)}
    ):
        labels = connected_components(
            create_small_df(spark, edges, "left bigint, right bigint")
        )
    # A size estimate that compounds across iterations eventually stalls the query planner.
    assert labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**6

    nodes_by_component = group_by_key(collect_rows(labels.select("component", "node")))
    assert all((label,) in nodes for label, nodes in nodes_by_component.items())
    actual = sorted(
        sorted(node for (node,) in nodes) for nodes in nodes_by_component.values()
    )
    assert actual == [
        [-3, -2, -1],
        list(range(600)),
        list(range(1000, 1400)),
        [2000, 2001],
    ]


HIERARCHIES = {
    "deep chain": {node: node + 1 for node in range(130)},
    "wide": {0: None} | dict.fromkeys(range(1, 200), 0),
    "long loop with a tail": {node: (node + 1) % 37 for node in range(37)}
    | {100: 5, 101: 100, 102: 101},
    "loops of one, two and eight": {0: 0, 1: 2, 2: 1}
    | {10 + node: 10 + (node + 3) % 8 for node in range(8)},
    "random": dict(enumerate(random.Random(5).choices(range(205), k=200))),
}


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_subtree_totals_match_ancestor_traversal(spark, parents):
    totals = Counter()
    for start in parents:
        node, visited = start, set()
        while node in parents and node not in visited:
            visited.add(node)
            totals[node] += start + 1
            node = parents[node]

    rows = [(node, parent, node + 1) for node, parent in parents.items()]
    result = subtree_totals(
        create_small_df(spark, rows, "node bigint, parent bigint, weight bigint"),
        ["weight"],
    )
    assert_same_rows(result.select("node", "weight"), totals.items())
