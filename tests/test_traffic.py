"""Tests for the shuffle volume of large tables in refreshes, incremental updates and streams."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetlake import schema
from fleetlake.definitions import load_job_sql
from fleetlake.incremental import changes, facts
from fleetlake.incremental.update import update_lake
from fleetlake.operators import relational
from fleetlake.plans import publish
from fleetlake.plans.organize import OrganizedView, organize
from fleetlake.plans.rentals import VehicleJoinMode
from fleetlake.plans.run import Run
from fleetlake.schema import CLIENTS, LINES, ORDER_CHANGES, ORDERS, VEHICLES
from fleetlake.session import create_small_df
from fleetlake.sources.extracts import ExtractSource
from fleetlake.sources.lake import Layer
from fleetlake.streaming.orders import (
    WAITING_LINES,
    join_client_lines,
    read_client_lines,
)
from fleetlake.streaming.runner import StreamOptions
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    data_files,
    get_physical_plan,
)
from tests.made_up import (
    change,
    make_client,
    line,
    order,
    vehicle,
    write_rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spread_out")

SIZE = 5000


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write many single-line orders for a few clients and vehicles, with an update for every 23rd order."""
    tables = {
        ORDERS: [order(number, client=number % 101) for number in range(SIZE)],
        LINES: [line(number, 1, f"p{number % 20}") for number in range(SIZE)],
        ORDER_CHANGES: [
            change(number, "U", order(number, amount=7))
            for number in range(0, SIZE, 23)
        ],
        CLIENTS: [make_client(code) for code in range(100)],
        VEHICLES: [vehicle(f"p{number}") for number in range(20)]
        + [vehicle("7"), vehicle("008")],
    }
    return write_tables(tmp_path_factory.mktemp("busy"), tables)


def count_shuffled_rows(spark, job):
    """Run ``job`` and return the total number of shuffle records it writes."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    job()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, sc.dagScheduler().nextStageId()),
    )
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize("table", [ORDERS, LINES])
def test_organize_deduplicates_and_range_partitions_in_one_shuffle(
    spark, busy_dir, lake, table
):
    shuffled_count = count_shuffled_rows(
        spark,
        lambda: organize(
            Run(), ExtractSource(spark, busy_dir), lake.organization, [table]
        ),
    )
    assert lake.organization.read(table).count() == SIZE <= shuffled_count < 1.1 * SIZE


def test_duplicates_are_combined_map_side_before_range_partitioning(spark):
    skewed_df = spark.range(0, 500_000, 1, 4).selectExpr("if(id < 3, id, 3) AS key")
    deduplicated_df = relational.deduplicate_and_range_partition(skewed_df, "key")
    assert count_shuffled_rows(spark, deduplicated_df.collect) < 20
    assert_same_rows(deduplicated_df, [(0,), (1,), (2,), (3,)])


@pytest.mark.parametrize(("limit", "shuffles"), [(100, False), (3, False), (1, True)])
def test_filter_by_keys_is_exact_and_shuffles_only_above_broadcast_limit(
    spark, monkeypatch, limit, shuffles
):
    monkeypatch.setattr(relational, "MOST_BROADCAST_KEYS", limit)
    matched_rows = [("a", 1), ("a", 1), ("b", 2)]
    unmatched_rows = [("c", None), ("d", 9), ("d", 9)]
    input_df = create_small_df(
        spark, matched_rows + unmatched_rows, "name string, key bigint"
    )
    keys_df = create_small_df(spark, [(1,), (1,), (2,), (3,), (None,)], "key int")
    for known, expected in ((True, matched_rows), (False, unmatched_rows)):
        filtered_df = relational.filter_by_keys(input_df, keys_df, "key", known=known)
        assert (
            "Exchange hashpartitioning" in get_physical_plan(filtered_df)
        ) == shuffles
        assert_same_rows(filtered_df, expected)


def test_facts_reuse_stored_rentals_without_shuffling_for_key_validation(
    spark, busy_dir, lake, monkeypatch
):
    monkeypatch.setattr(relational, "MOST_BROADCAST_KEYS", 10)
    run = Run()
    organize(run, ExtractSource(spark, busy_dir), lake.organization, schema.CORE_TABLES)
    shuffled_count = count_shuffled_rows(
        spark,
        lambda: publish.publish(
            run, lake.organization, lake.query, publish.STAR_DATASETS
        ),
    )
    run.raise_for_failures()
    # The budget covers the orders-lines join, the rental aggregation and the agency join, plus distinct keys.
    assert shuffled_count < 4.6 * SIZE


def test_sequential_integers_are_stored_compactly_and_readable_by_pyarrow(spark, lake):
    lake.query.overwrite("numbers", spark.range(0, 100_000, 1, 1))
    (file,) = data_files(lake.query.path("numbers"))
    assert file.stat().st_size < 20_000
    assert pq.read_table(file)["id"].to_pylist() == list(range(100_000))


def test_initial_load_shuffles_orders_and_lines_once_for_write_and_once_for_join(
    spark, busy_dir, lake
):
    assert (
        count_shuffled_rows(
            spark, lambda: update_lake(ExtractSource(spark, busy_dir), lake)
        )
        < 5.5 * SIZE
    )


def test_write_merged_orders_matches_sql_and_leaves_no_changes_to_merge(
    spark, awkward_dir, lake
):
    orders_df, change_log_df = map(
        ExtractSource(spark, awkward_dir).read, (ORDERS, ORDER_CHANGES)
    )
    changes.write_merged_orders(lake.organization, orders_df, change_log_df)
    assert changes.merge_changes(lake.organization, change_log_df) == []
    stored_df = changes.get_orders_dataset(lake.organization).read()
    assert_matches_sql(
        stored_df, load_job_sql("incremental", "merge_order_changes"), awkward_dir
    )


@pytest.mark.parametrize(("limit", "words"), [(100, 1), (1, 1), (1, 1000)])
def test_batch_key_lookup_and_delta_read_shuffle_few_unaffected_rows(
    spark, lake, monkeypatch, limit, words
):
    monkeypatch.setattr(relational, "MOST_BROADCAST_KEYS", limit)
    monkeypatch.setattr(relational, "FILTER_WORDS", words)
    schema_ddl = "key bigint, name string"
    base_rows = [(key, "old") for key in (None, *range(SIZE))]
    lake.query.overwrite("names", create_small_df(spark, base_rows, schema_ddl))
    batch_keys_df = create_small_df(spark, [(None,), (0,), (1,), (1,)], "key int")
    affected_df = relational.touched_by(lake.query.read("names"), batch_keys_df, "key")
    lake.query.amend(
        "names",
        create_small_df(spark, [(1, "new")], schema_ddl),
        ["key"],
        batch_keys_df,
    )
    for df, expected in (
        (affected_df, base_rows[1:3]),
        (lake.query.read("names"), [(1, "new"), *base_rows[3:]]),
    ):
        assert count_shuffled_rows(spark, df.collect) < SIZE / 10
        assert_same_rows(df, expected)


@pytest.mark.parametrize(("step", "most"), [(1, 4.5), (20, 2)])
def test_revenue_update_joins_all_orders_to_lines_at_most_once(
    spark, busy_dir, lake, step, most
):
    source = ExtractSource(spark, busy_dir)
    orders_df, lines_df = map(OrganizedView(source).read, (ORDERS, LINES))
    publish.publish(Run(), OrganizedView(source), lake.query, publish.REVENUE_STAR)
    change_log_df = source.read(ORDER_CHANGES).where(f"nr_pedido % {step} = 0")
    assert (
        count_shuffled_rows(
            spark,
            lambda: facts.update_revenue_fact(
                lake.query, orders_df, lines_df, change_log_df
            ),
        )
        < most * SIZE
    )
    rebuilt_bridge_df = publish.BRIDGE.build(
        changes.apply_changes(orders_df, changes.get_latest_changes(change_log_df)),
        lines_df,
    )
    expected_df = publish.REVENUE.build(
        rebuilt_bridge_df, *map(lake.query.read, publish.REVENUE.inputs[1:])
    )
    assert_same_rows(lake.query.read(schema.REVENUE_FACT), expected_df)


@pytest.fixture
def deliver(spark, tmp_path, lake):
    """Return a function that writes order and line landing files for given order numbers and runs the streaming join."""
    clients_df = create_small_df(
        spark, [(1, 1)], "cd_cliente bigint, cd_tp_cliente bigint"
    )

    def ingest_batch(batch_name, order_numbers, line_order_numbers):
        write_rows(
            tmp_path / ORDERS / f"{batch_name}.parquet",
            ORDERS,
            [order(number) for number in order_numbers],
        )
        write_rows(
            tmp_path / LINES / f"{batch_name}.parquet",
            LINES,
            [line(number, 1, "a") for number in line_order_numbers],
        )
        landing_dirs = str(tmp_path / ORDERS), str(tmp_path / LINES)
        join_client_lines(
            *landing_dirs, clients_df, lake.query, StreamOptions(state_partitions=2)
        ).awaitTermination()

    return ingest_batch


def test_line_batch_shuffles_existing_orders_once(spark, lake, deliver):
    deliver("first", range(SIZE), [0])
    assert (
        count_shuffled_rows(spark, lambda: deliver("second", [SIZE], range(SIZE)))
        < 4.1 * SIZE
    )
    assert read_client_lines(lake.query).count() == SIZE


def test_lines_are_joined_exactly_once_when_batch_fails_after_writing_orders(
    lake, deliver
):
    def fail_on_waiting_lines(self, dataset, *args, **kwargs):
        if dataset == WAITING_LINES:
            raise OSError("storage went away")
        return original_amend(self, dataset, *args, **kwargs)

    original_amend = Layer.amend
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Layer, "amend", fail_on_waiting_lines)
        deliver("first", [1, 2], [1, 3])
    deliver("second", [3], [2])
    assert_same_rows(
        read_client_lines(lake.query).select("nr_pedido"), [(1,), (2,), (3,)]
    )


def test_legacy_join_key_shuffles_only_orders_whose_number_matches_a_plate(
    spark, busy_dir, lake
):
    run = Run()
    organized = OrganizedView(ExtractSource(spark, busy_dir))
    publish.publish(
        run, organized, lake.query, [publish.CLIENT, publish.VEHICLE, publish.AGENCY]
    )
    shuffled_count = count_shuffled_rows(
        spark,
        lambda: publish.publish(
            run, organized, lake.query, publish.FACTS, VehicleJoinMode.ORDER_NUMBER
        ),
    )
    run.raise_for_failures()
    assert shuffled_count < SIZE / 10
    assert_same_rows(lake.query.read(schema.REVENUE_FACT), [(7, "7", 100.0, 2.0)])
