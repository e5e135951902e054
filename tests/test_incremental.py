"""Tests that incremental loads and merges match a full load, however the input is batched, ordered or replayed."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fleetlake.definitions import load_job_sql
from fleetlake.incremental import jobs
from fleetlake.incremental.changes import (
    apply_changes,
    get_latest_changes,
    merge_changes,
    get_orders_dataset,
)
from fleetlake.incremental.facts import (
    load_rentals,
    get_rental_fact_dataset,
    update_revenue_fact,
)
from fleetlake.incremental.loads import IncrementalTable
from fleetlake.operators.relational import make_key_prefilter
from fleetlake.plans import publish
from fleetlake.plans.organize import OrganizedView, organize
from fleetlake.plans.rentals import rentals
from fleetlake.plans.run import Run
from fleetlake.schema import (
    CLIENTS,
    LINES,
    ORDER_CHANGES,
    ORDERS,
    RENTAL_FACT,
    REVENUE_FACT,
    STREAM_SCHEMAS,
    VEHICLES,
)
from fleetlake.session import create_small_df
from fleetlake.sources.extracts import ExtractSource
from fleetlake.sources.partitioned import KeyedDataset
from tests.comparing import assert_matches_sql, assert_same_rows, data_files
from tests.made_up import change, make_client, line, order, vehicle, write_tables


@pytest.fixture
def raw(spark, awkward_dir):
    return ExtractSource(spark, awkward_dir)


@pytest.fixture
def recorded_on(spark):
    """Return a factory for orders recorded on the given days of January, using the day as the order number."""
    return lambda *days: create_small_df(
        spark,
        [order(day, recorded=datetime(2024, 1, day, 0, 0, 0, 1)) for day in days],
        STREAM_SCHEMAS[ORDERS],
    )


def test_incremental_load_appends_only_new_rows_without_rewriting_files(
    lake, recorded_on
):
    table = IncrementalTable(lake.ingestion)
    assert table.load(recorded_on()) is None
    assert table.load(recorded_on(1, 2, 2)).row_count == 3
    initial_files = data_files(lake.ingestion.path(ORDERS))
    assert (
        table.load(recorded_on(1, 2, 2, 3)).high_water_mark
        == "2024-01-03 00:00:00.000001"
    )
    all_files = data_files(lake.ingestion.path(ORDERS))
    assert table.load(recorded_on(1, 2, 2, 3)) is None

    assert (
        initial_files.items() < all_files.items()
        and data_files(lake.ingestion.path(ORDERS)) == all_files
    )
    assert_same_rows(
        lake.ingestion.read(ORDERS).select("nr_pedido", "load_run"),
        [(1, 1), (2, 1), (2, 1), (3, 2)],
    )


@pytest.mark.parametrize("next_run", [2, 3])
def test_retry_after_interrupted_load_does_not_duplicate_rows(
    lake, recorded_on, next_run
):
    IncrementalTable(lake.ingestion).load(recorded_on(1))
    IncrementalTable(lake.ingestion).write_new_rows(recorded_on(1, 2))
    IncrementalTable(lake.ingestion).load(recorded_on(1, 2, 3), next_run)
    loaded_df = lake.ingestion.read(ORDERS).select("nr_pedido", "load_run")
    assert_same_rows(loaded_df, [(1, 1), (2, next_run), (3, next_run)])


def test_full_overwrite_resets_incremental_load_state(lake, recorded_on):
    IncrementalTable(lake.ingestion).load(recorded_on(1, 2))
    lake.ingestion.overwrite(ORDERS, recorded_on(1, 2, 3))
    IncrementalTable(lake.ingestion).load(recorded_on(1, 2, 3, 4))
    assert_same_rows(
        lake.ingestion.read(ORDERS).drop("load_run"), recorded_on(1, 2, 3, 4)
    )


def test_merge_changes_handles_out_of_order_batches_and_is_idempotent(
    raw, awkward_dir, lake
):
    organize(Run(), raw, lake.organization, [ORDERS])
    changes_df = raw.read(ORDER_CHANGES)
    for batch_id in range(3):
        merge_changes(
            lake.organization,
            changes_df.where(F.pmod(F.hash("nr_alteracao"), F.lit(3)) == batch_id),
        )

    assert merge_changes(lake.organization, changes_df) == []
    merged_df = get_orders_dataset(lake.organization).read()
    assert_matches_sql(
        merged_df, load_job_sql("incremental", "merge_order_changes"), awkward_dir
    )


def test_merge_retry_recovers_from_failure_after_writing_tombstones(
    raw, awkward_dir, lake
):
    (organize_outcome,) = organize(Run(), raw, lake.organization, [ORDERS])
    original_upsert = KeyedDataset.upsert

    def fail_orders_upsert(self, *args, **kwargs):
        if self.name == ORDERS:
            raise OSError("storage went away")
        return original_upsert(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedDataset, "upsert", fail_orders_upsert)
        merge_changes(lake.organization, raw.read(ORDER_CHANGES))
    assert lake.organization.read(ORDERS).count() == organize_outcome.row_count

    merge_changes(lake.organization, raw.read(ORDER_CHANGES))
    merged_df = get_orders_dataset(lake.organization).read()
    assert_matches_sql(
        merged_df, load_job_sql("incremental", "merge_order_changes"), awkward_dir
    )


def test_revenue_fact_update_applies_change_batches_incrementally(
    raw, awkward_dir, lake
):
    organized = OrganizedView(raw)
    publish.publish(Run(), organized, lake.query, publish.REVENUE_STAR)
    even_df, odd_df = (
        raw.read(ORDER_CHANGES).where(F.pmod("nr_alteracao", F.lit(2)) == parity)
        for parity in range(2)
    )

    for changes_df in (even_df, odd_df, odd_df):
        update_revenue_fact(
            lake.query, organized.read(ORDERS), organized.read(LINES), changes_df
        )
    assert_matches_sql(
        lake.query.read(REVENUE_FACT),
        load_job_sql("incremental", "revenue_fact_upsert"),
        awkward_dir,
    )


def test_revenue_fact_update_limits_write_amplification_and_is_idempotent(
    spark, medium_dir, lake
):
    raw = ExtractSource(spark, medium_dir)
    orders_df, lines_df = map(OrganizedView(raw).read, (ORDERS, LINES))
    publish.publish(Run(), OrganizedView(raw), lake.query, publish.REVENUE_STAR)
    changes_df = raw.read(ORDER_CHANGES).orderBy("nr_alteracao").limit(100)
    files_before = data_files(lake.query.root)

    affected_key_count = update_revenue_fact(
        lake.query, orders_df, lines_df, changes_df
    ).count()
    assert lake.query.record(REVENUE_FACT).rows_written <= 2 * affected_key_count < 500
    rebuilt_rentals_df = rentals(
        apply_changes(orders_df, get_latest_changes(changes_df)), lines_df
    )
    dimensions = map(lake.query.read, publish.REVENUE.inputs[1:])
    assert_same_rows(
        lake.query.read(REVENUE_FACT),
        publish.REVENUE.build(rebuilt_rentals_df, *dimensions),
    )
    files_after = data_files(lake.query.root)
    assert update_revenue_fact(lake.query, orders_df, lines_df, changes_df) is None
    assert (
        files_before.items() < files_after.items()
        and data_files(lake.query.root) == files_after
    )


def test_key_prefilter_prunes_order_and_line_scans_for_small_batch(
    spark, spread_out, medium_dir, lake
):
    organize(
        Run(), ExtractSource(spark, medium_dir), lake.organization, [ORDERS, LINES]
    )
    prefilter = make_key_prefilter(
        spark.range(7000, 7100).toDF("nr_pedido"), "nr_pedido"
    )
    for table_df in map(lake.organization.read, (ORDERS, LINES)):
        filtered_df = prefilter(table_df)
        filtered_count = len(filtered_df.collect())
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert (
            0
            < filtered_count
            <= scan.metrics().apply("numOutputRows").value()
            < table_df.count() / 3
        )


def test_reassigned_order_affects_only_its_plates_for_old_and_new_clients(
    spark, tmp_path, lake
):
    tables = {
        ORDERS: [order(1, client=1), order(2, client=1), order(3, client=2)],
        LINES: [line(1, 1, "a"), line(2, 1, "b"), line(3, 1, "a")],
        ORDER_CHANGES: [change(1, "U", order(1, client=2, amount=40))],
        CLIENTS: [make_client(1), make_client(2)],
        VEHICLES: [vehicle("a"), vehicle("b")],
    }
    raw = ExtractSource(spark, write_tables(tmp_path, tables))
    organized = OrganizedView(raw)
    publish.publish(Run(), organized, lake.query, publish.REVENUE_STAR)

    affected_keys_df = update_revenue_fact(
        lake.query,
        organized.read(ORDERS),
        organized.read(LINES),
        raw.read(ORDER_CHANGES),
    )
    assert_same_rows(affected_keys_df, [(1, "a"), (2, "a")])
    assert_same_rows(
        lake.query.read(REVENUE_FACT), [(1, "b", 100.0, 2.0), (2, "a", 140.0, 4.0)]
    )


def test_late_arriving_orders_rewrite_only_affected_rental_fact_partitions(
    raw, awkward_dir, lake
):
    organized = OrganizedView(raw)
    publish.publish(
        Run(), organized, lake.query, [publish.CLIENT, publish.VEHICLE, publish.AGENCY]
    )
    orders_df = organized.read(ORDERS)
    lines_df = organized.read(LINES)
    is_late = F.coalesce(F.month("dt_locacao") == 3, F.lit(True)) & (
        F.col("nr_pedido") % 2 == 0
    )

    load_rentals(lake.query, orders_df.where(~is_late), lines_df)
    files_before = data_files(lake.query.path(RENTAL_FACT))
    for _ in range(2):
        assert set(load_rentals(lake.query, orders_df.where(is_late), lines_df)) == {
            "2024-03-01",
            None,
        }

    rewritten_partitions = {
        path.parent.name
        for path, _ in files_before.items()
        - data_files(lake.query.path(RENTAL_FACT)).items()
    }
    assert rewritten_partitions == {
        "month_start=2024-03-01",
        "month_start=__HIVE_DEFAULT_PARTITION__",
    }
    assert_matches_sql(
        get_rental_fact_dataset(lake.query).read(),
        load_job_sql("plans", "star_rentals"),
        awkward_dir,
    )


def test_status_history_is_ordered_by_change_number_not_timestamp(spark, tmp_path):
    jan = {day: datetime(2024, 1, day) for day in range(1, 10)}
    changes = [
        change(1, "U", order(1, status=" a"), at=jan[3]),
        change(2, "D", order(1), at=jan[9]),
        change(3, "I", order(1), at=jan[5]),
        change(4, "U", order(1, status=None), at=jan[4]),
    ]
    data_dir = write_tables(
        tmp_path,
        {ORDERS: [order(1, recorded=jan[2])], ORDER_CHANGES: changes[::-1] + changes},
    )
    assert_same_rows(
        jobs.order_status_history(spark, data_dir),
        [
            (1, 1, "Ativo", jan[2], jan[9], False),
            (1, 2, "Ativo", jan[5], jan[4], False),
            (1, 3, "Desconhecido", jan[4], None, True),
        ],
    )


def test_change_at_exact_start_of_next_month_counts_as_restatement(spark, tmp_path):
    boundary_change = change(
        1, "U", order(1, start=datetime(2024, 2, 5), amount=70), at=datetime(2024, 2, 1)
    )
    late_order = order(2, amount=5, recorded=datetime(2024, 3, 1))
    data_dir = write_tables(
        tmp_path, {ORDERS: [order(1), late_order], ORDER_CHANGES: [boundary_change]}
    )
    assert_same_rows(
        jobs.monthly_revenue_restatement(spark, data_dir),
        [(date(2024, 1, 1), 1, 100, 1, 5, -95), (date(2024, 2, 1), 1, 70, 1, 70, 0)],
    )
