"""Test that streaming output matches batch output regardless of micro-batch boundaries, restarts or replays."""

import random
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from fleetlake.incremental.changes import merge_changes
from fleetlake.plans.organize import organize
from fleetlake.plans.refresh import refresh
from fleetlake.plans.run import Run
from fleetlake.schema import CLIENTS, LINES, ORDER_CHANGES, ORDERS, VEHICLES
from fleetlake.session import shared_folder
from fleetlake.sources.extracts import ExtractSource
from fleetlake.sources.lake import Lake
from fleetlake.streaming import active_orders, jobs, orders
from fleetlake.streaming.runner import StreamOptions
from tests.comparing import assert_same_rows
from tests.made_up import change, make_client, line, order, write_rows, write_tables

OPTIONS = StreamOptions(files_per_batch=1, state_partitions=2)

STREAMS = {
    "organize_orders": lambda lake: lake.organization.read(ORDERS),
    "daily_agency_revenue": lambda lake: orders.daily_revenue_table(lake.query).read(),
    "client_order_lines": lambda lake: orders.read_client_lines(lake.query),
    "vehicle_performance": lambda lake: orders.vehicle_totals_table(lake.query)
    .read()
    .drop("locacoes_com_valor"),
    "active_orders_by_agency": lambda lake: active_orders.active_orders_table(
        lake.query
    ).read(),
}


def remove_last_commit(lake):
    """Delete the latest checkpoint commit to simulate a crash between a micro-batch's write and its commit."""
    (commits_dir,) = Path(lake.query.root).parent.glob("*/_checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for file in (last_commit, *commits_dir.glob(f".{last_commit.name}.crc")):
        file.unlink()


def test_active_orders_are_retracted_and_stale_changes_are_ignored(tmp_path, lake):
    write_rows(
        tmp_path / ORDERS / "0.parquet",
        ORDERS,
        [order(1), order(2), order(-(2**62), agency=None, amount=None)],
    )
    batches = [
        (
            [change(1, "U", order(1, agency=2**62 + 1, amount=30))],
            [(1, 1, 100), (2**62 + 1, 1, 30), (None, 1, 0)],
        ),
        (
            [change(9, "D", order(2)), change(3, "U", order(1, status="I"))],
            [(None, 1, 0)],
        ),
        ([change(8, "U", order(2)), change(2, "U", order(1))], [(None, 1, 0)]),
        ([change(10, "D", order(-(2**62)))], []),
    ]
    for batch_index, (changes, expected) in enumerate(batches):
        write_rows(
            tmp_path / ORDER_CHANGES / f"{batch_index}.parquet", ORDER_CHANGES, changes
        )
        jobs.active_orders_by_agency(str(tmp_path), lake, OPTIONS).awaitTermination()
        assert_same_rows(active_orders.active_orders_table(lake.query).read(), expected)


def test_lines_and_orders_join_exactly_once_regardless_of_arrival_order(
    spark, tmp_path, lake, monkeypatch
):
    monkeypatch.setattr("fleetlake.sources.lake.MOST_DELTAS", 1)
    organize(
        Run(),
        ExtractSource(spark, write_tables(tmp_path, {CLIENTS: [make_client(1)]})),
        lake.organization,
        [CLIENTS],
    )
    outlier_id = 10**15
    batches = [
        ([order(1)], [line(outlier_id, 1, "a")], []),
        ([order(2)], [line(2, 1, "a")], [(2, 1)]),
        (
            [order(outlier_id), order(2)],
            [line(1, 1, "a"), line(2, 1, "a")],
            [(2, 1), (outlier_id, 1), (1, 1)],
        ),
    ]
    for batch_index, (new_orders, new_lines, expected) in enumerate(batches):
        write_rows(tmp_path / ORDERS / f"{batch_index}.parquet", ORDERS, new_orders)
        write_rows(tmp_path / LINES / f"{batch_index}.parquet", LINES, new_lines)
        jobs.client_order_lines(str(tmp_path), lake, OPTIONS).awaitTermination()
        assert_same_rows(
            orders.read_client_lines(lake.query).select("nr_pedido", "nr_item"),
            expected,
        )
        state = lake.query.hidden("state")
        assert_same_rows(
            state.read(orders.WAITING_LINES).select("nr_pedido"),
            [(outlier_id,)] * (batch_index < 2),
        )
        assert all(len(state.record(name).deltas) <= 1 for name in state.datasets())


def test_stream_deduplicates_before_shuffle_and_leaves_no_temp_files(
    spark, tmp_path, lake
):
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    files_before = set(shared_dir.iterdir())
    write_rows(
        tmp_path / ORDERS / "0.parquet", ORDERS, [order(1)] * 25_000 + [order(2)]
    )
    query = jobs.daily_agency_revenue(str(tmp_path), lake, OPTIONS)
    query.awaitTermination()

    assert_same_rows(
        orders.daily_revenue_table(lake.query).read().select("order_count"), [(2,)]
    )
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )
    assert set(shared_dir.iterdir()) == files_before


def test_refresh_stream_and_merge_share_orders_table(spark, tmp_path, lake):
    def stream_orders(batch_index, *order_ids):
        write_rows(
            tmp_path / "landing" / ORDERS / f"{batch_index}.parquet",
            ORDERS,
            list(map(order, order_ids)),
        )
        jobs.organize_orders(
            str(tmp_path / "landing"), lake, OPTIONS
        ).awaitTermination()

    changes = [
        change(1, "U", order(1, amount=7)),
        change(2, "D", order(3)),
        change(3, "I", order(5, amount=9)),
    ]
    source = ExtractSource(
        spark,
        write_tables(
            tmp_path / "source", {ORDERS: [order(1), order(2)], ORDER_CHANGES: changes}
        ),
    )
    refresh(source, lake, [ORDERS], datasets=())
    stream_orders(0, 2, 3, 3)
    merge_changes(lake.organization, source.read(ORDER_CHANGES))
    stream_orders(1, 1, 2, 3, 4, 5)

    stored_orders = lake.organization.read(ORDERS)
    assert_same_rows(
        stored_orders.select("nr_pedido", "vl_total"),
        [(1, 7), (2, 100), (4, 100), (5, 9)],
    )
    assert stored_orders.where("dt_registro IS NULL").isEmpty()


@pytest.mark.parametrize("stream", [jobs.organize_orders, jobs.daily_agency_revenue])
def test_stream_raises_on_lake_copied_without_checkpoints(
    spark, tmp_path, lake, stream
):
    write_rows(tmp_path / ORDERS / "0.parquet", ORDERS, [order(1)])
    stream(str(tmp_path), lake, OPTIONS).awaitTermination()
    shutil.copytree(
        tmp_path / "lake",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_checkpoints"),
    )
    with pytest.raises(FileNotFoundError, match="skip or double"):
        stream(str(tmp_path), Lake.at(spark, str(tmp_path / "copy")), OPTIONS)


def test_starting_stream_preserves_session_settings(spark, tmp_path, lake):
    settings_before = spark.conf.getAll
    write_rows(tmp_path / ORDERS / "0.parquet", ORDERS, [order(1)])
    jobs.organize_orders(str(tmp_path), lake, OPTIONS).awaitTermination()
    assert spark.conf.getAll == settings_before
