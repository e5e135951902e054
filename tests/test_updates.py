"""Tests for incremental updates, SCD Type 2 history, schema drift and extract audits."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from fleetlake import schema
from fleetlake.incremental.dimension_history import merge_scd2_snapshot
from fleetlake.incremental.drift import (
    SCHEMA_CHANGES_LABEL,
    IncompatibleSchemaError,
    write_delivery,
)
from fleetlake.incremental.update import update_lake
from fleetlake.plans import publish
from fleetlake.quality.gate import AUDIT_FILE, audit_and_publish_orders
from fleetlake.schema import (
    AGENCIES,
    CLIENTS,
    LINES,
    ORDER_CHANGES,
    ORDERS,
    STREAM_SCHEMAS,
    VEHICLES,
)
from fleetlake.session import create_small_df
from fleetlake.sources.extracts import ExtractSource
from fleetlake.sources.lake import Lake, Layer, StoredTables
from tests.comparing import assert_same_rows, data_files, collect_rows
from tests.made_up import generate_edge_case_tables, order, write_tables


def test_incremental_updates_match_full_rebuild_with_growing_tables_and_partial_failure(
    spark, lake, tmp_path
):
    def make_source_snapshot(cutoff, fraction):
        tables = generate_edge_case_tables(seed=7)
        tables[ORDERS] = [row for row in tables[ORDERS] if row[-1] < cutoff]
        for name in (LINES, ORDER_CHANGES, CLIENTS, VEHICLES, AGENCIES):
            tables[name] = tables[name][: int(fraction * len(tables[name]))]
        return ExtractSource(spark, write_tables(tmp_path / str(fraction), tables))

    def fail_on_performance_fact(self, dataset, *args, **kwargs):
        if dataset == schema.PERFORMANCE_FACT:
            raise OSError("storage went away")
        return original_amend(self, dataset, *args, **kwargs)

    original_amend = Layer.amend
    full_source = make_source_snapshot(datetime.max, 1)
    rebuilt_lake = Lake.at(spark)
    assert (
        update_lake(make_source_snapshot(datetime(2023, 12, 30), 0.5), lake).number == 1
    )
    initial_files = data_files(lake.query.path(schema.RENTAL_FACT))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Layer, "amend", fail_on_performance_fact)
        update_lake(make_source_snapshot(datetime(2024, 3, 1), 0.8), lake)
    assert update_lake(full_source, lake).number == 2

    update_lake(full_source, rebuilt_lake)
    for dataset in publish.STAR_DATASETS:
        assert_same_rows(
            lake.query.read(dataset.name), rebuilt_lake.query.read(dataset.name)
        )
    assert_same_rows(
        *(
            StoredTables(target_lake.organization).read(ORDERS)
            for target_lake in (lake, rebuilt_lake)
        )
    )
    assert (
        initial_files.items() < data_files(lake.query.path(schema.RENTAL_FACT)).items()
    )
    files_before_rerun = data_files(tmp_path / "lake")
    assert (
        update_lake(full_source, lake).changed_tables == []
        and data_files(tmp_path / "lake") == files_before_rerun
    )


def test_scd2_tracks_updates_deletes_and_reinserts_with_stable_surrogate_keys(
    spark, lake
):
    date_1, date_2, date_3 = (date(year, 1, 1) for year in (2021, 2022, 2023))

    def load_snapshot(as_of, *rows):
        snapshot_df = create_small_df(spark, rows, "code int, name string")
        return merge_scd2_snapshot(
            lake.query, "history", snapshot_df, as_of, "code", ["name"]
        )

    assert (
        load_snapshot(date_1, (1, None), (2, "a"), (3, "a"), (3, "b"), (None, "x")) == 3
    )
    initial_keys = set(
        collect_rows(
            lake.query.read("history").select("version_key", "code", "valid_from")
        )
    )
    assert load_snapshot(date_2, (1, None), (2, None)) == 2
    assert [
        load_snapshot(date_3, (1, None), (2, None), (3, "a")) for _ in range(2)
    ] == [1, 0]
    with pytest.raises(ValueError, match="already holds"):
        load_snapshot(date_2, (1, None))

    history_df = lake.query.read("history")
    expected = [
        (1, None, date_1, None),
        (2, "a", date_1, date_2),
        (2, None, date_2, None),
        (3, "a", date_1, date_2),
    ]
    assert_same_rows(
        history_df.drop("version_key"), [*expected, (3, "a", date_3, None)]
    )
    assert initial_keys < set(
        collect_rows(history_df.select("version_key", "code", "valid_from"))
    )
    assert history_df.select("version_key").distinct().count() == 5


def test_schema_evolution_allows_add_drop_reorder_and_widen_but_rejects_incompatible_types(
    spark, lake
):
    def ingest_delivery(delivery_number, row, schema_ddl):
        schema_changes = write_delivery(
            lake.ingestion,
            "table",
            create_small_df(spark, [row], schema_ddl),
            delivery_number,
        )
        return {change.column: change.kind for change in schema_changes}

    ingest_delivery(
        1,
        (1, Decimal("1.5"), "a", 7),
        "code int, price decimal(3,1), note string, size int",
    )
    change_kinds = ingest_delivery(
        2,
        (Decimal("10.25"), 2**40, True),
        "PRICE decimal(20,2), Code bigint, flag boolean",
    )
    assert change_kinds == {
        "code": "widened",
        "price": "widened",
        "note": "missing",
        "size": "missing",
        "flag": "added",
    }
    with pytest.raises(IncompatibleSchemaError, match="code is string, not bigint"):
        ingest_delivery(3, ("3",), "code string")
    for _ in range(2):
        ingest_delivery(4, (Decimal("0.5"),), "size decimal(11,1)")

    expected = [
        (1, 1.5, "a", 7, None, 1),
        (2**40, 10.25, None, None, True, 2),
        (None, None, None, 0.5, None, 4),
    ]
    assert (
        sorted(collect_rows(lake.ingestion.read("table")), key=lambda row: row[-1])
        == expected
    )
    assert {
        change["delivery"]
        for change in lake.ingestion.record("table").labels[SCHEMA_CHANGES_LABEL]
    } == {1, 2, 4}


def test_audit_quarantines_extract_above_threshold_and_publishes_at_threshold(
    spark, lake
):
    clients_df = create_small_df(spark, [(1,)], "cd_cliente long")
    thresholds = dict.fromkeys(["lost_orders", "orphan_orders"], Fraction(1, 4))

    def submit_extract(*client_ids):
        rows = [
            order(number, client=client_id)
            for number, client_id in enumerate(client_ids)
        ] * 2
        return audit_and_publish_orders(
            lake.organization,
            create_small_df(spark, rows, STREAM_SCHEMAS[ORDERS]),
            clients_df,
            thresholds,
        )

    assert submit_extract(1, 1, 1, None).failed == []
    published_files = data_files(lake.organization.path(ORDERS))
    failed_audit = submit_extract(1, 9)
    assert (
        failed_audit.order_count,
        failed_audit.orphan_orders,
        failed_audit.lost_orders,
    ) == (2, 1, 2)
    assert lake.organization.files.read_json(f"{failed_audit.held_in}/{AUDIT_FILE}")[
        "failed"
    ] == list(thresholds)
    assert (
        spark.read.parquet(failed_audit.held_in).count() == 2
        and data_files(lake.organization.path(ORDERS)) == published_files
    )
    assert (
        submit_extract(1, 1, 1).failed == []
        and lake.organization.read(ORDERS).count() == 3
    )
