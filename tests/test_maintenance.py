"""Tests for delta files, compaction, versioning, retention and client data erasure."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from fleetlake.maintenance.compaction import compact, get_file_ranges
from fleetlake.maintenance.erasure import ERASED_CLIENTS, erase_clients
from fleetlake.maintenance.versions import (
    VersionUnavailable,
    expire,
    read_version,
    roll_back,
    versions,
)
from fleetlake.plans.inventory import build_inventory
from fleetlake.schema import CLIENTS, DIM_CLIENT
from fleetlake.session import IterationCheckpointer, create_small_df
from fleetlake.sources import lake as storage
from tests.comparing import assert_same_rows, data_files, collect_rows


def get_version_states(layer, dataset):
    return [version.state for version in versions(layer, dataset)]


@pytest.mark.parametrize("stored_rows", [0, 5000], ids=["folded", "combined"])
def test_deltas_merge_on_read_and_delta_count_stays_bounded(
    spark, lake, monkeypatch, stored_rows
):
    monkeypatch.setattr(storage, "MOST_DELTAS", 2)
    lake.query.overwrite(
        "pairs",
        spark.range(0, stored_rows, 1, 1).selectExpr("id AS key", "-1 AS value"),
    )
    expected, rng = dict.fromkeys(range(stored_rows), -1), random.Random(0)
    for step in range(6):
        upsert_keys, delete_keys = (
            rng.sample([None, *range(-3, 6)], 3) for _ in range(2)
        )
        upserts_df = create_small_df(
            spark, [(key, step) for key in upsert_keys], "key long, value int"
        )
        deletes_df = create_small_df(spark, zip(delete_keys), "key long")
        assert (
            lake.query.amend("pairs", upserts_df, ["key"], deletes_df, {"step": step})
            < 20
        )
        expected = {
            key: value for key, value in expected.items() if key not in delete_keys
        } | dict.fromkeys(upsert_keys, step)
        assert_same_rows(lake.query.read("pairs"), expected.items())
        assert (
            lake.query.record("pairs").labels == {"step": step}
            and len(lake.query.record("pairs").deltas) <= 2
        )

    assert build_inventory(lake).first().row_count == len(expected)
    assert compact(lake.query, "pairs", "key", 10_000)
    assert_same_rows(spark.read.parquet(lake.query.path("pairs")), expected.items())


def test_compaction_merges_files_into_non_overlapping_ranges_and_is_idempotent(
    spark, lake
):
    df = spark.range(8000).selectExpr("id", "id div 4 AS number")
    lake.query.overwrite("rows", df.repartition(30), labels={"mine": 1})
    assert (
        get_file_ranges(lake.query.read("rows"), "number").where("overlaps").count()
        == 30
    )
    assert compact(lake.query, "rows", "number", 2000)

    files = get_file_ranges(lake.query.read("rows"), "number").collect()
    assert len(files) == 4 and all(
        file.row_count < 4000 and not file.overlaps for file in files
    )
    assert_same_rows(lake.query.read("rows"), df)
    assert (
        not compact(lake.query, "rows", "number", 2000)
        and lake.query.record("rows").labels["mine"] == 1
    )


def test_version_rollback_and_expiry_preserve_staged_write(spark, lake):
    layer = lake.query
    for row_count in range(1, 6):
        layer.overwrite("numbers", spark.range(row_count))
    roll_back(layer, "numbers", 2)
    staged_write, _ = layer.stage("numbers", spark.range(6))
    for _ in range(2):
        assert expire(layer, "numbers", keep=2) == []
        assert get_version_states(layer, "numbers") == [
            "expired",
            "current",
            "expired",
            "kept",
            "kept",
        ]

    assert [
        Path(version.folder).exists() for version in versions(layer, "numbers")
    ] == [False, True, False, True, True]
    assert (
        layer.read("numbers").count(),
        read_version(layer, "numbers", 5).count(),
    ) == (2, 5)
    for operation in (read_version, roll_back):
        with pytest.raises(VersionUnavailable):
            operation(layer, "numbers", 3)
    layer.put_in_place("numbers", staged_write)
    assert get_version_states(layer, "numbers") == [
        "expired",
        "kept",
        "expired",
        "kept",
        "kept",
        "current",
    ]
    assert layer.read("numbers").count() == 6


def test_expire_reports_files_from_other_runs_without_deleting_them(
    spark, lake, monkeypatch
):
    spark.range(1).write.parquet(lake.query.path("numbers"))
    with monkeypatch.context() as patch:
        patch.setattr(storage, "THIS_RUN", "another")
        lake.query.overwrite("numbers", spark.range(2))
    lake.query.append("numbers", spark.range(3))
    lake.query.overwrite("numbers", spark.range(4))

    # The append replaced only the dataset's metadata record.
    assert [
        lake.query.read_folder(path).count()
        for path in expire(lake.query, "numbers", keep=0)
    ] == [1, 0, 5]
    assert get_version_states(lake.query, "numbers") == [
        "expired",
        "expired",
        "current",
    ]
    assert not lake.query.files.remove_own(lake.query.path("numbers"))


def test_erasure_removes_pii_from_all_files_and_is_reapplied_after_reload(
    spark, lake, tmp_path
):
    # The client names are synthetic.
    clients_df = create_small_df(
        spark,
        [(1, "Ana"), (1, "ANA"), (2, "Bia")],
        "cd_cliente long, nm_cliente string",
    )
    for _ in range(2):
        lake.ingestion.overwrite(CLIENTS, clients_df)
    lake.ingestion.stage(CLIENTS, clients_df)
    lake.query.overwrite(DIM_CLIENT, clients_df.toDF("id_cliente", "nome_cliente"))

    result = erase_clients(lake, clients_df.where("cd_cliente = 1"))
    assert (result.rewritten, result.leftovers) == (
        [f"ingestion/{CLIENTS}", f"query/{DIM_CLIENT}"],
        [],
    )
    all_files_df = spark.read.option("mergeSchema", True).parquet(
        *map(str, data_files(tmp_path))
    )
    assert {value for row in collect_rows(all_files_df) for value in row} == {
        1,
        2,
        None,
        "Bia",
    }
    assert erase_clients(lake, clients_df.where("cd_cliente = 1")).rewritten == []

    lake.ingestion.overwrite(CLIENTS, clients_df)
    erase_clients(lake, clients_df.limit(0))
    assert_same_rows(lake.ingestion.read(CLIENTS), [(1, None), (1, None), (2, "Bia")])
    assert_same_rows(lake.organization.read(ERASED_CLIENTS), [(1,)])


def test_erasure_is_reported_incomplete_when_externally_written_files_remain(
    spark, lake
):
    # The client name is synthetic.
    clients_df = create_small_df(
        spark, [(1, "Ana")], "cd_cliente long, nm_cliente string"
    )
    clients_df.write.parquet(lake.ingestion.path(CLIENTS))
    with pytest.raises(RuntimeError, match="_history/loc_cliente"):
        erase_clients(lake, clients_df).raise_if_incomplete()
    assert_same_rows(lake.ingestion.read(CLIENTS), [(1, None)])


def test_checkpointer_deletes_previous_checkpoint_after_writing_next(spark):
    checkpointer = IterationCheckpointer(spark)
    first_df = checkpointer.advance(spark.range(0, 3, 1, 1))
    (checkpoint_uri,) = first_df.inputFiles()
    assert_same_rows(
        checkpointer.advance(first_df.select((F.col("id") + 1).alias("id"))),
        [(1,), (2,), (3,)],
    )
    assert not Path(urlparse(checkpoint_uri).path).exists()
