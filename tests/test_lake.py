"""Tests for safe dataset and partition overwrites, including write failures and process crashes."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from fleetlake.session import create_small_df
from fleetlake.sources.files import FileSystem
from fleetlake.sources.lake import IncompletePartitionSwap
from fleetlake.sources.partitioned import ROWS_PER_BUCKET, KeyedDataset, Partitioning
from tests.comparing import assert_same_rows, data_files


class SimulatedCrash(BaseException):
    pass


@contextmanager
def killed_at_rename(number):
    """Simulate a process crash just before the given file system rename (1-based)."""
    original_move = FileSystem.move
    rename_counter = iter(range(1, 1000))

    def move_or_crash(self, source, target):
        if next(rename_counter) == number:
            raise SimulatedCrash
        original_move(self, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, "move", move_or_crash)
        yield


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, rows, "key int, value string")


@pytest.fixture
def keyed(lake, pairs):
    dataset = KeyedDataset(
        lake.query,
        "pairs",
        ("key",),
        Partitioning("tens", lambda: F.floor(F.col("key") / 10)),
    )
    dataset.overwrite(pairs((1, "a"), (2, "b"), (11, "c"), (21, "d"), (None, "e")))
    return dataset


def test_dataset_is_plain_parquet_and_can_be_overwritten_from_itself(spark, lake):
    assert lake.query.overwrite("numbers", spark.range(5)) == 5
    assert (
        lake.query.overwrite("numbers", lake.query.read("numbers").where("id > 2")) == 2
    )

    assert lake.query.datasets() == ["numbers"]
    assert_same_rows(spark.read.parquet(lake.query.path("numbers")), [(3,), (4,)])
    (previous_version_dir,) = (
        path
        for path in Path(lake.query.root, "_history", "numbers").iterdir()
        if path.is_dir()
    )
    assert spark.read.parquet(str(previous_version_dir)).count() == 5


def test_failed_overwrite_preserves_existing_files(spark, lake):
    lake.query.overwrite("numbers", spark.range(3))
    files_before = data_files(lake.query.path("numbers"))
    failing_df = spark.range(0, 100, 1, 4).select(
        F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("broken"))
    )
    with pytest.raises(SparkRuntimeException):
        lake.query.overwrite("numbers", failing_df.toDF("id"))
    assert data_files(lake.query.path("numbers")) == files_before
    assert lake.query.read("numbers").count() == 3


@pytest.mark.parametrize(
    ("rename", "rows_seen"), [(1, 3), (2, 3), (3, 3), (4, 3), (5, 7)]
)
def test_crash_at_any_rename_leaves_a_complete_version_readable(
    spark, lake, rename, rows_seen
):
    lake.query.overwrite("numbers", spark.range(3))
    with killed_at_rename(rename):
        lake.query.overwrite("numbers", spark.range(7))
    assert lake.query.read("numbers").count() == rows_seen

    lake.query.overwrite("numbers", spark.range(9))
    assert lake.query.read("numbers").count() == 9


def test_read_supports_external_datasets_and_reports_missing_ones_by_name(spark, lake):
    spark.range(2).write.parquet(lake.query.path("foreign"))
    assert lake.query.read("foreign").count() == 2
    with pytest.raises(FileNotFoundError, match="query layer has no absent"):
        lake.query.read("absent")


@pytest.mark.parametrize("name", ["", "..", "_history", "a/b"])
def test_overwrite_rejects_unsafe_dataset_names(spark, lake, name):
    with pytest.raises(ValueError, match="Not a dataset name"):
        lake.query.overwrite(name, spark.range(1))


def test_upsert_rewrites_only_affected_partitions(keyed, pairs):
    unaffected_files = data_files(f"{keyed.layer.path('pairs')}/tens=2")
    updates_df = pairs((2, "changed"), (35, "new"), (None, "null key"))
    for _ in range(2):
        assert set(
            keyed.upsert(updates_df, replacing=updates_df.union(pairs((11, None))))
        ) == {"0", "1", "3", None}
        assert_same_rows(
            keyed.read(),
            [(1, "a"), (2, "changed"), (21, "d"), (35, "new"), (None, "null key")],
        )
    assert keyed.layer.partitions("pairs") == ["0", "2", "3", None]
    assert data_files(f"{keyed.layer.path('pairs')}/tens=2") == unaffected_files


def test_deleting_every_key_leaves_a_readable_empty_dataset(keyed, pairs):
    keyed.upsert(
        pairs(), replacing=pairs(*((key, None) for key in (1, 2, 11, 21, None)))
    )
    assert keyed.read().columns == ["key", "value"]
    assert keyed.read().isEmpty()


def test_first_upsert_partitions_an_unpartitioned_dataset(keyed, pairs):
    keyed.layer.overwrite("pairs", pairs((1, "a"), (21, "d")))
    keyed.upsert(pairs((1, "changed")))
    assert_same_rows(keyed.read(), [(1, "changed"), (21, "d")])
    assert keyed.layer.partitions("pairs") == ["0", "2"]


def test_bucket_count_is_derived_from_expected_rows_and_reused_by_later_writers(
    lake, pairs
):
    initial_dataset = KeyedDataset.in_buckets(
        lake.query, "pairs", ("key",), expected_rows=5 * ROWS_PER_BUCKET
    )
    initial_dataset.overwrite(pairs(*((key, "old") for key in range(100))))
    files_before = data_files(lake.query.path("pairs"))
    reopened_dataset = KeyedDataset.in_buckets(lake.query, "pairs", ("key",))
    reopened_dataset.upsert(pairs((7, "new")))

    assert (
        len(files_before) == 5
        and len(files_before.keys() - data_files(lake.query.path("pairs")).keys()) == 1
    )
    assert_same_rows(
        reopened_dataset.read(),
        [(key, "new" if key == 7 else "old") for key in range(100)],
    )


@pytest.mark.parametrize("rename", range(3, 9))
def test_incomplete_partition_swap_fails_reads_until_next_write_completes_it(
    keyed, pairs, rename
):
    with killed_at_rename(rename):
        keyed.upsert(pairs((2, "changed")), replacing=pairs((2, None), (11, None)))
    with pytest.raises(IncompletePartitionSwap):
        keyed.read()

    keyed.upsert(pairs((3, "later")))
    assert_same_rows(
        keyed.read(), [(1, "a"), (2, "changed"), (3, "later"), (21, "d"), (None, "e")]
    )
