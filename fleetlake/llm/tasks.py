"""Utilities for running this package's NumPy code inside Spark tasks."""

import ctypes
import io
import math
import platform
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.llm.arrays import pack_arrays, unpack_arrays
from fleetlake.llm.words import CHUNK_BYTES, iter_chunk_slices
from fleetlake.session import (
    scratch_folder,
    session_settings,
    shared_folder,
    materialize,
)
from fleetlake.sources.files import FileSystem

type Columns = Mapping[str, ArrayLike | pa.Array]
type Store = Callable[[DataFrame], DataFrame]

# Arrays are summed in stripes of this many elements, so no single task receives every other task's full array.
STRIPE_CELLS = 1 << 14

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so it does not need to be installed on them."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{scratch_folder(spark, package_dir.name)}.zip"
        FileSystem(spark, path).write_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def stored(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Materialize ``rows`` to the shared folder, then clean up the upstream shuffle files."""
    with session_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows, within)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a variant of ``stored`` whose tables are deleted when the ``with`` block exits."""
    parent_dir = shared_folder(spark)
    with FileSystem(spark, parent_dir).temporary_folder(parent_dir) as temp_dir:
        yield partial(stored, within=temp_dir)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with the operators' own columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def release_memory() -> None:
    """Return freed memory to the OS. Executors keep idle workers, which would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    ship_package(rows.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(dict(columns), schema=schema) for columns in func(batches)
        )
        release_memory()

    return rows.mapInArrow(map_partition, ddl)


def map_groups(
    rows: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns columns by name. The caller must bound the group size."""
    ship_package(rows.sparkSession)
    schema = ddl_to_arrow_schema(ddl)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(dict(func(group)), schema=schema), ddl
    )


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that each hold up to about ``max_bytes`` of ``text``."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], max_bytes)
    )


def map_chunks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to each chunk of ``rows``, which must have a ``text`` column."""
    return map_batches(rows, lambda batches: map(func, iter_text_chunks(batches)), ddl)


def with_text_metrics(
    rows: DataFrame, text_col: str, func: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Add the columns in ``ddl``, computed from ``text_col`` only, replacing existing columns with the same names."""
    ship_package(rows.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    @F.arrow_udf(StructType.fromDDL(ddl))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(dict(func(texts[chunk])), schema=schema)
            for chunk in iter_chunk_slices(texts)
        ]
        release_memory()
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    metrics = compute_metrics(F.col(text_col).cast("string"))
    return rows.withColumns({name: metrics[name] for name in schema.names})


def sum_over_tasks(
    rows: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum a fixed-size integer array over all rows. ``accumulate`` adds one batch to its task's array in place."""
    size = math.prod(shape)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            accumulate(batch, total.reshape(shape))
        yield serialize_stripes(
            {
                start: total[start : start + STRIPE_CELLS]
                for start in range(0, size, STRIPE_CELLS)
            }
        )

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        stripes: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, cells in deserialize_stripes(batch):
                stripes[start] = stripes.get(start, 0) + cells
        yield serialize_stripes(stripes)

    def serialize_stripes(stripes: dict[int, np.ndarray]) -> Columns:
        nonzero = {start: cells for start, cells in stripes.items() if cells.any()}
        return {
            "start": list(nonzero),
            "cells": [pack_arrays(abs(cells), cells < 0) for cells in nonzero.values()],
        }

    def deserialize_stripes(
        table: pa.RecordBatch | pa.Table,
    ) -> Iterator[tuple[int, np.ndarray]]:
        for start, cells in zip(
            table["start"].to_pylist(), table["cells"], strict=True
        ):
            magnitudes, is_negative = unpack_arrays(cells.as_py())
            yield start, np.where(is_negative, -magnitudes, magnitudes)

    ddl = "start long, cells binary"
    stripe_sums = map_batches(
        map_batches(rows, sum_partition, ddl).repartition("start"), merge_stripes, ddl
    )
    result = np.zeros(size, np.int64)
    for start, cells in deserialize_stripes(stripe_sums.toArrow()):
        result[start : start + STRIPE_CELLS] = cells
    return result.reshape(shape)
