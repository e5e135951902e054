"""Spark session setup and helpers for storing intermediate results in the checkpoint directory."""

import tempfile
import uuid
import warnings
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.sources.files import FileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Above this many partitions Spark averages shuffle block sizes, which hides skew from adaptive query execution
# (AQE). The setting keeps the sizes of skewed blocks accurate; it is read at application startup.
MAX_EXACTLY_MEASURED_PARTITIONS = 2000
SKEWED_BLOCK_SETTING = "spark.shuffle.accurateBlockSkewedFactor"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    SKEWED_BLOCK_SETTING: "5",
    # A refresh compiles several hundred stages; the default cache size of 100 would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use Zstandard and Parquet v2, whose delta encodings suit ascending numbers and timestamps.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("fleetlake").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def warn_if_skew_join_unconfigured(spark: SparkSession) -> None:
    """Warn if an externally created session is missing a setting required for skew join optimization."""
    required_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    missing = [key for key in required_flags if spark.conf.get(key).lower() != "true"]
    sizes_averaged = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        > MAX_EXACTLY_MEASURED_PARTITIONS
    )
    if sizes_averaged and float(spark.conf.get(SKEWED_BLOCK_SETTING, "0")) <= 0:
        missing.append(SKEWED_BLOCK_SETTING)
    for key in missing:
        warnings.warn(
            f"Without {key}={SESSION_DEFAULTS[key]}, all rows of a hot key go to one task",
            stacklevel=2,
        )


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fleetlake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, which survives executor loss, and truncate the lineage.

    Avoid in loops: the result inherits the plan's size estimate, which every join multiplies until planning stalls.
    """
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so that readers get column pruning and accurate size statistics.

    The data goes to a new subdirectory of ``within``, which defaults to the checkpoint directory.
    """
    spark = rows.sparkSession
    return _write_and_read_back(
        f"{within or shared_folder(spark)}/staged-{uuid.uuid4().hex}", rows, spark
    )


class IterationCheckpointer:
    """Materializes the state of each loop iteration, then deletes the previous iteration's files."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._files = FileSystem(spark, shared_folder(spark))
        self._folder = None

    def advance(self, rows: DataFrame) -> DataFrame:
        previous_dir, self._folder = self._folder, self._files.own_folder(
            f"{shared_folder(self._spark)}/loop-"
        )
        state_df = _write_and_read_back(self._folder, rows, self._spark)
        if previous_dir:
            self._files.remove_own(previous_dir)
        return state_df


@contextmanager
def staged_briefly(rows: DataFrame, reader: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, so long-running streams do not accumulate files.

    The data is read back in the ``reader`` session, because AQE is disabled in a stream's own session.
    """
    checkpoint_dir = shared_folder(reader)
    with FileSystem(reader, checkpoint_dir).temporary_folder(
        checkpoint_dir
    ) as temp_dir:
        yield _write_and_read_back(f"{temp_dir}/rows", rows, reader)


def _write_and_read_back(path: str, rows: DataFrame, reader: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return reader.read.schema(rows.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows of job metadata without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
