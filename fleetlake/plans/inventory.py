"""Lake metadata reports: dataset sizes and per-column cleaning rules."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.operators.relational import union_all
from fleetlake.plans.organize import get_cleaning_rule
from fleetlake.session import create_small_df
from fleetlake.sources.lake import Lake, Layer
from fleetlake.sources.tables import Tables

# Spark already ignores marker, checksum and temporary files, whose names begin with "_" or ".".
DATA_FILE_OPTIONS = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": "true"}

SIZE_COLUMNS = ("row_count", "file_count", "total_bytes")


def build_inventory(lake: Lake) -> DataFrame:
    """Count rows, data files and bytes per dataset folder in all three layers, including externally written ones.

    Executors read only file listings and Parquet footers, plus the key columns of datasets that have deltas.
    """
    datasets = [
        (layer, dataset) for layer in lake.layers for dataset in layer.datasets()
    ]
    zero_metrics = create_small_df(
        lake.query.spark,
        [(layer.name, dataset, 0, 0, 0) for layer, dataset in datasets],
        "layer string, dataset string, row_count bigint, file_count bigint, total_bytes bigint",
    )
    metrics = union_all(
        [
            zero_metrics,
            *(_read_size_metrics(layer, dataset) for layer, dataset in datasets),
        ]
    )
    return metrics.groupBy("layer", "dataset").agg(
        *(F.sum(column).alias(column) for column in SIZE_COLUMNS)
    )


def _read_size_metrics(layer: Layer, dataset: str) -> DataFrame:
    path = layer.path(dataset)
    record = layer.record(dataset)
    if record and record.deltas:
        df = layer.read(dataset)
    else:
        df = layer.spark.read.load(path, "parquet", StructType(), **DATA_FILE_OPTIONS)
    files = layer.spark.read.load(path, "binaryFile", **DATA_FILE_OPTIONS)
    return (
        files.select(F.lit(1).alias("file_count"), F.col("length").alias("total_bytes"))
        .unionByName(df.agg(F.count("*").alias("row_count")), allowMissingColumns=True)
        .withColumns({"layer": F.lit(layer.name), "dataset": F.lit(dataset)})
    )


def schema_report(spark: SparkSession, raw: Tables, tables: Iterable[str]) -> DataFrame:
    """List each column of the given raw tables with its ordinal position, data type and cleaning rule."""
    columns = [
        (
            table,
            field.name,
            ordinal,
            field.dataType.simpleString(),
            get_cleaning_rule(field).value,
        )
        for table in tables
        for ordinal, field in enumerate(raw.read(table).schema, start=1)
    ]
    return create_small_df(
        spark,
        columns,
        "table_name string, column_name string, ordinal int, data_type string, cleaning_rule string",
    )
