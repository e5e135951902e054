"""Table source for database tables exported to files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetlake.sources.files import FileSystem


class ExtractSource:
    """Reads a directory with one file or subdirectory per table, named ``<table>.<format>`` or ``<table>``.

    Parquet and ORC embed their schema. For CSV or JSON, pass each table's DDL in ``schemas``
    and reader options such as ``header`` in ``options``.
    """

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        file_format: str = "parquet",
        schemas: Mapping[str, str] | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._folder = str(directory).rstrip("/")
        self._format = file_format
        self._schemas = schemas or {}
        self._options = options or {}
        self._files = FileSystem(spark, self._folder)

    def read(self, name: str) -> DataFrame:
        for path in (f"{self._folder}/{name}.{self._format}", f"{self._folder}/{name}"):
            if self._files.exists(path):
                return self._spark.read.load(
                    path, self._format, self._schemas.get(name), **self._options
                )
        raise FileNotFoundError(f"No extract of {name} in {self._folder}")
