"""The interface that jobs use to read source tables."""

from typing import Protocol

from pyspark.sql import DataFrame


class Tables(Protocol):
    """A source that reads tables by name, such as file extracts, a database or a lake layer."""

    def read(self, name: str) -> DataFrame:
        """Lazily read the full table. Raises if the table does not exist."""
