"""Result type shared by all models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ModelResult:
    """Predictions and a small evaluation report, including naive baseline metrics where available."""

    predictions: DataFrame
    report: DataFrame
