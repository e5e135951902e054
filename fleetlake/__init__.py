"""A Spark lakehouse for vehicle-rental data: ingestion, organization and query layers, plus downstream jobs."""

__version__ = "0.1.0"
