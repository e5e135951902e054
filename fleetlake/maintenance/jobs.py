"""Maintenance job entry points, run against the lake at ``lake_dir`` or a new one built from ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.maintenance.erasure import (
    ERASED_CLIENTS,
    erase_clients,
    find_inactive_clients,
)
from fleetlake.operators.relational import flag_known
from fleetlake.plans import publish
from fleetlake.plans.ingest import ingest
from fleetlake.plans.organize import open_organized, open_raw, organize
from fleetlake.plans.run import Run
from fleetlake.schema import CLIENT_LINES, CLIENTS, DIM_CLIENT, ORDERS
from fleetlake.sources.lake import Lake, StoredTables

RETENTION_CUTOFF = date(2024, 1, 1)


def erase_client_personal_data(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    since: date = RETENTION_CUTOFF,
) -> DataFrame:
    """Erase the PII of inactive clients with no recent rental, and report the data remaining for each client."""
    raw = open_raw(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    run = Run()
    if not lake.ingestion.has(CLIENTS):
        ingest(run, raw, lake.ingestion, [CLIENTS])
    if not lake.organization.has(CLIENTS):
        organize(run, lake.ingestion, lake.organization, [CLIENTS])
    missing = [
        dataset
        for dataset in (publish.CLIENT, publish.CLIENT_LINES)
        if not lake.query.has(dataset.name)
    ]
    publish.publish(
        run,
        StoredTables(lake.organization, open_organized(spark, data_dir)),
        lake.query,
        missing,
    )
    run.raise_for_failures()
    erase_clients(
        lake, find_inactive_clients(raw.read(CLIENTS), raw.read(ORDERS), since)
    ).raise_if_incomplete()

    pii_count = F.count("nm_cliente") + F.count("nr_habilitacao") + F.count("ds_email")
    ingested = lake.ingestion.read(CLIENTS).groupBy("cd_cliente")
    lines = lake.query.read(CLIENT_LINES).groupBy("cd_cliente")
    count_cols = ["ingested_rows", "personal_values", "line_count", "named_lines"]
    return (
        lake.query.read(DIM_CLIENT)
        .withColumnRenamed("id_cliente", "cd_cliente")
        .join(
            ingested.agg(
                F.count("*").alias("ingested_rows"), pii_count.alias("personal_values")
            ),
            "cd_cliente",
            "left",
        )
        .join(
            lines.agg(F.count("*"), F.count("nm_cliente")).toDF(
                "cd_cliente", *count_cols[2:]
            ),
            "cd_cliente",
            "left",
        )
        .transform(
            flag_known, lake.organization.read(ERASED_CLIENTS), "cd_cliente", "erased"
        )
        .select("cd_cliente", "erased", "nome_cliente", *count_cols)
        .fillna(0, count_cols)
    )
