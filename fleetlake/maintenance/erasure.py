"""Erasure of client PII (names, driving licences, email addresses) from a lake, keeping client codes and rentals."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import INACTIVE, status_label
from fleetlake.functions.times import timestamp_literal
from fleetlake.maintenance.compaction import COMPACTED_LABEL
from fleetlake.maintenance.versions import expire
from fleetlake.operators.relational import flag_known
from fleetlake.sources.lake import Lake, Layer

ERASED_CLIENTS = "loc_cliente_erased"

# Names of the client key and PII columns in the source and in the query layer.
CLIENT_KEYS = ("cd_cliente", "id_cliente")
PERSONAL_COLUMNS = (
    "nm_cliente",
    "nr_habilitacao",
    "ds_email",
    "nome_cliente",
    "numero_habilitacao",
)


@dataclass(frozen=True)
class ErasureResult:
    """The rewritten datasets, and folders from other runs that may still contain erased values."""

    rewritten: list[str]
    leftovers: list[str]

    def raise_if_incomplete(self) -> None:
        if self.leftovers:
            raise RuntimeError(
                f"The erasure is complete only once these are deleted: {', '.join(self.leftovers)}"
            )


def find_inactive_clients(
    clients: DataFrame, orders: DataFrame, since: date
) -> DataFrame:
    """Return the codes of clients whose raw rows are all inactive and who have no pick-up on or after ``since``."""
    statuses = clients.groupBy("cd_cliente").agg(
        F.bool_and(status_label("status") == INACTIVE).alias("inactive")
    )
    recent_clients = (
        orders.where(F.col("dt_locacao") >= timestamp_literal(since))
        .select("cd_cliente")
        .distinct()
    )
    return (
        statuses.where("inactive")
        .join(recent_clients, "cd_cliente", "left_anti")
        .select("cd_cliente")
    )


def erase_clients(lake: Lake, clients: DataFrame) -> ErasureResult:
    """Add each ``cd_cliente`` in ``clients`` to the erasure list, and null all listed clients' PII in every layer.

    All earlier versions of datasets with PII columns are expired (see ``expire``). A refresh reloads the values
    unless they were also erased at the source; calling this again, even with no clients, removes them.
    """
    client_codes = clients.select("cd_cliente").dropna()
    if lake.organization.recover(ERASED_CLIENTS):
        client_codes = client_codes.union(lake.organization.read(ERASED_CLIENTS))
    lake.organization.overwrite(ERASED_CLIENTS, client_codes.distinct())

    result = ErasureResult([], [])
    for layer in lake.layers:
        for dataset in layer.datasets():
            layer.recover(dataset)
            columns = layer.read(dataset).columns
            keys, pii_cols = (
                [name for name in names if name in columns]
                for names in (CLIENT_KEYS, PERSONAL_COLUMNS)
            )
            if keys and pii_cols:
                if _nullify_personal_columns(
                    layer,
                    dataset,
                    lake.organization.read(ERASED_CLIENTS).toDF(keys[0]),
                    pii_cols,
                ):
                    result.rewritten.append(f"{layer.name}/{dataset}")
                orphaned_folders = [
                    folder
                    for folder in layer.unpublished(dataset)
                    if not layer.remove_if_own(folder)
                ]
                result.leftovers.extend(
                    expire(layer, dataset, keep=0) + orphaned_folders
                )
    return result


def _nullify_personal_columns(
    layer: Layer, dataset: str, client_codes: DataFrame, pii_cols: list[str]
) -> bool:
    metadata = layer.record(dataset)
    df = layer.read(dataset)
    flagged_df = flag_known(df, client_codes, client_codes.columns[0], "_erased")
    if flagged_df.where("_erased").dropna(how="all", subset=pii_cols).isEmpty():
        return False
    redacted_df = flagged_df.withColumns(
        {name: F.when(~F.col("_erased"), F.col(name)) for name in pii_cols}
    )
    labels = {
        name: value
        for name, value in (metadata.labels if metadata else {}).items()
        if name != COMPACTED_LABEL
    }
    layer.overwrite(
        dataset,
        redacted_df.select(df.columns),
        metadata and metadata.partition_by,
        labels,
    )
    return True
