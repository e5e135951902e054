"""Slowly changing dimension (SCD Type 2) history built from successive full snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.relational import min_per_key
from fleetlake.session import staged_briefly
from fleetlake.sources.lake import Layer

AS_OF_LABEL = "as_of"
NEXT_KEY_LABEL = "next_version_key"


def merge_scd2_snapshot(
    layer: Layer,
    name: str,
    snapshot: DataFrame,
    as_of: date,
    key: str,
    tracked_columns: Sequence[str],
) -> int:
    """Close versions for changed or missing keys, open versions for changed or new keys, and count the affected keys.

    Each version has a stable surrogate ``version_key``, the business key, ``tracked_columns``, ``valid_from`` and
    ``valid_to``. Comparisons are null-safe, keys are deduplicated as in the dimension tables, and null keys are
    dropped. The history is partitioned by ``valid_to``, so a load reads and rewrites only open versions. Reloading the
    latest snapshot is a no-op; an older snapshot, or a different one with the same date, raises ``ValueError``.
    """
    metadata = layer.recover(name)
    last_date, next_key = (
        (metadata.labels[label] for label in (AS_OF_LABEL, NEXT_KEY_LABEL))
        if metadata
        else ("", 1)
    )
    incoming = min_per_key(snapshot.dropna(subset=key), key, *tracked_columns)
    if metadata:
        current = layer.read(name).where(F.col("valid_to").isNull())
    else:
        current = incoming.limit(0).withColumns(
            {"version_key": F.lit(0).cast("long"), "valid_from": F.lit(as_of)}
        )

    tracked_values = F.struct(*tracked_columns)
    comparison = (
        current.select(key, "version_key", "valid_from", tracked_values.alias("_old"))
        .join(incoming.select(key, tracked_values.alias("_new")), key, "full")
        .withColumns(
            {
                "_same": F.col("_old").eqNullSafe(F.col("_new")),
                "_spare": F.monotonically_increasing_id(),
            }
        )
    )
    with staged_briefly(comparison, layer.spark) as staged:
        changed_count, max_key_offset = (
            staged.where(~F.col("_same")).agg(F.count("*"), F.max("_spare")).first()
        )
        if as_of.isoformat() == last_date and not changed_count:
            return 0
        if as_of.isoformat() <= last_date:
            raise ValueError(f"{name} already holds an extract of {last_date}")

        valid_to = F.when(~F.col("_same"), F.lit(as_of)).alias("valid_to")
        existing_versions = staged.where(F.col("_old").isNotNull()).select(
            "version_key", key, "_old.*", "valid_from", valid_to
        )
        new_or_changed = staged.where(F.col("_new").isNotNull() & ~F.col("_same"))
        new_versions = new_or_changed.select(
            next_key + F.col("_spare"), key, "_new.*", F.lit(as_of), F.lit(None)
        )
        labels = {
            AS_OF_LABEL: as_of.isoformat(),
            NEXT_KEY_LABEL: next_key + (max_key_offset or 0) + 1,
        }
        layer.overwrite_partitions(
            name, existing_versions.union(new_versions), "valid_to", [None], labels
        )
    return changed_count
