"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.relational import lookup
from fleetlake.session import IterationCheckpointer, materialize

# Number of Arrow batches a task processes at once: one million edges at Spark's default batch size.
BATCHES_AT_ONCE = 100


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each integer node in the undirected ``links`` (``left``, ``right``).

    A component's ID is one of its node IDs. Nodes with only self-loops are omitted.

    Each iteration contracts every node into the lowest-hash node reachable through any one task's local edges.
    This shrinks any graph by at least a constant factor, so the number of iterations is logarithmic in the graph
    size and the total cost is a small multiple of the first iteration's. High-degree nodes only pass through
    aggregations and lookup joins, both of which tolerate skew.
    """
    checkpointer = IterationCheckpointer(links.sparkSession)
    edges = checkpointer.advance(
        _normalize_edges(
            links.select(F.col("left").cast("long"), F.col("right").cast("long"))
        )
    )
    contractions: list[DataFrame] = []
    while not edges.isEmpty():
        representatives = materialize(
            _find_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        edges = checkpointer.advance(
            _normalize_edges(
                _relabel(
                    _relabel(edges, "left", representatives), "right", representatives
                )
            )
        )

    if len(contractions) <= 1:
        return contractions[0] if contractions else edges.toDF("node", "component")
    labels = contractions.pop()
    while contractions:
        labels = _relabel(contractions.pop(), "component", labels)
    return materialize(labels.select("node", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return edges.where(F.col("left") != F.col("right")).select(*endpoints).distinct()


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node in its task-local components.

    The UDF is nested so that Spark serializes it by value and executors do not need this package installed.
    """

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_AT_ONCE):
            left, right, left_hash, right_hash = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            # The hash is collision-free on 64-bit integers, so this indexes the nodes in ascending hash order.
            _, first_indices, endpoints = np.unique(
                np.concatenate([left_hash, right_hash]),
                return_index=True,
                return_inverse=True,
            )
            nodes = np.concatenate([left, right])[first_indices]
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(nodes))
            while endpoints.size:
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while (root[root] != root).any():
                    root = root[root]
                endpoints = root[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            yield pa.record_batch({"node": nodes, "offer": nodes[root]})

    hashed_edges = edges.withColumns(
        {f"{side}_hash": F.xxhash64(F.lit(seed), side) for side in ("left", "right")}
    )
    local_roots = hashed_edges.mapInArrow(find_local_roots, "node long, offer long")
    return local_roots.groupBy("node").agg(
        F.min_by("offer", F.xxhash64(F.lit(seed), "offer")).alias("component")
    )


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace node IDs in ``column`` with their component labels, leaving unlabeled nodes unchanged."""
    label_mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup(rows, label_mapping, column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
