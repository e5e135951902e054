"""Shared utilities for both near-duplicate searches: tiled comparison of large groups, and connected components.

Identical rows form an equivalence class, represented by one ``node``; only nodes are compared. A group too large for
one task is split into slices, and each pair of slices is compared in one tile. A tile returns one row per node rather
than per pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tasks import Columns, stored
from fleetlake.operators.components import connected_components
from fleetlake.operators.relational import lookup

FINGERPRINT_COLUMNS = ("print_high", "print_low")
LINK_SUMMARY_SCHEMA = "node long, root long, links long"


def group_by_fingerprint(
    df: DataFrame, id_col: str, *extra_cols: Column | str
) -> DataFrame:
    """Return one row per fingerprint, with its minimum id (``least_id``), row count (``copies``) and unique ``node``.

    Row ids cannot serve as node ids because they may not be unique. Node ids are materialized before use so that
    task retries cannot change them.
    """
    fingerprints = df.groupBy(*FINGERPRINT_COLUMNS, *extra_cols).agg(
        F.min(id_col).alias("least_id"), F.count("*").alias("copies")
    )
    return stored(fingerprints.withColumn("node", F.monotonically_increasing_id()))


def replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each ``node`` once for each of its group's ``slices``, giving each copy a ``tile`` and ``side``."""
    node_slice = F.pmod(F.xxhash64("node"), F.col("slices"))
    other_slice = F.col("other")
    replicated = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    tile_id = F.least(node_slice, other_slice) * F.col("slices") + F.greatest(
        node_slice, other_slice
    )
    return replicated.withColumns(
        {"tile": tile_id, "side": F.signum(node_slice - other_slice).cast("byte")}
    ).drop("other", "slices")


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the row indices of a tile's two slices, and whether the tile compares a slice with itself."""
    side = tile["side"].to_numpy()
    return np.flatnonzero(side <= 0), np.flatnonzero(side >= 0), bool(side[0] == 0)


def find_component_roots(
    node_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each row's connected component, given edges between rows ``left`` and ``right``."""
    unique_ids, rank = np.unique(node_ids, return_inverse=True)
    parent = np.arange(len(unique_ids))
    edges = rank[np.stack([left, right])]
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return unique_ids[parent[rank]]


def summarize(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> Columns:
    """Aggregate a tile's links into each linked node's count of linked rows and minimum reachable node id."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    roots = find_component_roots(nodes, left, right)
    has_links = link_counts > 0
    return {
        "node": nodes[has_links],
        "root": roots[has_links],
        "links": link_counts[has_links].astype(np.int64),
    }


def assign_components(
    df: DataFrame, id_col: str, nodes: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Add ``component_id``, ``n_links`` and ``group``, a unique component number that is null for unlinked rows.

    A row without a fingerprint forms a singleton component.
    """
    link_summaries = stored(link_summaries)
    nodes = nodes.select(*FINGERPRINT_COLUMNS, "node", "least_id", "copies")
    components = connected_components(
        link_summaries.select(F.col("node").alias("left"), F.col("root").alias("right"))
    )
    min_ids = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("least_id").alias("least"))
    )
    link_counts = link_summaries.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = link_counts.join(
        lookup(components, min_ids, "component"), "node", "left"
    )
    duplicate_nodes = nodes.join(linked_nodes, "node", "left").where(
        (F.col("copies") > 1) | F.col("links").isNotNull()
    )
    return lookup(df, duplicate_nodes, FINGERPRINT_COLUMNS, "left").select(
        *df.columns,
        F.coalesce("least", "least_id", id_col).alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        F.coalesce("component", "node").alias("group"),
    )
