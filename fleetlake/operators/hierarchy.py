"""Rollups over a parent-child hierarchy that may be deep, wide or cyclic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetlake.operators.relational import lookup
from fleetlake.session import IterationCheckpointer


def subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the non-null ``measures`` over each ``node`` and all its descendants, as defined by ``parent``.

    A node with a null or unknown parent is a root. Every node in a cycle gets the total of the cycle and all its
    descendants. The ``own`` struct holds the node's original measures.

    Uses pointer jumping: each iteration adds a node's total to its current ancestor, then doubles the pointer's
    distance. The number of iterations is logarithmic in the depth, and the transitive closure is never materialized.
    """
    pointers = F.col("parent").alias("ancestor"), F.col("node").alias("least_on_path")
    checkpointer = IterationCheckpointer(nodes.sparkSession)
    state = checkpointer.advance(
        nodes.select("node", F.struct(*measures).alias("own"), *pointers, *measures)
    )
    convergence_metrics = F.count_if("pointed_at"), F.count_if(
        F.col("pointed_at") & F.col("unsettled")
    )
    prev_ancestor_count = None
    while True:
        observation = Observation()
        state = checkpointer.advance(
            _pointer_jumping_step(state, measures).observe(
                observation, *convergence_metrics
            )
        )
        ancestor_count, unconverged_count = observation.get.values()
        # Once the ancestor count stops falling, all remaining ancestors are in cycles, identified by minimum node ID.
        if ancestor_count in (0, prev_ancestor_count) and not unconverged_count:
            break
        prev_ancestor_count = ancestor_count

    cycle_nodes = state.where("pointed_at").select(
        "node", "own", F.col("least_on_path").alias("loop")
    )
    cycle_totals = (
        lookup(
            state,
            cycle_nodes.select(F.col("node").alias("ancestor"), "loop"),
            "ancestor",
        )
        .groupBy("loop")
        .agg(*(F.sum(f"own.{name}").alias(name) for name in measures))
    )
    non_cycle_nodes = state.where(~F.col("pointed_at")).select("node", "own", *measures)
    return non_cycle_nodes.unionByName(
        lookup(cycle_nodes, cycle_totals, "loop").drop("loop")
    )


def _pointer_jumping_step(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    # Totals in a cycle recount its nodes on every traversal. They are discarded, so overflowing to null is safe.
    descendant_totals = state.groupBy(F.col("ancestor").alias("node")).agg(
        F.struct(*(F.try_sum(name).alias(name) for name in measures)).alias("below")
    )
    next_pointers = state.select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "least_on_path").alias("onward"),
    )
    totals = [
        F.try_add(name, F.coalesce(f"below.{name}", F.lit(0)))
        .try_cast(state.schema[name].dataType)
        .alias(name)
        for name in measures
    ]
    return lookup(
        state.join(descendant_totals, "node", "left"), next_pointers, "ancestor", "left"
    ).select(
        "node",
        "own",
        F.col("onward.ancestor").alias("ancestor"),
        F.least("least_on_path", "onward.least_on_path").alias("least_on_path"),
        *totals,
        F.col("below").isNotNull().alias("pointed_at"),
        (F.col("least_on_path") != F.col("onward.least_on_path")).alias("unsettled"),
    )
