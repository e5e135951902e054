"""Data source mixing by hierarchical target weights, using only Spark's built-in functions."""

import math
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.tasks import stored
from fleetlake.llm.words import WORD_PATTERN
from fleetlake.operators.relational import lookup

type Weights = Mapping[str, Mapping[str, float]]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: int | None = None,
    share: float = 1.0,
    max_epochs: int = 1,
    token_count: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget`` tokens (by default, the fraction ``share`` of the corpus) in proportion to ``weights``.

    ``weights`` maps each column of the hierarchy, from the top down, to the relative weights of its sibling values:
    ``{"domain": {"web": 3, "books": 1}, "lang": {"en": 2}, "source": {}}``. Null or unlisted values have weight 1,
    and weight 0 excludes a value. No document is used more than ``max_epochs`` times; see ``allocate_budget`` for
    how shortfalls are redistributed.

    Each leaf samples its documents in epochs, each with its own seeded order, until its budget is met. Returns one
    row per document and zero-based ``epoch`` in which it was sampled, with ``n_tokens`` and ``tokens_taken``; existing
    columns with these names are overwritten. ``tokens_taken`` can be less than ``n_tokens`` only for the leaf's last
    document, whose text is not truncated.

    ``token_count`` defaults to the word count of ``text``. Null or negative counts are treated as 0, and those
    documents are sampled like any other. Rows with the same ``doc_id`` and ``text`` are sampled together; at the
    cutoff, they split the remaining tokens evenly, rounded up.
    """
    if not weights or max_epochs < 1 or min(share, budget or 0) < 0:
        raise ValueError(
            "The tree needs a level, max_epochs must be positive, and the budget not negative"
        )
    if not all(
        0 <= weight < math.inf
        for level in weights.values()
        for weight in level.values()
    ):
        raise ValueError("Weights must be finite and not negative")
    n_tokens = (
        F.regexp_count("text", F.lit(WORD_PATTERN))
        if token_count is None
        else token_count
    )
    annotated_docs = docs.select(
        F.struct("*").alias("row"),
        F.array(*(F.col(level).cast("string") for level in weights)).alias("path"),
        F.xxhash64("doc_id", "text").alias("identity"),
        F.greatest(n_tokens.cast("long"), F.lit(0)).alias("tokens"),
    )
    doc_sizes = stored(annotated_docs.drop("row"))
    leaves = stored(
        doc_sizes.groupBy("path").agg(
            F.sum("tokens").alias("supply"), F.count("*").alias("documents")
        )
    )
    if budget is None:
        budget = round(share * (leaves.agg(F.sum("supply")).first()[0] or 0))
    budgets = allocate_budget(
        leaves.withColumn("capacity", F.col("supply") * max_epochs), weights, budget
    )
    epoch_cols = {
        "whole_epochs": F.expr("budget div supply"),
        "wanted": F.col("budget") % F.col("supply"),
    }
    leaf_plans = stored(
        leaves.join(budgets, "path").where(F.col("budget") > 0).withColumns(epoch_cols)
    )

    rank = F.xxhash64(F.lit(seed), "whole_epochs", "identity")
    cutoffs = stored(
        leaf_plans.select("path", "whole_epochs").join(
            _find_epoch_cutoffs(doc_sizes, leaf_plans, rank), "path", "left"
        )
    )
    n_epochs = F.col("whole_epochs") + F.coalesce(
        (rank <= F.col("last_rank")).cast("int"), F.lit(0)
    )
    epoch = F.explode(F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1)))
    sampled_docs = lookup(annotated_docs, cutoffs, "path").withColumn("epoch", epoch)
    is_last = (F.col("epoch") == F.col("whole_epochs")) & (rank == F.col("last_rank"))
    result = (
        F.col("row")
        .withField("epoch", F.col("epoch"))
        .withField("n_tokens", F.col("tokens"))
        .withField(
            "tokens_taken", F.least("tokens", F.when(is_last, F.col("last_tokens")))
        )
    )
    return sampled_docs.select(result.alias("row")).select("row.*")


def allocate_budget(leaves: DataFrame, weights: Weights, budget: int) -> DataFrame:
    """Split ``budget`` across ``leaves`` (``path``, ``capacity``) in whole tokens, returning ``path`` and ``budget``.

    A node's shortfall is redistributed to its siblings by weight. Only when all siblings are at capacity does the
    remainder pass to their parent's siblings. If the budget exceeds the tree's capacity, all of it is allocated.
    """
    level_weights = [
        _lookup_weight(F.col("path")[depth], value_weights)
        for depth, value_weights in enumerate(weights.values())
    ]
    eligible_leaves = leaves.where(
        reduce(and_, (weight > 0 for weight in level_weights), F.col("capacity") > 0)
    )
    parent_budgets = None
    for depth, weight in enumerate(level_weights):
        nodes = eligible_leaves.groupBy(
            F.slice("path", 1, depth + 1).alias("path")
        ).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumns(
            {"weight": weight, "parent": F.slice("path", 1, depth)}
        )
        with_parent_budget = (
            nodes.withColumn("offer", F.lit(budget))
            if parent_budgets is None
            else nodes.join(parent_budgets, "parent")
        )
        parent_budgets = _water_fill(with_parent_budget).toDF("parent", "offer")
    return parent_budgets.toDF("path", "budget")


def _lookup_weight(value: Column, value_weights: Mapping[str, float]) -> Column:
    if not value_weights:
        return F.lit(1.0)
    weight_map = F.create_map(
        *(
            F.lit(entry)
            for key, weight in value_weights.items()
            for entry in (str(key), float(weight))
        )
    )
    return F.coalesce(weight_map[value], F.lit(1.0))


def _water_fill(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget (``offer``) among its children by weighted water-filling, capped at their capacity."""
    sibling_window = Window.partitionBy("parent")
    capacity = F.col("capacity")
    weight = F.col("weight")
    saturation_order = F.struct(capacity / weight, "path")
    preceding_capacity = (
        F.sum(capacity).over(sibling_window.orderBy(saturation_order)) - capacity
    )
    water_level = (F.col("offer") - preceding_capacity) / F.sum(weight).over(
        sibling_window.orderBy(saturation_order.desc())
    )
    exact_budget = F.least(capacity, F.max("level").over(sibling_window) * weight)
    allocations = (
        nodes.withColumn("level", water_level)
        .withColumn("exact", exact_budget)
        .withColumn("whole", F.floor("exact"))
    )

    floor_budget = F.col("whole")
    has_capacity = F.col("whole") < capacity
    remainder_rank = F.row_number().over(
        sibling_window.orderBy(
            has_capacity.desc(), floor_budget - F.col("exact"), "path"
        )
    )
    rounds_up = has_capacity & (
        remainder_rank <= F.col("offer") - F.sum(floor_budget).over(sibling_window)
    )
    return allocations.select(
        "path", (floor_budget + rounds_up.cast("long")).alias("budget")
    )


def _find_epoch_cutoffs(
    doc_sizes: DataFrame, leaf_plans: DataFrame, rank: Column
) -> DataFrame:
    """Find the cutoff of each leaf's partial epoch: ``last_rank`` and the ``last_tokens`` taken per row at that rank.

    To avoid sorting all n documents in a leaf, ranks are bucketed into about sqrt(n) bins, and only the bin in which
    the budget runs out is searched.
    """
    shift = (63 - F.floor(F.log2("documents") / 2)).cast("int")
    ranked_docs = lookup(doc_sizes, leaf_plans, "path").withColumns(
        {"rank": rank, "bin": F.call_function("shiftright", rank, shift)}
    )
    cutoff_bins = stored(_find_cutoff_step(ranked_docs, "bin").drop("rows"))
    cutoff_ranks = _find_cutoff_step(
        lookup(ranked_docs.drop("wanted"), cutoff_bins, ["path", "bin"]), "rank"
    )
    tokens_per_row = F.ceil(F.col("wanted") / F.col("rows"))
    return cutoff_ranks.select(
        "path", F.col("rank").alias("last_rank"), tokens_per_row.alias("last_tokens")
    )


def _find_cutoff_step(df: DataFrame, step_col: str) -> DataFrame:
    """Per leaf, find the step where cumulative tokens reach ``wanted``, and how many are needed from that step."""
    step_totals = df.groupBy("path", "wanted", step_col).agg(
        F.sum("tokens").alias("tokens"), F.count("*").alias("rows")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(step_col)
    ) - F.col("tokens")
    remaining_budgets = step_totals.withColumn(
        "wanted", F.col("wanted") - preceding_tokens
    )
    return remaining_budgets.where(F.col("wanted").between(1, F.col("tokens"))).drop(
        "tokens"
    )
