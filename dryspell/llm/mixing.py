"""Weighted source mixing by allocating a token budget over a hierarchy, such as domain, language and source.

A node's capacity is `max_epochs` passes over its documents. Each node splits its budget among its children by weight,
and any budget above a child's capacity is redistributed to its siblings. Only the excess over those siblings' combined
capacity goes to an ancestor's other branches. The tree is a table with one row per node, so it scales to millions
of leaves.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    element_at,
    expr,
    greatest,
    lit,
    posexplode,
    when,
    xxhash64,
)

from dryspell.llm.ranking import with_exclusive_prefix_sum
from dryspell.llm.rows import document_key, materialize, unwrap_row, wrap_row


@dataclass(frozen=True)
class MixtureLevel:
    """A hierarchy level that splits each node by the document column `key`. Null is treated as a regular value.

    Weights are relative to those of non-empty siblings. A node's weight is looked up in `weights` by its full path,
    then by its own value, and falls back to `default`. A weight of 0 excludes the branch.
    """

    key: Column
    weights: Mapping[str | tuple[str, ...] | None, float] = field(default_factory=dict)
    default: float = 1.0

    def weight(self, path: Column) -> Column:
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("Weights cannot be negative.")
        path_weights, value_weights = [], []
        for key, weight in self.weights.items():
            if isinstance(key, tuple):
                path_weights.append(
                    when(path == lit(list(key)).cast("array<string>"), float(weight))
                )
            else:
                value_weights.append(
                    when(element_at(path, -1).eqNullSafe(key), float(weight))
                )
        return coalesce(*path_weights, *value_weights, lit(float(self.default)))


@dataclass(frozen=True)
class Mixture:
    """Mixture configuration. The budget is `tokens` if set, otherwise the fraction `share` of all input tokens."""

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def path(self) -> Column:
        return array(*(level.key.cast("string") for level in self.levels))

    def draw(self) -> Column:
        """Return a document's pseudorandom sort key for its leaf's final, partial epoch."""
        return xxhash64(lit(self.seed), "full_epochs", "key")


def mix_documents(docs: DataFrame, mixture: Mixture, token_count: Column) -> DataFrame:
    """Return one row per document and zero-based `epoch` in which it is sampled, with its path in `leaf`.

    Each leaf contributes as many full epochs as fit its budget, then the prefix of a reshuffled epoch that comes
    closest to the budget. `token_count` is the document size; nulls and values below 1 count as 1. Duplicate rows all
    count and are sampled together. If the budget exceeds the corpus capacity, everything available is returned.

    Document text is never sorted, and is only shuffled if there are too many leaves to broadcast.
    """
    docs_with_plan = wrap_row(docs, path=mixture.path(), key=document_key()).join(
        plan_mixture(docs, mixture, token_count), "path"
    )
    num_epochs = col("full_epochs") + when(
        mixture.draw() <= col("last_draw"), 1
    ).otherwise(0)
    sampled = docs_with_plan.select(
        "row", "path", posexplode(array_repeat(lit(True), num_epochs.cast("int")))
    )
    return unwrap_row(sampled, epoch=col("pos"), leaf=col("path"))


def plan_mixture(docs: DataFrame, mixture: Mixture, token_count: Column) -> DataFrame:
    """Return each leaf's `path`, tokens per epoch (`supply`), `budget`, `full_epochs` and sampling cutoff (`last_draw`).

    Branches with a weight of 0 are omitted.
    """
    doc_size = greatest(token_count.cast("bigint"), lit(1))
    doc_sizes = materialize(
        docs.select(
            mixture.path().alias("path"),
            document_key().alias("key"),
            doc_size.alias("tokens"),
        )
    )
    leaves = materialize(
        doc_sizes.groupBy("path").agg(
            F.sum("tokens").alias("supply"), count("*").alias("key_rows")
        )
    )
    leaves = materialize(
        leaves.join(_compute_leaf_budgets(leaves, mixture), "path").withColumn(
            "full_epochs", expr("budget DIV supply")
        )
    )
    partial_epoch_docs = doc_sizes.join(
        leaves.where("budget % supply > 0"), "path"
    ).withColumn("draw", mixture.draw())
    sampled = with_exclusive_prefix_sum(partial_epoch_docs, "path", "tokens").where(
        "2 * before + tokens < 2 * (budget % supply)"
    )
    cutoffs = sampled.groupBy("path").agg(F.max("draw").alias("last_draw"))
    return materialize(leaves.join(cutoffs, "path", "left").drop("key_rows"))


def _compute_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Aggregate capacities bottom-up, then allocate budgets top-down."""
    level_dfs = []
    nodes = leaves.selectExpr("path", f"supply * {mixture.max_epochs} AS capacity")
    for level in reversed(mixture.levels):
        weighted = nodes.withColumn("weight", level.weight(col("path"))).where(
            "weight > 0"
        )
        level_dfs.append(
            weighted.selectExpr("*", "slice(path, 1, size(path) - 1) AS parent")
        )
        nodes = (
            level_dfs[-1]
            .groupBy(col("parent").alias("path"))
            .agg(F.sum("capacity").alias("capacity"))
        )

    total_budget = mixture.tokens
    if total_budget is None:
        total_budget = round(
            mixture.share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )
    budgets = nodes.selectExpr("path", f"least(capacity, {total_budget}L) AS budget")
    for level_df in reversed(level_dfs):
        budgets = _allocate_child_budgets(
            level_df.join(budgets.toDF("parent", "available"), "parent")
        )
    return budgets


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's `available` budget among its children as integer token counts that sum to that budget.

    Children are ordered by capacity-to-weight ratio. A child is exhausted if its share of the budget remaining after
    earlier siblings exceeds its capacity. The other children split the remainder by weight.
    """
    sibling_order = "PARTITION BY parent ORDER BY capacity / weight, path"
    running_window = f"OVER ({sibling_order} ROWS UNBOUNDED PRECEDING)"
    reverse_window = "OVER (PARTITION BY parent ORDER BY capacity / weight DESC, path DESC ROWS UNBOUNDED PRECEDING)"
    parent_window = "OVER (PARTITION BY parent)"
    remaining_budget = f"available - sum(capacity) {running_window} + capacity"
    uncapped_budget = f"available - sum(IF(exhausted, capacity, 0)) {parent_window}"
    uncapped_weight = "sum(IF(exhausted, 0, weight))"
    cumulative_budget = f"bigint(round(({uncapped_budget}) * try_divide({uncapped_weight} {running_window}, {uncapped_weight} {parent_window})))"
    child_budget = f"reached - lag(reached, 1, 0) OVER ({sibling_order})"
    return (
        children.selectExpr(
            "*",
            f"capacity / weight <= ({remaining_budget}) / sum(weight) {reverse_window} AS exhausted",
        )
        .selectExpr("*", f"{cumulative_budget} AS reached")
        .selectExpr(
            "path",
            f"IF(exhausted, capacity, least(capacity, {child_budget})) AS budget",
        )
    )
