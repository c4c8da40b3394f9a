"""Sample a corpus to target mixture weights over a hierarchy, such as domain, language and source.

A token budget is allocated top-down. Each node splits its budget among its children by weight, and
any shortfall in a child is redistributed to its siblings. It propagates up a level only when the
siblings are exhausted too. Each leaf then fills its budget with full epochs and one partial epoch.

Uses only DataFrame functions, and never sorts or collects a leaf's documents.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridlake.llm.columns import (
    NON_WHITESPACE_PATTERN,
    text_or_empty,
    unique_column_name,
    expand_struct,
)
from gridlake.operators.groups import join_group_summary
from gridlake.runtime import LoopState, materialize

# The cutoff search narrows the sampling key ten bits at a time, then resolves the remaining bits.
_SEARCH_SHIFTS = (54, 44, 0)


def lookup_weight(
    column: str, weights: Mapping[str, float], default: float = 0.0
) -> Column:
    """Map each value of `column` to its weight. Null and unlisted values get `default`."""
    cases = (
        F.when(F.col(column) == value, float(weight))
        for value, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


def word_count() -> Column:
    """Count the words in `text`, as a proxy for token count before the corpus is tokenized."""
    return F.regexp_count(text_or_empty(), F.lit(NON_WHITESPACE_PATTERN))


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    total_tokens: int | None = None,
    max_epochs: float = 1.0,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sampled occurrence of a document, with `epoch`, `draw` and `n_tokens`.

    `levels` maps the hierarchy's columns, top-down, to each node's weight relative to its siblings.
    A weight may depend on its own column and those above it. The budget is `total_tokens`, which
    defaults to the corpus size, and each leaf is capped at `max_epochs` times its token count.
    `tokens` is the size of a document and defaults to its word count.

    `draw` is the seeded random sort key within an epoch. Each leaf takes the shortest prefix of its
    epochs that meets its budget, so it overshoots by less than one document, and a larger budget
    yields a superset of a smaller one. Rows with the same `doc_id` and text share a `draw` and are
    sampled together. Null is treated as a regular value in the hierarchy. Documents with no tokens
    and nodes with a null or non-positive weight are never sampled.
    """
    tokens = (word_count() if tokens is None else tokens).cast("long")
    sizes = materialize(_document_sizes(docs, levels, tokens)).filter("tokens > 0")
    budgets = _compute_leaf_budgets(sizes, len(levels), total_tokens, max_epochs)

    path_col, leaf_col, entry_col = (
        unique_column_name(docs, name) for name in ("path", "leaf", "choice")
    )
    cutoffs = _find_sampling_cutoffs(sizes, budgets, seed).select(
        "path", F.struct("epochs", "last_draw")
    )
    joined = join_group_summary(
        docs.withColumn(path_col, _path(levels)),
        cutoffs.toDF(path_col, leaf_col),
        [path_col],
    )
    sampled = joined.withColumn(
        entry_col, F.explode(_mixture_entries(F.col(leaf_col), tokens, seed))
    )
    return expand_struct(sampled, F.col(entry_col)).drop(path_col, leaf_col, entry_col)


def plan_budgets(
    docs: DataFrame,
    levels: Mapping[str, Column],
    total_tokens: int | None = None,
    max_epochs: float = 1.0,
    tokens: Column | None = None,
) -> DataFrame:
    """Preview the `mix_sources` allocation: `path`, `tokens` and `budget` per eligible leaf."""
    sizes = _document_sizes(
        docs, levels, (word_count() if tokens is None else tokens).cast("long")
    )
    return _compute_leaf_budgets(sizes, len(levels), total_tokens, max_epochs)


def _path(levels: Mapping[str, Column]) -> Column:
    return F.array(*(F.col(level).cast("string") for level in levels))


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _sampling_key(doc_hash: Column, epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("long"), doc_hash)


def _document_sizes(
    docs: DataFrame, levels: Mapping[str, Column], tokens: Column
) -> DataFrame:
    weights = F.array(
        *(F.coalesce(w.cast("double"), F.lit(0.0)) for w in levels.values())
    )
    sizes = docs.select(
        _path(levels), weights, _document_hash(), F.greatest(tokens, F.lit(0))
    )
    return sizes.toDF("path", "weights", "identity", "tokens")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _compute_leaf_budgets(
    sizes: DataFrame, depth: int, total_tokens: int | None, max_epochs: float
) -> DataFrame:
    leaves = materialize(
        sizes.groupBy("path", "weights").agg(F.sum("tokens").alias("tokens"))
    )
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("tokens")).first()[0] or 0
    leaves = leaves.withColumn("supply", F.floor(F.col("tokens") * max_epochs))
    leaves = leaves.filter((F.col("supply") > 0) & (F.array_min("weights") > 0))

    def aggregate_level(level: int) -> DataFrame:
        nodes = leaves.groupBy(F.slice("path", 1, level + 1).alias("path")).agg(
            F.sum("tokens").alias("tokens"),
            F.sum("supply").alias("supply"),
            F.max(F.col("weights")[level]).alias("weight"),
        )
        return nodes.withColumn("parent", F.slice("path", 1, level))

    budgets = _allocate_child_budgets(
        aggregate_level(0).withColumn("budget", F.lit(total_tokens))
    )
    for level in range(1, depth):
        parents = budgets.select(F.col("path").alias("parent"), "budget")
        budgets = _allocate_child_budgets(
            aggregate_level(level).join(parents, "parent")
        )
    return budgets.select(
        "path", "tokens", F.round("budget").cast("long").alias("budget")
    )


def _allocate_child_budgets(nodes: DataFrame) -> DataFrame:
    """Replace the parent's `budget` with each child's allocation, using weighted water-filling.

    Children with enough supply get the same number of tokens per unit of weight, and the rest are
    capped at their supply. With the children sorted by supply per unit of weight, that rate is the
    maximum over all possible split points between uncapped and capped children.
    """
    siblings = Window.partitionBy("parent")
    uncapped = _cumulative_window(
        siblings.orderBy((F.col("supply") / F.col("weight")).desc(), "path")
    )
    capped_supply = F.sum("supply").over(siblings) - F.sum("supply").over(uncapped)
    rates = nodes.withColumn(
        "rate", (F.col("budget") - capped_supply) / F.sum("weight").over(uncapped)
    )
    allocation = F.least("supply", F.max("rate").over(siblings) * F.col("weight"))
    return rates.select("path", "tokens", allocation.alias("budget"))


def _find_sampling_cutoffs(
    sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's full `epochs` and the `last_draw` cutoff of its partial epoch, if any.

    Each iteration sums tokens by sampling key range and narrows to the range containing the cutoff.
    """
    leaves = materialize(
        budgets.selectExpr(
            "path", "budget DIV tokens AS epochs", "budget % tokens AS missing"
        )
    )
    state = LoopState()
    active_leaves = leaves.filter("missing > 0")
    in_range = F.lit(True)
    sampling_key = _sampling_key(F.col("identity"), F.col("epochs"), seed)
    running_total = F.sum("tokens").over(
        _cumulative_window(Window.partitionBy("path").orderBy("range"))
    )
    for shift in _SEARCH_SHIFTS:
        ranges = (
            join_group_summary(sizes, active_leaves, ["path"])
            .filter((F.col("missing") > 0) & in_range)
            .groupBy(
                "path",
                "epochs",
                "missing",
                F.shiftright(sampling_key, shift).alias("range"),
            )
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn("missing", F.col("missing") - running_total + F.col("tokens"))
        )
        active_leaves = state.advance(
            ranges.filter("missing BETWEEN 1 AND tokens").drop("tokens")
        )
        in_range = F.shiftright(sampling_key, shift) == F.col("range")
    cutoffs = active_leaves.select("path", F.col("range").alias("last_draw"))
    return materialize(leaves.join(cutoffs, "path", "left"))


def _mixture_entries(cutoff: Column, tokens: Column, seed: int) -> Column:
    """Build an array with one entry per sampled occurrence of a document, given its leaf's cutoff."""
    in_partial_epoch = (
        _sampling_key(_document_hash(), cutoff["epochs"], seed) <= cutoff["last_draw"]
    )
    n_copies = cutoff["epochs"] + F.when(in_partial_epoch, 1).otherwise(0)
    entries = F.transform(
        F.array_repeat(F.when(n_copies > 0, tokens), n_copies.cast("int")),
        lambda n_tokens, epoch: F.struct(
            epoch.alias("epoch"),
            _sampling_key(_document_hash(), epoch, seed).alias("draw"),
            n_tokens.alias("n_tokens"),
        ),
    )
    return F.filter(entries, lambda entry: entry["n_tokens"] > 0)
