"""Sample a corpus to match target mixture weights.

A token budget is allocated top-down over a tree of domains, languages and sources. A node's
shortfall is redistributed to its siblings first, and only then to its parent's siblings. Each leaf
then samples its documents in a seeded order, reshuffled per epoch, until its budget is exhausted.

Uses only built-in Spark functions and never sorts an entire source.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.corpus import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    nest_columns,
    materialise_step,
    text_or_empty,
    unnest_columns,
)
from daybook.operators.joins import lookup_join
from daybook.sources.scratch import lasting_tables, temporary_tables

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class Recipe:
    """Mixture configuration. Weights are relative to siblings and default to 1; 0 excludes a node.

    The budget is `tokens` if set, otherwise the fraction `share` of the corpus's tokens. `domains`
    maps sources to domains, and unmapped sources use `default_domain`. Each document is sampled at
    most `max_epochs` times.
    """

    tokens: int | None = None
    share: float = 1.0
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [weight for level in self.weights for weight in level.values()]
        if min(self.tokens or 0, self.share, self.max_epochs - 1, *weights) < 0:
            raise ValueError(
                "budgets and weights cannot be negative, and one epoch is the least"
            )

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        return self.domain_weights, self.lang_weights, self.source_weights


def mix_corpus(
    docs: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """Sample documents (`doc_id`, `text`, `lang`, `source`), with one row per document and epoch.

    Keeps the input columns and adds `domain`, `n_tokens`, `leaf_budget`, the zero-based `epoch`,
    and `draw`, the sort key within an epoch. Each leaf takes the longest prefix of its epochs that
    fits its budget. `tokens` is a row's token count, by default words split on ASCII whitespace.

    Rows without tokens, such as null texts, are never sampled. A null language or source is its own
    group with the default weight. Duplicate rows share a sort key, so they are included or excluded
    together. If the corpus cannot fill the budget, every document with a positive weight is sampled
    `max_epochs` times.
    """
    rows = _with_token_counts(docs, tokens)
    with temporary_tables():
        doc_sizes = materialise_step(rows.drop("row")).filter("n_tokens > 0")
        leaves = materialise_step(_allocate_leaf_budgets(doc_sizes, recipe))
        with lasting_tables():
            plan = materialise_step(
                leaves.join(_find_cutoffs(doc_sizes, leaves, recipe), "leaf")
            )
    in_last_epoch = _sampling_hash(F.col("full_epochs"), recipe) < F.col("cutoff")
    n_epochs = F.when(
        F.col("n_tokens") > 0, F.col("full_epochs") + in_last_epoch.cast("int")
    )
    epochs = F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1))
    return unnest_columns(
        lookup_join(rows, plan, ["leaf"], "inner").withColumn(
            "epoch", F.explode(epochs)
        ),
        domain=F.col("domain"),
        n_tokens=F.col("n_tokens"),
        leaf_budget=F.col("budget"),
        epoch=F.col("epoch"),
        draw=_sampling_hash(F.col("epoch"), recipe),
    )


def leaf_budgets(
    docs: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """Return the `mix_corpus` plan: `tokens` and `budget` per `domain`, `lang` and `source`."""
    leaves = _allocate_leaf_budgets(
        materialise_step(_with_token_counts(docs, tokens).drop("row")).filter(
            "n_tokens > 0"
        ),
        recipe,
    )
    return leaves.select("domain", "leaf.*", "tokens", "budget")


def _with_token_counts(docs: DataFrame, tokens: Column | None) -> DataFrame:
    tokens = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if tokens is None
        else tokens
    )
    leaf = F.struct(*(F.col(name).cast("string").alias(name) for name in LEVELS[1:]))
    return nest_columns(
        docs, leaf.alias("leaf"), tokens.cast("bigint").alias("n_tokens")
    )


def _allocate_leaf_budgets(doc_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Return each `leaf` with its `domain`, `tokens`, `budget` and the `full_epochs` that fit."""
    leaves = (
        doc_sizes.groupBy("leaf")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("*", "leaf.*")
    )
    leaves = leaves.withColumn(
        "domain", _lookup_or_default(recipe.domains, "source", recipe.default_domain)
    )
    weights = [
        _lookup_or_default(mapping, level, 1.0)
        for mapping, level in zip(recipe.weights, LEVELS)
    ]
    capacity = F.when(
        F.least(*weights) > 0, F.col("tokens") * recipe.max_epochs
    ).otherwise(0)
    leaves = materialise_step(
        leaves.withColumns({"path": F.array(*LEVELS), "supply": capacity})
    )
    total = (
        F.sum("tokens") * recipe.share
        if recipe.tokens is None
        else F.lit(recipe.tokens)
    )
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total.alias("budget")
    )
    for depth, weight in enumerate(weights, 1):
        nodes = leaves.filter("supply > 0").groupBy(
            F.slice("path", 1, depth).alias("path")
        )
        nodes = nodes.agg(
            F.sum("supply").alias("supply"), F.max(weight).alias("weight")
        )
        nodes = nodes.withColumn("parent", F.slice("path", 1, depth - 1))
        budgets = _allocate_child_budgets(
            nodes.join(budgets.withColumnRenamed("path", "parent"), "parent")
        )
    budget = F.coalesce(F.round("budget").cast("bigint"), F.lit(0))
    leaves = leaves.join(budgets, "path", "left").withColumn("budget", budget)
    return leaves.selectExpr(
        "leaf", "domain", "tokens", "budget", "int(budget div tokens) AS full_epochs"
    )


def _allocate_child_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's `budget` by `weight`, capping each child at its `supply`.

    Uses water-filling: children saturate in order of supply per unit weight. For each child, assume
    only those before it saturate and split the remaining budget among the rest. The highest
    resulting level (budget per unit weight) is the solution.
    """
    siblings = Window.partitionBy("parent")
    ascending = siblings.orderBy(F.col("supply") / F.col("weight"), "path")
    descending = siblings.orderBy(
        (F.col("supply") / F.col("weight")).desc(), F.desc("path")
    )
    remaining = F.col("budget") - F.sum("supply").over(ascending) + F.col("supply")
    levels = nodes.withColumn("level", remaining / F.sum("weight").over(descending))
    budget = F.least(F.col("supply"), F.max("level").over(siblings) * F.col("weight"))
    return levels.select("path", budget.alias("budget"))


def _find_cutoffs(doc_sizes: DataFrame, leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Find the `cutoff` per `leaf`: the first sampling hash in its last epoch that is over budget.

    Uses radix selection: tokens are summed by the hash's first byte, then by its second within the
    bucket that exceeds the budget. Only the remaining 1/65,536 of the leaf is scanned hash by hash.
    """
    hashes = lookup_join(doc_sizes, leaves, ["leaf"], "inner").select(
        "leaf",
        "n_tokens",
        F.expr("budget % tokens").alias("room"),
        _sampling_hash(F.col("full_epochs"), recipe).alias("cutoff"),
    )
    for shift_bits in (56, 48):
        bucketed = hashes.withColumn("slice", F.shiftright("cutoff", shift_bits))
        cutoff_buckets = materialise_step(_find_first_overflow(bucketed, "slice"))
        hashes = lookup_join(
            bucketed.drop("room"), cutoff_buckets, ["leaf", "slice"], "inner"
        )
    return _find_first_overflow(hashes, "cutoff").drop("room")


def _find_first_overflow(hashes: DataFrame, sort_col: str) -> DataFrame:
    """Return each leaf's first `sort_col` value to overflow `room`, and the budget left before it."""
    totals = hashes.groupBy("leaf", "room", sort_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    used = F.sum("n_tokens").over(Window.partitionBy("leaf").orderBy(sort_col)) - F.col(
        "n_tokens"
    )
    totals = totals.withColumn("room", F.col("room") - used)
    return totals.filter("0 <= room AND room < n_tokens").drop("n_tokens")


def _sampling_hash(epoch: Column, recipe: Recipe) -> Column:
    return F.xxhash64(F.lit(recipe.seed), epoch, *DOC_KEY_COLUMNS)


def _lookup_or_default(
    mapping: Mapping[str, object], key_col: str, default: object
) -> Column:
    """Look up `key_col` in `mapping`, falling back to `default` and casting values to its type."""
    pairs = (
        F.lit(item)
        for key, value in mapping.items()
        for item in (key, type(default)(value))
    )
    mapped = F.create_map(*pairs)[F.col(key_col)] if mapping else F.lit(None)
    return F.coalesce(mapped, F.lit(default))
