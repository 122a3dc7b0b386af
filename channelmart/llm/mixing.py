"""Mix sources according to target weights, using only DataFrame operations.

A token budget is allocated top-down over a tree of domains, languages and sources. A node's
shortfall is redistributed to its siblings, and to other branches only once the siblings are also
exhausted. Each leaf then samples its documents over successive epochs, in a seeded order, until its
budget is met.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmart.llm.columns import nested_literal, text_or_empty
from channelmart.operators.skew import join_lookup
from channelmart.session import configure, materialize

_LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """The token budget and sampling weights for a data mixture.

    Weights are relative among siblings. A node's weight is looked up by path, such as ``"web/en"``,
    then by name, and falls back to ``default_weight``. A weight of 0 excludes the node. The budget
    is ``tokens`` if set, or else the fraction ``share`` of the corpus. No leaf is sampled for more
    than ``max_epochs`` epochs.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    default_domain: str = "other"
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        configured_weights = [
            weight for level in self.weights for weight in level.values()
        ]
        values = [
            *configured_weights,
            self.default_weight,
            self.tokens or 0,
            self.share,
            self.max_epochs,
        ]
        if not all(0 <= value < float("inf") for value in values):
            raise ValueError(
                "weights, budgets and epochs must be finite and not negative"
            )

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        return self.domain_weights, self.lang_weights, self.source_weights


def count_words() -> Column:
    """Count the whitespace-separated words in ``text``. Used as the default token count."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+"))


def mix_sources(
    documents: DataFrame,
    config: MixtureConfig,
    tokens: Column | None = None,
    domain: Column | None = None,
) -> DataFrame:
    """Return one row per sampled document and ``epoch`` (zero-based), with all input columns.

    Adds ``domain``, ``n_tokens`` and ``epoch``, replacing existing columns with those names.
    ``tokens`` is each document's token count and defaults to its word count. Each leaf takes the
    shortest prefix that meets its budget, so it overshoots by less than one document. A non-null
    ``domain``, such as an input column, overrides the config's source-to-domain mapping.

    A null language or source forms its own node with the default weight. Documents with no tokens,
    such as null or empty texts, are never sampled. Rows in a leaf with the same id and text all
    count, and are included or excluded together. Empty input gives an empty result. Texts are not
    shuffled as long as the leaf table is small enough for Spark to broadcast.
    """
    configure(documents.sparkSession)
    source_domain = nested_literal(config.domain_of_source, "map<string, string>")[
        F.col("source")
    ]
    domain = source_domain if domain is None else F.coalesce(domain, source_domain)
    leaf_path = F.array(
        F.coalesce(domain, F.lit(config.default_domain)), "lang", "source"
    )
    n_tokens = F.greatest(count_words() if tokens is None else tokens, F.lit(0)).cast(
        "bigint"
    )
    doc_hash = F.xxhash64("doc_id", "text")
    annotated = documents.select(
        leaf_path.alias("path"),
        doc_hash.alias("identity"),
        n_tokens.alias("n_tokens"),
        F.struct("*").alias("document"),
    )
    token_counts = materialize(annotated.drop("document")).filter("n_tokens > 0")

    leaves = token_counts.groupBy("path").agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("available")
    )
    budgets = materialize(
        allocate_leaf_budgets(materialize(leaves), config).selectExpr(
            "path",
            "documents",
            "budget div available AS last_epoch",
            "budget % available AS rest",
        )
    )
    sampling_plan = budgets.join(
        _find_sampling_cutoffs(token_counts, budgets, config.seed), "path", "left"
    )
    with_plan = join_lookup(
        annotated, sampling_plan.select("path", "last_epoch", "last_draw"), ["path"]
    )

    in_last_epoch = F.coalesce(
        _sampling_key(config.seed) <= F.col("last_draw"), F.lit(False)
    )
    n_epochs = (F.col("last_epoch") + in_last_epoch.cast("int")).cast("int")
    sampled = with_plan.filter(n_epochs > 0).select(
        "path",
        "document",
        F.posexplode(F.array_repeat("n_tokens", n_epochs)).alias("epoch", "size"),
    )
    new_columns = {
        "domain": F.col("path")[0],
        "n_tokens": F.col("size"),
        "epoch": F.col("epoch"),
    }
    document = F.col("document")
    for name, value in new_columns.items():
        document = document.withField(name, value)
    return (
        sampled.filter("size > 0")
        .select(document.alias("document"))
        .select("document.*")
    )


def allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each leaf's token ``budget``, given its ``path`` and ``available`` token count.

    Budgets are integers that sum to the configured budget, or to the total supply if it is smaller.
    """
    is_included = F.lit(True)
    for depth in range(1, len(_LEVELS) + 1):
        is_included &= _weight(F.slice("path", 1, depth), depth, config) > 0
    supply = F.when(
        is_included, F.floor(F.col("available") * config.max_epochs)
    ).otherwise(0)

    def aggregate_level(depth: int) -> DataFrame:
        nodes = leaves.groupBy(F.slice("path", 1, depth).alias("node"))
        return (
            nodes.agg(F.sum(supply).alias("supply"))
            .filter("supply > 0")
            .withColumns(
                {
                    "parent": F.slice("node", 1, depth - 1),
                    "weight": _weight(F.col("node"), depth, config),
                }
            )
        )

    total_budget = config.tokens
    if total_budget is None:
        total_budget = leaves.agg(F.floor(F.sum("available") * config.share)).first()[0]
    budgets = _allocate_child_budgets(
        aggregate_level(1).withColumn("to_share", F.lit(total_budget).cast("bigint"))
    )
    for depth in range(2, len(_LEVELS) + 1):
        budgets = _allocate_child_budgets(
            aggregate_level(depth).join(budgets.toDF("parent", "to_share"), "parent")
        )
    return leaves.join(budgets.toDF("path", "budget"), "path", "left").fillna(
        0, "budget"
    )


def _weight(path: Column, depth: int, config: MixtureConfig) -> Column:
    weight_map = nested_literal(config.weights[depth - 1], "map<string, double>")
    by_path = weight_map[F.array_join(path, "/", "")]
    by_name = weight_map[path[depth - 1]]
    return F.coalesce(by_path, by_name, F.lit(float(config.default_weight)))


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget by weight, capping each child at its supply (water-filling).

    Children are ordered by supply per unit of weight. A child is exhausted if its supply is at most
    its share of the budget left by the preceding children. The remainder is then split among the
    other children with cumulative rounding.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        F.col("supply") / F.col("weight"), "node"
    )
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    supply, weight = F.col("supply"), F.col("weight")

    remaining_budget = F.col("to_share") - F.sum(supply).over(running_window) + supply
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    flagged = children.withColumn(
        "is_exhausted", supply * remaining_weight <= remaining_budget * weight
    )

    is_exhausted = F.col("is_exhausted")
    uncapped_weight = F.sum(F.when(is_exhausted, 0.0).otherwise(weight))
    unallocated = F.col("to_share") - F.sum(
        F.when(is_exhausted, supply).otherwise(0)
    ).over(full_window)
    cumulative_share = F.round(
        unallocated
        * F.try_divide(
            uncapped_weight.over(running_window), uncapped_weight.over(full_window)
        )
    )
    share = F.col("reached") - F.lag("reached", 1, 0).over(sibling_window)
    return flagged.withColumn("reached", cumulative_share.cast("bigint")).select(
        "node", F.when(is_exhausted, supply).otherwise(F.least(share, supply))
    )


def _sampling_key(seed: int) -> Column:
    """Return a seeded hash in [0, 1) that orders a leaf's documents in its last epoch."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "last_epoch", "identity"), 11)
        / 2**53
    )


def _find_sampling_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's ``last_draw``, the largest sampling key selected in its partial epoch.

    To avoid sorting a whole leaf, the tokens of its n documents are summed into about sqrt(n) range
    buckets by sampling key, and only the bucket containing the cutoff is sorted.
    """
    bucket = F.floor(F.col("draw") * F.ceil(F.sqrt("documents")))
    bucketed = (
        token_counts.join(budgets.filter("rest > 0"), "path")
        .withColumn("draw", _sampling_key(seed))
        .select("path", "rest", "draw", "n_tokens", bucket.alias("range"))
    )

    def find_cutoff(df: DataFrame, order_column: str) -> DataFrame:
        totals = df.groupBy("path", "rest", order_column).agg(
            F.sum("n_tokens").alias("own")
        )
        preceding_tokens = F.sum("own").over(
            Window.partitionBy("path").orderBy(order_column)
        ) - F.col("own")
        remaining = totals.withColumn("rest", F.col("rest") - preceding_tokens)
        return remaining.filter("rest > 0 AND rest <= own").drop("own")

    cutoff_candidates = join_lookup(
        bucketed.drop("rest"), find_cutoff(bucketed, "range"), ["path", "range"]
    )
    return find_cutoff(cutoff_candidates, "draw").select(
        "path", F.col("draw").alias("last_draw")
    )
