"""Mix sources to target weights using only built-in DataFrame operations.

A token budget is allocated top-down over a hierarchy of domain, language and source. Each node splits its budget among
its children by weight. Budget beyond a child's capacity is redistributed to its siblings, and moves to the parent's
siblings only when the whole subtree is exhausted. Each leaf then samples its documents epoch by epoch, with a
different seeded order per epoch, until it reaches its budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from playatlas.llm.words import split_words
from playatlas.operators.joins import lookup_join
from playatlas.sources.scratch import materialize

HIERARCHY_COLUMNS = ["domain", "lang", "source"]


def _lookup_or_default(
    key: Column, mapping: Mapping[str, str | float], default: str | float
) -> Column:
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return (
        coalesce(try_element_at(map_col, key), lit(default))
        if mapping
        else lit(default)
    )


@dataclass(frozen=True)
class Weights:
    """Relative weights of sibling nodes by name, with ``others`` as the default. A weight of 0 excludes a subtree."""

    named: Mapping[str, float] = field(default_factory=dict)
    others: float = 1.0


@dataclass(frozen=True)
class MixtureConfig:
    """Target size and composition of a data mixture.

    The token budget is ``total_tokens`` or, if that is None, ``size`` times the corpus token count. Each leaf is read
    at most ``max_epochs`` times, so the mixture falls short of the budget if the corpus is too small.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "web"
    domain: Weights = Weights()
    lang: Weights = Weights()
    source: Weights = Weights()
    size: float = 1.0
    total_tokens: int | None = None
    max_epochs: float = 1.0
    seed: int = 0

    def weight(self, level: str) -> Column:
        """Return a column with each row's weight at the given hierarchy level."""
        weights = getattr(self, level)
        return _lookup_or_default(col(level), weights.named, weights.others).cast(
            "double"
        )


def _allocate_child_budgets(
    children: DataFrame, parent_keys: Sequence[str]
) -> DataFrame:
    """Replace the parent's ``budget`` with each child's share: ``rate`` times its weight, capped at its capacity.

    This is water-filling: children saturate in order of capacity per unit weight. Treating any prefix of that order as
    saturated gives a lower bound on the rate for the rest. The correct prefix attains it, so the maximum is exact.
    """
    siblings = Window.partitionBy(*parent_keys)
    ordered = siblings.orderBy(
        col("capacity") / col("weight"), HIERARCHY_COLUMNS[len(parent_keys)]
    )
    allocated = zeroifnull(
        F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum("weight").over(
        ordered.rowsBetween(0, Window.unboundedFollowing)
    )
    with_rate = children.withColumn(
        "rate", (col("budget") - allocated) / remaining_weight
    )
    return with_rate.withColumn(
        "budget", least("capacity", F.max("rate").over(siblings) * col("weight"))
    )


def leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a token ``budget`` to leaves ``(domain, lang, source, leaf_tokens)``, dropping empty or zero-weight ones."""
    total = config.total_tokens
    if total is None:
        total = config.size * (leaves.agg(F.sum("leaf_tokens")).first()[0] or 0)
    eligible = leaves.filter(
        least("leaf_tokens", *map(config.weight, HIERARCHY_COLUMNS)) > 0
    )
    budgets = None
    for depth, level in enumerate(HIERARCHY_COLUMNS):
        parent_keys = HIERARCHY_COLUMNS[:depth]
        nodes = eligible.groupBy(*parent_keys, level).agg(
            (F.sum("leaf_tokens") * float(config.max_epochs)).alias("capacity")
        )
        nodes = (
            lookup_join(nodes, budgets, parent_keys)
            if parent_keys
            else nodes.withColumn("budget", lit(float(total)))
        )
        budgets = _allocate_child_budgets(
            nodes.withColumn("weight", config.weight(level)), parent_keys
        ).select(*parent_keys, level, "budget")
    return eligible.join(
        budgets.withColumn("budget", F.round("budget").cast("long")), HIERARCHY_COLUMNS
    )


def _find_cutoff_step(documents: DataFrame, step_col: str) -> DataFrame:
    """Find each leaf's ``step_col`` value where cumulative tokens reach ``wanted``, and the budget left for it."""
    steps = documents.groupBy(*HIERARCHY_COLUMNS, "wanted", step_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    prior_tokens = F.sum("n_tokens").over(
        Window.partitionBy(*HIERARCHY_COLUMNS).orderBy(step_col)
    ) - col("n_tokens")
    remaining = steps.withColumn("wanted", col("wanted") - prior_tokens)
    return remaining.filter(col("wanted").between(1, col("n_tokens"))).select(
        *HIERARCHY_COLUMNS, step_col, "wanted"
    )


def _build_sampling_plan(
    token_counts: DataFrame, config: MixtureConfig, sample_key: Column
) -> DataFrame:
    """Compute each leaf's ``full_epochs`` and ``last_draw``, the last sample key of its partial epoch (null if none).

    To avoid sorting a leaf, its n documents are aggregated into sqrt(n) sample key ranges. Only the range in which the
    budget runs out is searched for the exact cutoff.
    """
    leaves = token_counts.groupBy(*HIERARCHY_COLUMNS).agg(
        count("*").alias("n_documents"), F.sum("n_tokens").alias("leaf_tokens")
    )
    plan = materialize(
        leaf_budgets(materialize(leaves), config).select(
            *HIERARCHY_COLUMNS,
            expr("budget div leaf_tokens").alias("full_epochs"),
            (col("budget") % col("leaf_tokens")).alias("wanted"),
            (2.0**64 / sqrt("n_documents")).alias("slice_width"),
        )
    )
    bucketed = lookup_join(token_counts, plan, HIERARCHY_COLUMNS).withColumns(
        {"last_draw": sample_key, "slice": floor(sample_key / col("slice_width"))}
    )
    cutoff_slice = lookup_join(
        bucketed.drop("wanted"),
        _find_cutoff_step(bucketed, "slice"),
        [*HIERARCHY_COLUMNS, "slice"],
    )
    cutoffs = _find_cutoff_step(cutoff_slice, "last_draw").drop("wanted")
    return materialize(
        plan.select(*HIERARCHY_COLUMNS, "full_epochs").join(
            cutoffs, HIERARCHY_COLUMNS, "left"
        )
    )


def mix_sources(
    documents: DataFrame, config: MixtureConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Return ``document`` (the input row), ``domain``, ``epoch`` and ``n_tokens`` for each sampled document and epoch.

    ``n_tokens`` is an optional token count column, with nulls treated as 0; it defaults to the word count. Each leaf
    includes the document that reaches its budget, so it overshoots by less than one document. The result is
    deterministic for a given seed, regardless of partitioning.

    A null ``lang`` or ``source`` is treated as an empty string. Rows with the same ``doc_id`` (including null) and
    ``text`` share a sample key and are sampled together. Empty texts use no budget, but a leaf containing only empty
    texts is excluded.
    """
    source = coalesce("source", lit(""))
    annotated = documents.select(
        struct("*").alias("document"),
        _lookup_or_default(source, config.domain_of_source, config.other_domain).alias(
            "domain"
        ),
        coalesce("lang", lit("")).alias("lang"),
        source.alias("source"),
        xxhash64("doc_id", "text").alias("identity"),
        (F.size(split_words("text")) if n_tokens is None else zeroifnull(n_tokens))
        .cast("long")
        .alias("n_tokens"),
    )
    sample_key = xxhash64(lit(config.seed), "full_epochs", "identity")
    plan = _build_sampling_plan(
        materialize(annotated.drop("document")), config, sample_key
    )
    n_epochs = col("full_epochs") + when(sample_key <= col("last_draw"), 1).otherwise(0)
    epoch = explode(sequence(lit(0), n_epochs.cast("int") - 1))
    return (
        lookup_join(annotated, plan, HIERARCHY_COLUMNS)
        .filter(n_epochs > 0)
        .select("document", "domain", epoch.alias("epoch"), "n_tokens")
    )
