"""Topic modeling for short texts, fitted per language so that topics don't simply separate languages.

A review usually has a single topic, so each language is modeled as a mixture of unigrams (Nigam et al., 2000). The
model is fitted by expectation-maximization (EM), and every iteration scans all terms of all texts. Feature hashing
bounds the model size without dropping any terms.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_prepend,
    col,
    count,
    desc,
    explode,
    floor,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    shiftleft,
    size,
    struct,
    transform,
    xxhash64,
)

from playatlas.learning.languages import cluster_by_language
from playatlas.learning.term_mixtures import SMOOTHING, TermMixture
from playatlas.sources.scratch import materialize

TERMS_PER_TOPIC = 8


@dataclass(frozen=True)
class TopicSettings:
    """Topic model settings. Each language has ``n_topics`` topics and ``2 ** term_bits`` hash buckets (cells).

    Languages with fewer than ``min_texts`` texts, or outside the ``max_languages`` largest, are pooled into one model.
    So are clusters of boilerplate phrases that are detected as a language but have too few terms to fill the topics.
    """

    n_topics: int = 12
    n_passes: int = 15
    term_bits: int = 16
    min_texts: int = 200
    max_languages: int = 30
    seed: int = 1

    def cell(self, term: Column) -> Column:
        """Hash a term to a cell in the range of the row's language."""
        return self.first_cell() + 1 + pmod(xxhash64(term), (1 << self.term_bits) - 1)

    def first_cell(self) -> Column:
        """Return the cell reserved for the document count of the row's language."""
        return shiftleft("language_no", self.term_bits)


def _sum_topic_counts(
    partial_counts: DataFrame, n_topics: int
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate partial counts, returning the observed cells in ascending order and their counts per topic."""
    totals = partial_counts.groupBy("cell").agg(
        *(F.sum(get("counts", topic)) for topic in range(n_topics))
    )
    cells, *columns = (
        column.to_numpy() for column in totals.toArrow().sort_by("cell").columns
    )
    return cells, np.column_stack(columns)


def _fit_mixture(
    texts: DataFrame, settings: TopicSettings
) -> tuple[TermMixture, np.ndarray]:
    """Run EM from random perturbations of each language's counts, and return the mixture and its expected counts."""
    occurrences = texts.select(
        explode("cells").alias("cell"), array(lit(1.0)).alias("counts")
    )
    cells, counts = _sum_topic_counts(occurrences, 1)
    counts = counts * np.random.default_rng(settings.seed).gamma(
        100, 0.01, (len(cells), settings.n_topics)
    )
    for _ in range(settings.n_passes):
        e_step = TermMixture(cells, counts, 1 << settings.term_bits).expected_counts
        _, counts = _sum_topic_counts(
            texts.mapInArrow(e_step, "cell bigint, counts array<double>"),
            settings.n_topics,
        )
    return TermMixture(cells, counts, 1 << settings.term_bits), counts


def _most_distinctive_cells(
    mixture: TermMixture, counts: np.ndarray
) -> list[list[int]]:
    """Return the cells that contribute most to each topic's KL divergence from its language's overall distribution."""
    top_cells = []
    for rows in mixture.languages:
        smoothed = counts[rows] + SMOOTHING
        probs = smoothed / smoothed.sum(axis=0)
        marginal = smoothed.sum(axis=1, keepdims=True) / smoothed.sum()
        top_indices = np.argsort(
            -probs * np.log(probs / marginal), axis=0, kind="stable"
        )[:TERMS_PER_TOPIC]
        top_cells += mixture.cells[rows][top_indices].T.tolist()
    return top_cells


def _top_term_per_cell(
    cells: set[int], texts: DataFrame, settings: TopicSettings
) -> dict[int, str]:
    """Map each of a small set of cells to its most frequent term."""
    occurrences = texts.withColumn("term", explode("terms")).withColumn(
        "cell", settings.cell(col("term"))
    )
    counts = occurrences.filter(col("cell").isin(cells)).groupBy("cell", "term").count()
    return dict(
        counts.groupBy("cell").agg(F.max(struct("count", "term"))["term"]).collect()
    )


def topic_shares(
    texts: DataFrame, key: str, group_cols: list[str], settings: TopicSettings
) -> DataFrame:
    """Fit topics on the distinct ``terms`` of each ``key`` and aggregate the topic weights by ``group_cols``.

    Returns one row per group and ``topic`` of its languages, with the ``language`` (null for pooled languages), the
    topic's ``top_terms``, and its ``weight``: the expected number of the group's texts in that topic. Texts with no
    terms are counted in a row with a null topic.
    """
    texts = materialize(texts)
    n_topics = settings.n_topics
    empty = (
        texts.filter(size("terms") == 0)
        .groupBy(group_cols)
        .agg(count("*").cast("double").alias("weight"))
    )
    weights = empty.withColumn("topic", lit(None).cast("int"))
    languages = []
    top_terms = []
    text_languages = materialize(cluster_by_language(texts, key))
    if not text_languages.isEmpty():
        eligible = text_languages.filter(col("n_terms") >= n_topics * TERMS_PER_TOPIC)
        sizes = (
            eligible.groupBy("language")
            .count()
            .filter(col("count") >= settings.min_texts)
        )
        languages = [
            row.language
            for row in sizes.orderBy(desc("count"), "language").take(
                settings.max_languages
            )
        ]
        rank = array_position(lit(languages).cast("array<string>"), col("language"))
        features = texts.join(text_languages, key).withColumn(
            "language_no", pmod(rank - 1, len(languages) + 1)
        )
        cells = array_prepend(transform("terms", settings.cell), settings.first_cell())
        features = materialize(
            features.select(*group_cols, "language_no", "terms", cells.alias("cells"))
        )

        mixture, counts = _fit_mixture(features.select("cells"), settings)
        top_cells = _most_distinctive_cells(mixture, counts)
        cell_to_term = _top_term_per_cell(
            {cell for cell_ids in top_cells for cell in cell_ids}, features, settings
        )
        top_terms = [
            [cell_to_term[cell] for cell in cell_ids] for cell_ids in top_cells
        ]

        schema = (
            features.drop("terms", "cells")
            .withColumn("mix", lit(None).cast("array<double>"))
            .schema
        )
        posteriors = (
            features.drop("terms")
            .mapInArrow(mixture.with_mixes, schema)
            .groupBy(*group_cols, "language_no")
        )
        totals = posteriors.agg(
            array(*(F.sum(get("mix", topic)) for topic in range(n_topics))).alias("mix")
        )
        by_topic = totals.select(
            *group_cols, "language_no", posexplode("mix").alias("place", "weight")
        )
        topic = (col("language_no") * n_topics + col("place")).cast("int")
        weights = weights.unionByName(
            by_topic.select(*group_cols, "weight", topic.alias("topic"))
        )
    language = get(
        lit(languages).cast("array<string>"), floor(col("topic") / n_topics).cast("int")
    )
    terms = get(from_json(lit(json.dumps(top_terms)), "array<array<string>>"), "topic")
    return weights.withColumns({"language": language, "top_terms": terms})
