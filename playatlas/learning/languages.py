"""Unsupervised clustering of texts by language, including languages that share a script."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, struct, xxhash64

from playatlas.graph.components import connected_components
from playatlas.operators.joins import lookup_join
from playatlas.operators.ranking import first_per_key
from playatlas.sources.scratch import materialize


def cluster_by_language(texts: DataFrame, key: str) -> DataFrame:
    """Return the ``language`` and its vocabulary size (``n_terms``) for each ``key`` with non-empty ``terms``.

    A text's *head* is its term with the highest corpus frequency. Each term is linked to the head it co-occurs with
    most often, which is a function word of the same language. Each connected component of the resulting graph is
    a language, labeled by its most frequent term, such as "the".
    """
    tokens = texts.select(key, explode("terms").alias("term"))
    term_counts = materialize(tokens.groupBy("term").count())
    top_term = F.max(struct("count", "term"))["term"]
    heads = materialize(
        lookup_join(tokens, term_counts, "term")
        .groupBy(key)
        .agg(top_term.alias("head"))
    )
    pair_counts = (
        texts.join(heads, key)
        .select(explode("terms").alias("term"), "head")
        .groupBy("term", "head")
        .count()
    )
    edges = first_per_key(pair_counts, "term", [desc("count"), "head"])
    components = connected_components(
        edges.select(xxhash64("term").alias("source"), xxhash64("head").alias("target"))
    )
    vocab = term_counts.join(components, xxhash64("term") == col("node"))
    labels = vocab.groupBy("component").agg(
        top_term.alias("language"), count("*").alias("n_terms")
    )
    term_languages = lookup_join(vocab, labels, "component").select(
        col("term").alias("head"), "language", "n_terms"
    )
    return lookup_join(heads, term_languages, "head").drop("head")
