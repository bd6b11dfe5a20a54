"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the schema of ``docs``. See the individual operators for how nulls and duplicate rows are handled.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playatlas.llm.bpe import load_vocabulary
from playatlas.llm.corpus import read_corpus
from playatlas.llm.exact_dedup import drop_exact_duplicates
from playatlas.llm.mixing import mix_sources
from playatlas.llm.near_dedup import drop_near_duplicates
from playatlas.llm.quality import drop_low_quality
from playatlas.llm.queries import RECIPE
from playatlas.llm.tokenization import round_trip
from playatlas.sources.scratch import snapshot, temporary_scratch

# Meet the target weights by downsampling only, since upsampling would reintroduce duplicates.
SINGLE_EPOCH = replace(RECIPE, max_epochs=1, size=0.8)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with empty or null text."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (five-word shingles, threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to 80% of the word count, matching the domain, language and source weights as closely as possible."""
    return mix_sources(docs, SINGLE_EPOCH).select("document.*")


def encode_to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and flag whether the round trip is ``lossless``."""
    return round_trip(docs, load_vocabulary()).drop("decoded")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, materializing each result to shared storage.

    A stage's input snapshot and temporary files are deleted once its output is written, to bound disk usage.
    """
    docs = read_corpus(spark, sf_dir)
    previous_snapshot = None
    for _, stage in STAGES:
        with temporary_scratch():
            stage_snapshot = snapshot(stage(spark, docs, sf_dir), lasting=True)
        if previous_snapshot:
            previous_snapshot.folder.discard()
        docs = stage_snapshot.rows
        previous_snapshot = stage_snapshot
    return docs
