"""Near-duplicate detection: find connected components of documents with similar word shingle sets.

Documents with identical shingle sets are deduplicated first. The rest are candidates if they share an LSH *bucket*,
that is, a band of their MinHash signatures. Only components are needed, so buckets are never exploded into pairs:

1. Compare every member with the bucket's *pivot*, its most central member. This connects a near-duplicate cluster of
   any size with about one comparison per member.
2. If many members remain outside the bucket's main component, compare each with two fixed blocks of members. This
   connects most of them.
3. Split each bucket that still spans multiple components into tiles, and compare all cross-component pairs. No edge
   is lost, and bucket size is not capped.

Each step compares signatures first and fetches texts only for the remaining candidates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    stack,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from playatlas.graph.components import connected_components
from playatlas.llm.corpus import filter_by_doc_ids, map_batches, select_texts, without
from playatlas.llm.minhash import BOTH, HASHES_PER_BAND, LEFT, RIGHT, MinHashMatcher
from playatlas.operators.joins import lookup_join, shuffle_partitions
from playatlas.sources.scratch import materialize

# Each side of a tile is a block of about this many documents or bytes of text, whichever is reached first.
BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 2 << 20

SIGNED = "doc_id long, n_shingles long, n_bytes long, digest binary, signature binary"


def _n_blocks(load: Column) -> Column:
    return ceil(load / BLOCK_BYTES).cast("int")


def _block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks_col).cast("int")


def _bucket_members(originals: DataFrame, n_bands: int) -> DataFrame:
    """Pair bucket members with their ``pivot``, the member with the most collisions across all its buckets."""
    load = least(
        greatest("n_bytes", lit(BLOCK_BYTES // BLOCK_DOCUMENTS)), lit(BLOCK_BYTES)
    ).alias("load")
    banded = originals.select(
        "doc_id", "signature", load, explode(lit(list(range(n_bands)))).alias("band")
    )
    band_hashes = substring(
        "signature", col("band") * HASHES_PER_BAND + 1, HASHES_PER_BAND
    )
    bucketed = banded.withColumn("bucket", xxhash64("band", band_hashes)).drop(
        "signature"
    )
    shared_buckets = (
        bucketed.groupBy("bucket")
        .agg(count("*").alias("n_members"))
        .filter(col("n_members") > 1)
    )
    n_collisions = F.sum(col("n_members") - 1).over(Window.partitionBy("doc_id"))
    members = materialize(
        lookup_join(bucketed, shared_buckets, "bucket").withColumn(
            "company", n_collisions
        )
    )
    pivots = members.groupBy("bucket").agg(
        min_by("doc_id", struct(-col("company"), "doc_id")).alias("pivot"),
        _n_blocks(F.sum("load")).alias("n_blocks"),
    )
    return materialize(
        lookup_join(members, pivots, "bucket").filter(col("doc_id") != col("pivot"))
    )


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that each pair a pivot with one block of the documents sharing a bucket with it."""
    pivot_pairs = members.groupBy("pivot", "doc_id").agg(
        F.max("n_blocks").alias("n_blocks")
    )
    tile = xxhash64("pivot", "n_blocks", _block_id("n_blocks")).alias("tile")
    endpoints = stack(lit(2), "pivot", lit(LEFT), "doc_id", lit(RIGHT)).alias(
        "doc_id", "side"
    )
    return (
        pivot_pairs.select(tile, endpoints)
        .distinct()
        .withColumns({"band": lit(0), "component": col("doc_id")})
    )


def _multi_component_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with each member's block id in ``own``.

    A bucket's main component is split into ``n_main`` blocks, numbered from 0. The remaining members are split into
    ``n_stray`` blocks with negative ids.
    """
    members = _with_component(members.filter(col("n_members") > 2), components)
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    bucket_stats = component_loads.groupBy("bucket").agg(
        max_by("component", struct("load", "component")).alias("main"),
        _n_blocks(F.max("load")).alias("n_main"),
        _n_blocks(F.sum("load") - F.max("load")).alias("n_stray"),
    )
    block = when(col("component") == col("main"), _block_id("n_main")).otherwise(
        -1 - _block_id("n_stray")
    )
    return materialize(
        lookup_join(
            members, bucket_stats.filter(col("n_stray") > 0), "bucket"
        ).withColumn("own", block)
    )


def _assign_cross_component_tiles(
    members: DataFrame, first_blocks_only: bool = False
) -> DataFrame:
    """Build tiles pairing each non-main block with every block, or with only the first main and non-main blocks.

    Main blocks are never paired with each other, so a few outliers in a large duplicate cluster cost one pass over it.
    """
    block, other_block = col("own"), col("other")
    max_other_block = when(block >= 0, -1).otherwise(col("n_main") - 1)
    tile_rows = members.withColumn(
        "other", explode(sequence(-col("n_stray"), max_other_block))
    )
    if first_blocks_only:
        tile_rows = tile_rows.filter(greatest(block, other_block).isin(-1, 0))
    return tile_rows.select(
        xxhash64(
            "bucket", least(block, other_block), greatest(block, other_block)
        ).alias("tile"),
        "doc_id",
        when(block < other_block, LEFT)
        .when(block > other_block, RIGHT)
        .otherwise(BOTH)
        .alias("side"),
        "band",
        "component",
    )


def _apply_per_tile(
    seats: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Repartition by tile and apply ``func``. The partition count is fixed because tiles are small but CPU-heavy."""
    partitioned = seats.repartition(
        shuffle_partitions(seats), "tile"
    ).sortWithinPartitions("tile", "side", "doc_id")
    return materialize(map_batches(partitioned, func, schema))


def _connect(
    known: DataFrame,
    seats: DataFrame,
    originals: DataFrame,
    texts: DataFrame,
    matcher: MinHashMatcher,
) -> DataFrame:
    """Update the ``(doc_id, component)`` mapping in ``known`` with the edges found among the tile rows in ``seats``."""
    with_signatures = lookup_join(
        seats, originals.select("doc_id", "signature"), "doc_id"
    )
    candidates = _apply_per_tile(
        with_signatures, matcher.screen, with_signatures.schema
    )
    if candidates.isEmpty():
        return known
    with_texts = lookup_join(
        candidates, filter_by_doc_ids(texts, candidates).distinct(), "doc_id"
    )
    edges = _apply_per_tile(with_texts, matcher.confirm, "source long, target long")
    if edges.isEmpty():
        return known
    return (
        connected_components(edges.union(known))
        .select("node", "component")
        .toDF(*known.columns)
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(df, components, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (true if the two ids match) for every row.

    A text's shingles are its distinct n-grams of ``shingle_words`` words, after ASCII lowercasing. A shorter text has a
    single shingle. Two documents share an edge if the exact Jaccard similarity of their shingle sets is at least
    ``threshold``, and each component is identified by its smallest id. There are no false positives, and each edge is
    missed with probability at most ``miss_probability``.

    Texts without words never match. Rows with a null id never match either, and are kept. Rows that share an id are
    kept or dropped together: they get the smallest component id of any of their texts.
    """
    matcher = MinHashMatcher(shingle_words, threshold, miss_probability)
    texts = select_texts(documents)
    signatures = materialize(map_batches(texts, matcher.sign, SIGNED))
    eligible = signatures.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
    min_exprs = (F.min(name).alias(name) for name in ("doc_id", "signature"))
    originals = materialize(
        eligible.groupBy("digest").agg(*min_exprs, F.max("n_bytes").alias("n_bytes"))
    )

    members = _bucket_members(originals, matcher.n_bands)
    components = texts.select("doc_id", col("doc_id").alias("component")).limit(0)
    components = _connect(
        components, _assign_pivot_tiles(members), originals, texts, matcher
    )
    unresolved = _multi_component_buckets(members, components)
    large_buckets = unresolved.filter(col("n_stray") > 1)
    if not large_buckets.isEmpty():
        components = _connect(
            components,
            _assign_cross_component_tiles(large_buckets, first_blocks_only=True),
            originals,
            texts,
            matcher,
        )
        unresolved = _multi_component_buckets(members, components)
    components = _connect(
        components, _assign_cross_component_tiles(unresolved), originals, texts, matcher
    )

    digest_components = _with_component(
        originals.select("digest", "doc_id"), components
    ).drop("doc_id")
    doc_components = (
        lookup_join(eligible, digest_components, "digest")
        .groupBy("doc_id")
        .agg(F.min("component").alias("component"))
    )
    labeled = _with_component(
        signatures.select("doc_id", "n_shingles"),
        doc_components.filter(col("component") < col("doc_id")),
    )
    is_canonical = col("doc_id").eqNullSafe(col("component"))
    return labeled.select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Keep one document per component found by ``near_duplicate_groups``, with all columns unchanged."""
    groups = near_duplicate_groups(
        documents, shingle_words, threshold, miss_probability
    )
    return without(documents, groups.filter(~col("kept")))
