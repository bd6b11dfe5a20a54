"""Exact deduplication using Grace hash partitioning.

Records are spilled to shared storage and partitioned into buckets by a digest of their text. A bucket that fits in
memory is deduplicated with an open-addressing hash table that compares full texts. Oversized buckets are split into
slices that do fit, each slice is deduplicated, and the remaining records are spilled and repartitioned with a new hash.

Each input batch is also deduplicated before anything is written or shuffled. Even a text that makes up a third of the
corpus is therefore reduced at every level, and no task ever holds more than one bucket.
"""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playatlas.llm.corpus import map_batches, select_texts
from playatlas.operators.joins import lookup_join, shuffle_partitions
from playatlas.sources.scratch import materialize

BUCKET_BYTES = 32 << 20

# Memory overhead per record, excluding its text.
RECORD_BYTES = 200

DEDUP_RESULT_COLUMNS = ["record", "keeper", "keep_id", "group_size"]


def find_representatives(texts: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each text's duplicate group representative, using a hash table with linear probing.

    Probing is vectorized over all texts. Equal texts share a hash, so they probe in lockstep and end at the same slot.
    """
    table = np.full(1 << (2 * len(texts)).bit_length(), -1)
    representatives = np.empty(len(texts), dtype=np.int64)
    pending = np.arange(len(texts))
    slots = hashes % len(table)
    while pending.size:
        is_free = table[slots] < 0
        table[slots[is_free]] = pending[is_free]
        candidates = table[slots]
        is_match = candidates == pending
        same_hash = np.flatnonzero(~is_match & (hashes[candidates] == hashes[pending]))
        is_match[same_hash] = pc.equal(
            texts.take(candidates[same_hash]), texts.take(pending[same_hash])
        )
        representatives[pending[is_match]] = candidates[is_match]
        pending = pending[~is_match]
        slots = (slots[~is_match] + 1) % len(table)
    return representatives


def _deduplicate_records(records: pa.Table) -> pa.Table:
    """Map each record to its ``keeper``, the duplicate with the largest id. Only keepers retain their document."""
    row_indices = np.arange(records.num_rows)
    texts = pc.struct_field(records["document"], "text").fill_null("").combine_chunks()
    groups = find_representatives(texts, records["hash"].to_numpy())
    sort_order = pc.sort_indices(
        records, [("doc_id", "descending"), ("record", "ascending")]
    ).to_numpy()
    _, first_in_group = np.unique(groups[sort_order], return_index=True)
    keeper_by_group = np.zeros_like(row_indices)
    group_sizes = np.zeros_like(row_indices)
    keeper_by_group[groups[sort_order[first_in_group]]] = sort_order[first_in_group]
    np.add.at(group_sizes, groups, records["group_size"].to_numpy())
    keeper_indices = keeper_by_group[groups]
    return pa.table(
        {
            name: records[name]
            for name in ("record", "doc_id", "text_sha256", "hash", "weight")
        }
        | {
            "keeper": records["record"].take(keeper_indices),
            "keep_id": records["doc_id"].take(keeper_indices),
            "group_size": group_sizes[groups],
            "document": records["document"].take(
                pa.array(row_indices, mask=keeper_indices != row_indices)
            ),
        }
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _deduplicate_records(pa.table(batch)).to_batches()


def _deduplicate_groups(groups: GroupedData, schema: StructType) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)
    return groups.applyInArrow(
        lambda records: _deduplicate_records(records)
        .select(arrow_schema.names)
        .cast(arrow_schema),
        schema,
    )


def _build_records(documents: DataFrame, bucket_bytes: int) -> DataFrame:
    """Build one record per row, initialized as its own keeper.

    Weights are capped at a quarter of a bucket, so duplicates of any size can land in the same slice.
    """
    text = coalesce("document.text", lit(""))
    indexed_df = documents.select(
        monotonically_increasing_id().alias("record"), struct("*").alias("document")
    )
    return indexed_df.select(
        "record",
        "document.doc_id",
        sha2(text, 256).alias("text_sha256"),
        xxhash64(text).alias("hash"),
        least(
            octet_length(text).cast("long") + RECORD_BYTES, lit(bucket_bytes // 4)
        ).alias("weight"),
        col("record").alias("keeper"),
        col("document.doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        "document",
    )


def _partition_recursively(
    documents: DataFrame, bucket_bytes: int
) -> Iterator[tuple[DataFrame, GroupedData]]:
    """Yield each recursion level's spilled records and the buckets of their keepers that fit in memory."""
    records_df = _build_records(documents, bucket_bytes)
    schema = records_df.schema.toNullable()
    n_tasks = shuffle_partitions(records_df)
    deduped_df = map_batches(records_df, _deduplicate_batches, schema)
    for depth in itertools.count():
        spill_df = materialize(deduped_df)
        keepers_df = spill_df.where(col("record") == col("keeper"))
        # Target a 50% load factor for buckets and slices, so that few overflow by chance.
        required_buckets = F.sum("weight") * 2 / bucket_bytes
        n_buckets = n_tasks * math.ceil(
            (keepers_df.agg(required_buckets).first()[0] or 1) / n_tasks
        )
        keepers_df = keepers_df.withColumn(
            "bucket", pmod(xxhash64("text_sha256", lit(depth)), n_buckets).cast("int")
        )
        slice_counts_df = keepers_df.groupBy("bucket").agg(
            ceil(required_buckets).alias("n_slices")
        )
        oversized_df = materialize(slice_counts_df.where(col("n_slices") > 2))
        all_fit = oversized_df.isEmpty()
        within_limit_df = (
            keepers_df
            if all_fit
            else keepers_df.join(oversized_df, "bucket", "left_anti")
        )
        # Assign buckets round-robin so every task gets the same number, which rehashing would not guarantee.
        yield spill_df, within_limit_df.repartitionById(n_tasks, "bucket").groupBy(
            "bucket"
        )
        if all_fit:
            return
        salted_df = lookup_join(keepers_df, oversized_df, "bucket").withColumn(
            "slice", pmod(xxhash64("record"), "n_slices")
        )
        deduped_df = _deduplicate_groups(salted_df.groupBy("bucket", "slice"), schema)


def exact_duplicate_groups(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the partition key ``text_sha256`` for every row.

    Rows with identical texts form a group, and null and empty texts share one group. Exactly one row per group is
    kept: the one with the largest id, ``keep_id``. Null ids sort lowest, and repeated rows are counted individually.
    """
    results_df = None
    for spill_df, buckets in reversed(
        list(_partition_recursively(select_texts(documents), bucket_bytes))
    ):
        resolved_df = _deduplicate_groups(
            buckets, spill_df.select(DEDUP_RESULT_COLUMNS).schema
        )
        if results_df is not None:
            resolved_df = resolved_df.union(results_df.select(DEDUP_RESULT_COLUMNS))
        members_df = spill_df.select(
            "record", "doc_id", "text_sha256", col("keeper").alias("delegate")
        )
        results_df = lookup_join(
            members_df, resolved_df.withColumnRenamed("record", "delegate"), "delegate"
        )
    is_kept = col("record") == col("keeper")
    return results_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows that ``exact_duplicate_groups`` keeps, with all columns unchanged.

    Rows come directly from the per-bucket hash tables, without a join back to the input.
    """
    level_dfs = (
        _deduplicate_groups(buckets, spill_df.schema)
        for spill_df, buckets in _partition_recursively(documents, bucket_bytes)
    )
    return (
        reduce(DataFrame.union, level_dfs)
        .where(col("record") == col("keeper"))
        .select("document.*")
    )
