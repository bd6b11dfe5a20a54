"""Write a corpus as token shards in training order. See ``shard_files`` for the file format."""

import json
import math
import posixpath
from collections.abc import Iterator, Mapping
from dataclasses import asdict
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.types import StructType

from playatlas.llm.batches import rebatch_by_bytes
from playatlas.llm.bpe import BLOCK_BYTES, Vocabulary, encode_texts
from playatlas.llm.corpus import map_batches, select_texts
from playatlas.llm.shard_files import (
    LAYOUT_FILE,
    ShardLayout,
    split_into_fragments,
    write_shards,
)
from playatlas.operators.joins import shuffle_partitions
from playatlas.session import temporary_settings
from playatlas.sources import filesystem
from playatlas.sources.scratch import materialize, temporary_scratch
from playatlas.sources.tables import Table

# Maximum number of write waves. Only one wave's shuffle data is on disk, and an interruption loses only that wave.
MAX_WAVES = 4

# Make Spark delete an action's shuffle files when it finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

RUN_SCHEMA = "part int, start long, n_tokens long, digest long, tokens binary"
INDEX_SCHEMA = (
    "slot long, sequence_no long, file_name string, byte_offset long, crc32 long"
)

DIGEST_MODULUS = 2**63


def _encode_runs(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_token: int,
    dtype: str,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run of documents, with its compressed tokens and ``start`` offset in partition ``part``."""
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    start = 0
    for chunk in rebatch_by_bytes(batches, BLOCK_BYTES):
        tokens, offsets = encode_texts(vocabulary, chunk["text"])
        seeds = chunk["doc_id"].fill_null(0).to_numpy().astype(np.uint64).tolist()
        digest = (
            sum(map(xxhash.xxh64_intdigest, np.split(tokens, offsets[1:-1]), seeds))
            % DIGEST_MODULUS
        )
        run = np.insert(tokens.astype(dtype), offsets[1:], end_token)
        row = {
            "start": start,
            "n_tokens": len(run),
            "digest": digest,
            "tokens": zstandard.compress(run),
        }
        yield pa.record_batch(
            {"part": partition_id} | {name: [value] for name, value in row.items()}
        )
        start += len(run)


def _split_runs(
    batches: Iterator[pa.RecordBatch],
    part_starts: Mapping[int, int],
    layout: ShardLayout,
    shards: range,
) -> Iterator[pa.RecordBatch]:
    """Split token runs into fragments and yield those that belong to the given shards."""
    for batch in batches:
        for partition_id, start, compressed in zip(
            batch["part"].to_pylist(), batch["start"].to_pylist(), batch["tokens"]
        ):
            tokens = np.frombuffer(
                zstandard.decompress(compressed.as_buffer()), layout.dtype
            )
            fragments = split_into_fragments(
                tokens, part_starts[partition_id] + start, layout
            )
            shard_ids = fragments["slot"].to_numpy() // layout.sequences_per_shard
            yield fragments.filter(
                (shard_ids >= shards.start) & (shard_ids < shards.stop)
            )


def _ensure_layout_file(spark: SparkSession, folder: str, layout: ShardLayout) -> None:
    """Write the layout file if it is missing. Raise ``FileExistsError`` if an existing one doesn't match."""
    path = posixpath.join(folder, LAYOUT_FILE)
    if not filesystem.exists(spark, path):
        filesystem.create_text(spark, path, json.dumps(asdict(layout), indent=2))
    elif json.loads(filesystem.read_text(spark, path)) != asdict(layout):
        raise FileExistsError(
            f"{folder} holds the shards of another corpus, or of other settings"
        )


def write_token_shards(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    key: int = 0,
    end_token: str = "<|endoftext|>",
) -> DataFrame:
    """Write the shards to a folder that executors can access through PyArrow, and return their index.

    The index is also stored in the folder as the table ``index``. It has one row per sequence: its ``slot``, its
    ``sequence_no`` in the stream, and the ``file_name``, ``byte_offset`` and ``crc32`` of its bytes.

    Documents are ordered by ``doc_id`` (nulls first), then by text hash, so the output is independent of partitioning.
    No rows are dropped: an empty or null text produces just an end token, and duplicate rows are all written.
    A rerun resumes an interrupted write. A folder with shards from a different corpus or settings is rejected.
    """
    spark = documents.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    encoding = {
        "dtype": "<u2" if len(vocabulary) <= 1 << 16 else "<u4",
        "end_token": vocabulary.special_ids[end_token],
    }
    with temporary_scratch(), temporary_settings(spark, SHUFFLE_CLEANUP_CONF):
        ordered = select_texts(documents).orderBy("doc_id", xxhash64("text"))
        runs = materialize(
            map_batches(
                ordered,
                partial(_encode_runs, vocabulary=vocabulary, **encoding),
                RUN_SCHEMA,
            )
        )
        totals = F.sum("n_tokens").alias("n_tokens"), F.sum(
            col("digest").cast("decimal(19)")
        ).alias("digest")
        partition_stats = sorted(runs.groupBy("part").agg(*totals).collect())
        *starts, n_tokens = accumulate(
            (row.n_tokens for row in partition_stats), initial=0
        )
        part_starts = {row.part: start for row, start in zip(partition_stats, starts)}
        digest = sum(int(row.digest) for row in partition_stats) % DIGEST_MODULUS
        layout = ShardLayout(
            sequence_length,
            sequences_per_shard,
            key,
            n_tokens=n_tokens,
            corpus_digest=digest,
            **encoding,
        )
        _ensure_layout_file(spark, folder, layout)

        index = Table(spark, folder, "index")
        if not index.exists():
            index.adopt([], StructType.fromDDL(INDEX_SCHEMA))
        # Size waves to use all cores, capped at half the shards so that an interruption doesn't lose all the work.
        min_wave_size = min(
            spark.sparkContext.defaultParallelism, math.ceil(layout.n_shards / 2)
        )
        wave_size = max(math.ceil(layout.n_shards / MAX_WAVES), min_wave_size, 1)
        for first_shard in range(
            index.current().notes.get("shards_done", 0), layout.n_shards, wave_size
        ):
            shards = range(first_shard, min(first_shard + wave_size, layout.n_shards))
            split_runs = partial(
                _split_runs, part_starts=part_starts, layout=layout, shards=shards
            )
            # Slots are uniformly distributed, so range partition boundaries are known without sampling.
            n_partitions = min(len(shards), shuffle_partitions(runs))
            partition_id = expr(
                f"int((slot div {sequences_per_shard} - {first_shard}) * {n_partitions} div {len(shards)})"
            )
            fragments = map_batches(
                runs, split_runs, "slot long, at long, tokens binary"
            )
            sorted_fragments = fragments.repartitionById(
                n_partitions, partition_id
            ).sortWithinPartitions("slot", "at")
            index_rows = map_batches(
                sorted_fragments,
                partial(write_shards, folder=folder, layout=layout),
                INDEX_SCHEMA,
            )
            index.append(index_rows, shards_done=shards.stop)
    return index.read()
