"""Brandes' forward and backward passes on a partitioned graph. Each hop is one shuffle of messages between blocks."""

import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from playatlas.graph import block_steps
from playatlas.graph.blocks import BlockPartitioning
from playatlas.graph.network import STEPS_PER_CHECKPOINT
from playatlas.graph.paths import SearchResult
from playatlas.sources.scratch import materialize, snapshot, temporary_scratch

# Limits per-task memory and the amount of BFS level data on disk at any one time.
SEARCHES_PER_SWEEP = 4 * block_steps.WAVE_SIZE

PARCELS = from_arrow_schema(block_steps.MESSAGE_SCHEMA)


class BlockedMultiSourceBFS:
    """Multi-source BFS in which each task loads only its own block of the graph."""

    def __init__(self, blocks: BlockPartitioning):
        self._blocks = blocks
        self._arcs = materialize(
            self._by_block(blocks.arcs).applyInArrow(block_steps.pack_arcs, PARCELS)
        )

    def _by_block(self, df: DataFrame) -> GroupedData:
        return self._blocks.deal(df).groupBy("block")

    def _step(
        self, messages: DataFrame, step: Callable[[pa.Table, int], pa.Table], hops: int
    ) -> DataFrame:
        return self._by_block(messages.union(self._arcs)).applyInArrow(
            lambda table: step(table, hops), PARCELS
        )

    def _outward(self, origins: DataFrame) -> SearchResult:
        messages = (
            self._by_block(self._arcs)
            .cogroup(self._by_block(origins))
            .applyInArrow(block_steps.start, PARCELS)
        )
        snapshots = []
        for start_depth in itertools.count(0, STEPS_PER_CHECKPOINT):
            for hops in range(start_depth + 1, start_depth + STEPS_PER_CHECKPOINT + 1):
                messages = self._step(messages, block_steps.advance, hops)
            messages = materialize(messages)
            snapshots.append(messages.where(col("source") == col("block")))
            depth = messages.agg(F.max("hops")).first()[0]
            if depth < start_depth + STEPS_PER_CHECKPOINT:
                return SearchResult(depth, snapshots)
            messages = messages.where(col("hops") >= depth - 1)

    def _back(self, search: SearchResult) -> DataFrame:
        messages, previous_checkpoint = None, None
        for hops in range(search.depth, 0, -1):
            level = search.level(hops)
            messages = self._step(
                level if messages is None else messages.union(level),
                block_steps.pass_credit_back,
                hops,
            )
            if hops % (2 * STEPS_PER_CHECKPOINT) == 0:
                checkpoint = snapshot(messages)
                if previous_checkpoint:
                    previous_checkpoint.folder.discard()
                previous_checkpoint = checkpoint
                messages = checkpoint.rows
        sums = messages.mapInArrow(
            block_steps.unpack_sums, "node bigint, total double, squares double"
        )
        return sums.join(self._blocks.nodes, "node").select(
            col("id").alias("node"), "total", "squares"
        )

    def dependencies(self, origins: DataFrame) -> Iterator[DataFrame]:
        """Yield each ``node``'s dependency sum (``total``) and sum of ``squares``, one DataFrame per batch of origins.

        ``search`` is an origin's zero-based index within its component. Searches in different components never overlap.
        """
        indexed = origins.join(self._blocks.nodes, col("origin") == col("id")).select(
            "block", "node", "search"
        )
        for offset in range(
            0, origins.agg(F.max("search") + 1).first()[0] or 0, SEARCHES_PER_SWEEP
        ):
            renumbered = indexed.withColumn("search", col("search") - offset)
            with temporary_scratch():
                search = self._outward(
                    renumbered.where(col("search").between(0, SEARCHES_PER_SWEEP - 1))
                )
                sums = snapshot(self._back(search), lasting=True)
            yield sums.rows
