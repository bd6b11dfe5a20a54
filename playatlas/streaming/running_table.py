"""The sink for streaming jobs: a table to which each micro-batch adds a partial result exactly once."""

import posixpath
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, substring_index
from pyspark.sql.types import StructType

from playatlas.sources.filesystem import ManagedFolder
from playatlas.sources.scratch import temporary_scratch
from playatlas.sources.tables import Table, Version

FILES_PER_BATCH = 10_000

# Batch id reserved for a table's initial load.
INITIAL_BATCH_ID = -1

# Number of similarly sized pending parts that triggers a compaction.
FAN_IN = 4

MergeFunction = Callable[[DataFrame], DataFrame]


class RunningTable:
    """A table that combines rows with equal ``keys`` using an associative and commutative ``merge_fn``.

    Write cost scales with the batch, not the table: each batch is written as a *pending* part, and pending parts use
    size-tiered compaction. ``read`` merges them on read. ``settle`` compacts them into the base table once they have
    grown as large as it, and whenever a stream stops. Reading the base table directly therefore always returns merged
    rows, as of the last ``settle``.

    The batch id is committed atomically with the batch's rows, so batches replayed by Spark can be detected.
    """

    def __init__(self, table: Table, keys: Sequence[str], merge_fn: MergeFunction):
        self.table = table
        self._keys = list(keys)
        self._merge = merge_fn
        self._own_parts: list[ManagedFolder] = []

    @property
    def checkpoint(self) -> str:
        """The checkpoint location, inside the table directory because batch ids tie the checkpoint to the table."""
        return posixpath.join(self.table.location, "_checkpoint")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        notes = self.table.current().notes
        return "batch_id" in notes and notes["batch_id"] >= batch_id

    def _write(self, df: DataFrame) -> tuple[str, int]:
        """Write a part, sorted by key for Parquet data skipping on lookups, and return its name and row count."""
        self._own_parts.append(
            self.table.write_part(df.sortWithinPartitions(self._keys))
        )
        name = self._own_parts[-1].name
        return name, self.table.read_parts([name], df.schema).count()

    def _tidy(self, version: Version) -> None:
        """Delete this run's parts that compaction has superseded. Readers have had a one-batch grace period."""
        referenced = self.table.folders_of(version)
        for part in self._own_parts:
            if part.name not in referenced:
                part.discard()
        self._own_parts = [part for part in self._own_parts if part.name in referenced]

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch's rows by key and commit them. This is a no-op if the batch is already committed."""
        if self.has(batch_id):
            return
        version = self.table.current()
        merged_df = self._merge(df)
        self._tidy(version)
        pending = [*version.notes.get("pending", {}).items(), self._write(merged_df)]
        while len(pending) >= FAN_IN and pending[-FAN_IN][1] <= sum(
            size for _, size in pending[1 - FAN_IN :]
        ):
            tier_df = self.table.read_parts(
                [name for name, _ in pending[-FAN_IN:]], merged_df.schema
            )
            pending[-FAN_IN:] = [self._write(self._merge(tier_df))]
        n_rows = version.notes.get("n_rows", 0)
        self.table.commit(
            version,
            version.parts,
            merged_df.schema,
            batch_id=batch_id,
            n_rows=n_rows,
            pending=dict(pending),
        )
        if sum(size for _, size in pending) >= n_rows:
            self.settle()

    def _untouched_files(
        self, existing_df: DataFrame, incoming_df: DataFrame, n_incoming: int
    ) -> dict[str, int]:
        """Return the row counts of files that need no rewrite, keyed by their last two path components.

        A file must be rewritten if it shares a key with the incoming rows. Files that are not much larger than the
        incoming data are also rewritten, to prevent small files from accumulating.
        """
        incoming_keys = (
            incoming_df.select(self._keys).distinct().withColumn("arrived", lit(True))
        )
        file_keys = existing_df.select(
            *self._keys, substring_index("_metadata.file_path", "/", -2).alias("file")
        )
        stats = (
            file_keys.join(incoming_keys, self._keys, "left")
            .groupBy("file")
            .agg(count("arrived"), count("*"))
        )
        return {
            file: size
            for file, n_matched, size in stats.collect()
            if not n_matched and size > FAN_IN * n_incoming
        }

    def settle(self) -> None:
        """Compact pending parts into the base table. Files are range-partitioned by key, so few need rewriting."""
        version = self.table.current()
        pending = version.notes.get("pending")
        if not pending:
            return
        schema = StructType.fromJson(version.schema)
        parts = list(pending)
        n_rows = sum(pending.values())
        if version.parts or len(parts) > 1:
            existing_df = self.table.read(version)
            untouched_files = self._untouched_files(
                existing_df, self.table.read_parts(parts, schema), n_rows
            )
            paths = {
                "/".join(uri.split("/")[-2:]): unquote(uri)
                for uri in existing_df.inputFiles()
            }
            untouched_paths = [paths.pop(file) for file in untouched_files]
            merged_df = self._merge(
                self.table.read_parts([*paths.values(), *parts], schema)
            )
            name, n_written = self._write(merged_df.repartitionByRange(*self._keys))
            parts = [*untouched_paths, name]
            n_rows = sum(untouched_files.values()) + n_written
        self.table.commit(
            version, parts, schema, batch_id=version.notes["batch_id"], n_rows=n_rows
        )

    def unmerged(self, version: Version | None = None) -> DataFrame:
        """Read the base and pending rows without merging them."""
        version = version or self.table.current()
        base_df = self.table.read(version)
        return self.table.read_parts(
            [*version.parts, *version.notes.get("pending", ())], base_df.schema
        )

    def read(self) -> DataFrame:
        """Read the merged table as of the last committed batch."""
        version = self.table.current()
        return (
            self._merge(self.unmerged(version))
            if version.notes.get("pending")
            else self.table.read(version)
        )


def run_stream(
    stream_df: DataFrame,
    sink: RunningTable,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> None:
    """Run ``process_batch`` on each micro-batch, then compact ``sink``. Each batch must commit to ``sink`` last."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch():
            process_batch(batch_df, batch_id)

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", sink.checkpoint)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(process_with_cleanup)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not sink.table.exists():
        process_with_cleanup(
            stream_df.sparkSession.createDataFrame([], stream_df.schema),
            INITIAL_BATCH_ID,
        )
    sink.settle()


def run_aggregation(
    aggregated_df: DataFrame, sink: RunningTable, interval: str | None
) -> None:
    """Run a stateful aggregation in update mode, writing each row with the ``batch_id`` that updated it."""

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        if sink.has(batch_id):
            # Spark only commits a batch's state when its rows are consumed, and requires this for replays too.
            updates_df.write.format("noop").mode("append").save()
        sink.add(
            updates_df.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )

    run_stream(aggregated_df, sink, process_batch, interval, "update")
