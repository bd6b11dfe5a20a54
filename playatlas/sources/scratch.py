"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playatlas.sources.filesystem import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str], ManagedFolder] = {}
_temporary_folders: ContextVar[list[ManagedFolder]] = ContextVar("temporary_folders")


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="playatlas-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. A checkpoint directory is required except in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{_local_temp_folder().name}"


def _root(spark: SparkSession) -> ManagedFolder:
    parent = shared_folder(spark)
    return _scratch_roots.setdefault(
        (spark.sparkContext.applicationId, parent),
        ManagedFolder(spark, parent, "playatlas"),
    )


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a new scratch folder for a trial run that doesn't specify one."""
    return out_dir or ManagedFolder(spark, _root(spark).path, "output").path


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch space. DataFrames previously returned by jobs may become unreadable."""
    for (application_id, _), root in list(_scratch_roots.items()):
        if application_id == spark.sparkContext.applicationId:
            root.discard()


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the snapshots that this thread created inside the block."""
    folders: list[ManagedFolder] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            folder.discard()


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame materialized in scratch space, and the folder to discard once it is no longer needed."""

    rows: DataFrame
    folder: ManagedFolder


def snapshot(rows: DataFrame, lasting: bool = False) -> Snapshot:
    """Materialize ``rows`` as Parquet and return a snapshot that reads from the written copy.

    This truncates lineage like ``checkpoint()``. Parquet also gives the planner the actual data size instead of
    an estimate and enables column pruning downstream. A ``lasting`` snapshot is kept when the enclosing
    ``temporary_scratch`` block exits.
    """
    spark = rows.sparkSession
    folder = ManagedFolder(spark, _root(spark).path, "snapshot")
    if not lasting:
        _temporary_folders.get([]).append(folder)
    rows.write.parquet(folder.path)
    return Snapshot(spark.read.schema(rows.schema).parquet(folder.path), folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Return a materialized copy of ``rows``, valid until ``temporary_scratch`` exits or scratch space is cleared."""
    return snapshot(rows).rows
