"""Versioned tables with atomic commits, so that a job can be interrupted at any point and safely rerun.

Rows are always written to a new directory, called a *part*. They become visible once a small numbered manifest
lists that part, so readers always see a consistent snapshot and nothing is overwritten in place.
A table supports one writer at a time.
"""

import json
import logging
import posixpath
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playatlas.sources import filesystem
from playatlas.sources.filesystem import ManagedFolder

log = logging.getLogger(__name__)

MANIFEST_DIR = "_versions"


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``notes`` holds the writer's progress metadata, such as a streaming batch id."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    schema: dict[str, Any] | None = None
    notes: dict[str, Any] = field(default_factory=dict)


class RowCountMismatch(RuntimeError):
    """Raised when a copy's row count differs from that of the staged data it was written from."""


class Table:
    """A handle to the table at ``location``, which may not exist yet."""

    def __init__(self, spark: SparkSession, *location: str):
        self.spark = spark
        self.location = filesystem.qualify_path(spark, posixpath.join(*location))

    def _manifest(self, version_number: int) -> str:
        return posixpath.join(
            self.location, MANIFEST_DIR, f"{version_number:010d}.json"
        )

    def _lacks(self, version_number: int) -> bool:
        return not filesystem.exists(self.spark, self._manifest(version_number))

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return not self._lacks(1)

    def current(self) -> Version:
        """Return the latest version, or version 0 if nothing has been committed.

        Version numbers are contiguous, so a binary search avoids listing a streaming table's long manifest history.
        """
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._lacks
            )
            - 1
        )
        return (
            Version(
                **json.loads(filesystem.read_text(self.spark, self._manifest(latest)))
            )
            if latest
            else Version()
        )

    def paths(self, parts: Sequence[str] | None = None) -> list[str]:
        """Return the full paths of ``parts`` (default: the current parts), suitable for passing to external tools."""
        parts = self.current().parts if parts is None else parts
        return [
            part if "/" in part else posixpath.join(self.location, part)
            for part in parts
        ]

    def folders_of(self, version: Version) -> set[str]:
        """Return the directory names referenced by a version's committed and pending parts, including their parents."""
        parts = [*version.parts, *version.notes.get("pending", ())]
        return {name for part in parts for name in part.split("/")[-2:]}

    def unused_paths(self) -> list[str]:
        """List directories orphaned by older versions and interrupted runs. Cleanup is up to the table's owner."""
        referenced = self.folders_of(self.current())
        names = filesystem.list_names(self.spark, self.location)
        return self.paths(
            [
                name
                for name in names
                if name.startswith(("rows-", "stage-")) and name not in referenced
            ]
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table at ``version`` (default: the latest)."""
        version = version or self.current()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.location}")
        return self.read_parts(version.parts, StructType.fromJson(version.schema))

    def read_parts(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given parts, whether or not they are committed."""
        return self.spark.read.schema(schema).parquet(*self.paths(parts))

    def write_part(self, df: DataFrame, prefix: str = "rows") -> ManagedFolder:
        """Write ``df`` to a new part, which is not visible to readers until it is committed."""
        part = ManagedFolder(self.spark, self.location, prefix)
        df.write.parquet(part.path)
        return part

    def commit(
        self,
        base_version: Version,
        parts: Sequence[str],
        schema: StructType,
        **notes: Any,
    ) -> None:
        """Commit ``parts`` as the table's contents. Fails if another writer has committed since ``base_version``."""
        version = Version(
            base_version.number + 1, list(parts), schema.jsonValue(), notes
        )
        filesystem.create_text(
            self.spark, self._manifest(version.number), json.dumps(asdict(version))
        )
        log.info(
            "%s is at version %d: %s",
            self.location,
            version.number,
            ", ".join(parts) or "no rows",
        )

    def adopt(self, paths: Sequence[str], schema: StructType) -> None:
        """Initialize the table from existing files without copying them. The files are treated as read-only."""
        self.commit(
            Version(),
            [filesystem.qualify_path(self.spark, path) for path in paths],
            schema,
        )

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Replace the table's contents with ``df``, which may be derived from it, and return the written rows."""
        base_version = self.current()
        part = self.write_part(df)
        self.commit(base_version, [part.name], df.schema, **notes)
        return self.read_parts([part.name], df.schema)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append ``df`` without rewriting existing rows. An empty append to an existing table is a no-op."""
        base_version = self.current()
        part = self.write_part(df)
        if base_version.number and self.read_parts([part.name], df.schema).isEmpty():
            part.discard()
        else:
            self.commit(
                base_version, [*base_version.parts, part.name], df.schema, **notes
            )


def publish_with_count_check(
    df: DataFrame, table: Table, sort_by: Sequence[str], **notes: Any
) -> tuple[int, int]:
    """Replace a table via a staging directory and return the staged and published row counts.

    Staging persists an expensive result before any later step can fail. The table is written from the staged
    data, with each file sorted so that lookups can use Parquet statistics. If the counts differ, the staged data
    is retained and readers continue to see the previous version.
    """
    base_version = table.current()
    stage_part = table.write_part(df, "stage")
    staged_df = table.read_parts([stage_part.name], df.schema)
    target_part = table.write_part(staged_df.sortWithinPartitions(*sort_by))
    stage_count = staged_df.count()
    target_count = table.read_parts([target_part.name], df.schema).count()
    if stage_count != target_count:
        raise RowCountMismatch(
            f"{stage_part.path} has {stage_count} rows, but {target_part.path} has {target_count}"
        )
    table.commit(base_version, [target_part.name], df.schema, **notes)
    stage_part.discard()
    return stage_count, target_count
