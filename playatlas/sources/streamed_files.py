"""Streaming I/O in tasks, for files too large for a single row or that need names Spark's writers can't produce.

Tasks access files through PyArrow, which supports local and mounted folders, HDFS and common object stores.
"""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle these functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A failed crawl writes its partial array, this separator and its cursor to a file with this name suffix.
CURSOR_SEPARATOR = "\n\n"
FAILED_ENDING = "-failed.json"

# Maximum size of a Spark string, in bytes.
LARGEST_BODY = 2**31 - 1024

PIECE = pa.schema(
    {
        "path": pa.string(),
        "piece_no": pa.int32(),
        "array": pa.binary(),
        "ending": pa.binary(),
    }
)
BODY = pa.schema({"path": pa.string(), "content": pa.binary()})


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a file system and path. Spark leaves spaces unescaped, but PyArrow needs them URL-encoded."""
    return FileSystem.from_uri(
        quote(uri, safe="/:@") if urlsplit(uri).scheme else posixpath.abspath(uri)
    )


@contextmanager
def written_whole(filesystem: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file and rename it to ``path`` on success, so task failures and retries are safe."""
    folder, name = posixpath.split(path)
    temp_path = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}")
    with filesystem.open_output_stream(temp_path) as file:
        yield file
    filesystem.move(temp_path, path)


def write_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write the ``text`` of consecutive rows with the same ``file_name`` to one file. Return no rows."""
    filesystem, root = resolve_uri(folder)
    rows = (
        row
        for batch in batches
        for row in zip(batch["file_name"].to_pylist(), batch["text"])
    )
    for name, file_rows in groupby(rows, key=lambda row: row[0]):
        with written_whole(filesystem, posixpath.join(root, name)) as file:
            for _, text in file_rows:
                file.write(text.as_buffer())
    return iter(())


def _open_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield each row's ``path`` and an open file, reading from the ``content`` column instead if present."""
    for batch in batches:
        for row_index, uri in enumerate(batch["path"].to_pylist()):
            if "content" in batch.column_names:
                yield uri, pa.BufferReader(batch["content"][row_index].as_buffer())
                continue
            filesystem, path = resolve_uri(uri)
            with filesystem.open_input_file(path) as file:
                yield uri, file


def _read_cursor_suffix(uri: str, file: pa.NativeFile, block_bytes: int) -> bytes:
    """Return the last separator and trailing cursor of a failed crawl's file, or empty bytes for other files."""
    separator = CURSOR_SEPARATOR.encode()
    if uri.endswith(FAILED_ENDING):
        for start in reversed(
            range(max(file.size() - LARGEST_BODY, 0), file.size(), block_bytes)
        ):
            offset = file.read_at(block_bytes + len(separator) - 1, start).rfind(
                separator
            )
            if offset >= 0:
                return file.read_at(file.size() - start - offset, start + offset)
    return b""


def _split_json_array(
    file: pa.NativeFile, size: int, block_bytes: int
) -> Iterator[bytes | None]:
    """Split a JSON array at the last top-level comma in each block, yielding each chunk as a standalone array.

    Only quotes and brackets are tracked, so formatting doesn't matter. Validation is left to the parser.
    If a chunk reaches the size limit without a top-level comma, yield None and stop.
    """
    buffer = bytearray()
    quote_count = 0
    depth = 0
    pending_escape = b""
    for start in range(0, size, block_bytes):
        block = file.read_at(min(block_bytes, size - start), start)
        masked_block = re.sub(rb"(?s)\\.", b"__", pending_escape + block)[
            len(pending_escape) :
        ]
        data = np.frombuffer(masked_block, np.uint8)
        quote_counts = quote_count + np.cumsum(data == ord('"'))
        data = np.where(quote_counts % 2, 0, data)
        depths = (
            depth
            + np.cumsum(np.isin(data, list(b"[{")))
            - np.cumsum(np.isin(data, list(b"]}")))
        )
        quote_count = quote_counts[-1]
        depth = depths[-1]
        pending_escape = b"\\" * masked_block.endswith(b"\\")
        for comma_index in np.flatnonzero((data == ord(",")) & (depths == 1))[-1:]:
            yield bytes(buffer + block[:comma_index] + b"]")
            buffer = bytearray(b"[")
            block = block[comma_index + 1 :]
        buffer += block
        if len(buffer) + block_bytes > LARGEST_BODY:
            yield None
            return
    yield bytes(buffer)


def read_pieces(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each file as numbered chunks, each with a slice of the ``array`` and the cursor suffix as ``ending``."""
    for uri, file in _open_files(batches):
        cursor_suffix = _read_cursor_suffix(uri, file, block_bytes)
        for chunk_index, chunk in enumerate(
            _split_json_array(file, file.size() - len(cursor_suffix), block_bytes)
        ):
            yield pa.record_batch(
                [[uri], [chunk_index], [chunk], [cursor_suffix]], PIECE
            )


def read_damaged(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each file's ``content``. If it is too large for a row, use the cursor suffix, or null if there is none."""
    for uri, file in _open_files(batches):
        content = (
            file.read()
            if file.size() <= LARGEST_BODY
            else _read_cursor_suffix(uri, file, block_bytes) or None
        )
        yield pa.record_batch([[uri], [content]], BODY)
