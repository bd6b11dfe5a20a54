"""Token shards on disk: their layout, what tasks do to write them, and a reader for trainers that needs no session.

All documents, each followed by an end token, form one stream, which is cut into *sequences* of equal length. A keyed
permutation gives each sequence its *slot* in training order. A shard holds a range of slots back to back as raw
little-endian ids, so a slot's file and offset follow by arithmetic.
"""

import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa

from playatlas.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    run_start_mask,
    align_batches_to_groups,
)
from playatlas.llm.feistel import FeistelPermutation
from playatlas.sources.streamed_files import resolve_uri, written_whole

LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class ShardLayout:
    """All that a reader must know. ``corpus_digest`` tells whether two runs were given the same tokens."""

    sequence_length: int
    sequences_per_shard: int
    key: int
    dtype: str
    end_token: int
    n_tokens: int
    corpus_digest: int

    @property
    def n_sequences(self) -> int:
        """The number of sequences. The last one of the stream is filled up with end tokens."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shards. Only the last can be shorter than the others."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The bytes of one sequence."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        """From a sequence's number in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)


def shard_name(shard: int) -> str:
    """The name of a shard's file."""
    return f"shard-{shard:08d}.bin"


def split_into_fragments(
    tokens: np.ndarray, start: int, layout: ShardLayout
) -> pa.RecordBatch:
    """Cut the stream's tokens from ``start`` on where sequences end: ``(slot, at, tokens)``, ``at`` within the slot."""
    length = layout.sequence_length
    if start + len(tokens) == layout.n_tokens:
        tokens = np.append(
            tokens, np.full(-layout.n_tokens % length, layout.end_token, tokens.dtype)
        )
    end = start + len(tokens)
    sequences = np.arange(start // length, -(-end // length))
    firsts = np.maximum(sequences * length, start)
    fragments = to_binary_array(tokens, np.append(firsts, end) - start)
    return pa.record_batch(
        {
            "slot": layout.permutation.forward(sequences),
            "at": firsts % length,
            "tokens": fragments,
        }
    )


def _assemble_sequences(
    batches: Iterable[pa.RecordBatch], layout: ShardLayout
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Join sorted fragments into stretches of whole sequences: the shard, their slots, and a row of bytes for each."""
    for fragments in align_batches_to_groups(batches, "slot"):
        slots = np.unique(fragments["slot"].to_numpy())
        sequences = to_byte_buffer(fragments["tokens"])[0].reshape(
            len(slots), layout.stride
        )
        shards = slots // layout.sequences_per_shard
        firsts = np.flatnonzero(run_start_mask(shards))
        yield from zip(
            shards[firsts].tolist(),
            np.split(slots, firsts[1:]),
            np.split(sequences, firsts[1:]),
        )


def write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Stream sorted fragments into their shards, and give an index row for each sequence.

    A shard gets its name only when it is whole. Attempts of the same task write the same bytes, so any of them may win.
    """
    filesystem, root = resolve_uri(folder)
    for shard, stretches in groupby(
        _assemble_sequences(batches, layout), key=lambda stretch: stretch[0]
    ):
        with written_whole(filesystem, posixpath.join(root, shard_name(shard))) as file:
            for _, slots, sequences in stretches:
                file.write(sequences.ravel())
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "sequence_no": layout.permutation.backward(slots),
                        "file_name": pa.repeat(shard_name(shard), len(slots)),
                        "byte_offset": slots
                        % layout.sequences_per_shard
                        * layout.stride,
                        "crc32": pa.array(map(zlib.crc32, sequences), pa.int64()),
                    }
                )


class ShardReader:
    """Reads the shards in a folder, which is named as it was for writing."""

    def __init__(self, folder: str):
        self._filesystem, self._root = resolve_uri(folder)
        with self._filesystem.open_input_stream(
            posixpath.join(self._root, LAYOUT_FILE)
        ) as file:
            self.layout = ShardLayout(**json.loads(file.read()))

    def sequences(self, start: int = 0) -> Iterator[np.ndarray]:
        """The sequences in training order from slot ``start`` on. To resume, pass the number already consumed."""
        layout = self.layout
        first_shard, skipped = divmod(start, layout.sequences_per_shard)
        for shard in range(first_shard, layout.n_shards):
            with self._filesystem.open_input_file(
                posixpath.join(self._root, shard_name(shard))
            ) as file:
                file.seek(skipped * layout.stride if shard == first_shard else 0)
                while sequence := file.read(layout.stride):
                    yield np.frombuffer(sequence, layout.dtype)
