"""Per-block supersteps for multi-source breadth-first search (BFS).

Searches run in batches called *waves*. A *cell* is a (node, search) pair within a wave. Each block sends one message
(a *parcel*) to each adjacent block with the cells on their shared boundary, and one to itself with all of its cells.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from playatlas.operators.ragged import entries_of, few_at_once, packed, unpacked

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WAVE_BITS = 8
WAVE_SIZE = 1 << WAVE_BITS

MESSAGE_SCHEMA = pa.schema(
    dict.fromkeys(["block", "source", "wave", "hops"], pa.int32())
    | {"parcel": pa.binary()}
)

# Sentinel values for ``hops`` and ``wave`` that mark messages containing a block's arcs or its per-node sums.
ARCS, SUMS = -1, -2


def _encode_message(
    block: int, source: int, wave: int, hops: int, payload: pa.Table
) -> dict:
    return dict(zip(MESSAGE_SCHEMA.names, (block, source, wave, hops, packed(payload))))


def _decode_message(row: dict) -> list[np.ndarray]:
    return [column.to_numpy() for column in unpacked(pa.array([row["parcel"]])).columns]


def _decode_cells(row: dict) -> list[np.ndarray]:
    deltas, *values = _decode_message(row)
    return [deltas.cumsum(dtype=np.int64), *values]


class _Block:
    """A block's messages, with its arcs indexed for message passing."""

    def __init__(self, parcels: pa.Table):
        self.rows = sorted(parcels.to_pylist(), key=lambda row: row["source"])
        self.number = self.rows[0]["block"]
        nodes, neighbors, next_blocks = _decode_message(*self.own(ARCS, ARCS))
        self.nodes, node_idx = np.unique(nodes, return_inverse=True)
        _, first_idx, neighbor_idx = np.unique(
            neighbors, return_index=True, return_inverse=True
        )
        edge_idx = np.flatnonzero(nodes != neighbors)
        self.n_cells = len(self.nodes) * WAVE_SIZE
        self._sources = next_blocks[first_idx]
        self._targets = (
            node_idx[edge_idx[np.argsort(neighbor_idx[edge_idx])]] * WAVE_SIZE
        )
        self._degrees = np.bincount(neighbor_idx[edge_idx], minlength=len(first_idx))
        self._starts = self._degrees.cumsum() - self._degrees
        dst_blocks, boundary = np.divmod(
            np.unique(next_blocks * np.int64(len(self.nodes)) + node_idx),
            len(self.nodes),
        )
        dst_blocks, offsets = np.unique(dst_blocks, return_index=True)
        self._borders = dict(zip(dst_blocks.tolist(), np.split(boundary, offsets[1:])))

    def at(self, wave: int, hops: int) -> list[dict]:
        return [row for row in self.rows if (row["wave"], row["hops"]) == (wave, hops)]

    def own(self, wave: int, hops: int) -> list[dict]:
        return [row for row in self.at(wave, hops) if row["source"] == self.number]

    def waves(self, hops: int) -> list[int]:
        return sorted({row["wave"] for row in self.rows if row["hops"] == hops})

    def send(
        self, wave: int, hops: int, send_mask: np.ndarray, **values: np.ndarray
    ) -> Iterator[dict]:
        for block, boundary in self._borders.items():
            cells = np.flatnonzero(send_mask.reshape(-1, WAVE_SIZE)[boundary])
            if len(cells):
                local_cells = boundary[cells >> WAVE_BITS] * WAVE_SIZE + (
                    cells & WAVE_SIZE - 1
                )
                columns = {name: column[local_cells] for name, column in values.items()}
                deltas = np.diff(cells, prepend=0).astype(np.uint32)
                yield _encode_message(
                    block, self.number, wave, hops, pa.table({"gap": deltas, **columns})
                )

    def received(self, wave: int, hops: int) -> list[np.ndarray]:
        """Return the cells and values from all senders, with cells indexed relative to the block's neighbor list."""
        decoded = [
            (
                np.searchsorted(self._sources, row["source"]) * WAVE_SIZE,
                *_decode_cells(row),
            )
            for row in self.at(wave, hops)
        ]
        return list(
            map(
                np.concatenate,
                zip(*((offset + cells, *values) for offset, cells, *values in decoded)),
            )
        )

    def along_links(self, cells: np.ndarray, *contributions: np.ndarray) -> np.ndarray:
        """Sum each contribution array over the neighbors of every cell in the block."""
        sums = np.zeros((len(contributions), self.n_cells))
        senders = cells >> WAVE_BITS
        searches = cells & WAVE_SIZE - 1
        degrees = self._degrees[senders]
        for chunk in few_at_once(degrees):
            _, edge_idx = entries_of(self._starts[senders[chunk]], degrees[chunk])
            targets = self._targets[edge_idx] + searches[chunk].repeat(degrees[chunk])
            for total, contribution in zip(sums, contributions):
                np.add.at(total, targets, contribution[chunk].repeat(degrees[chunk]))
        return sums


def pack_arcs(arcs: pa.Table) -> pa.Table:
    """Serialize a block's outgoing arcs into a single message."""
    block = arcs["block"][0].as_py()
    message = _encode_message(
        block,
        block,
        ARCS,
        ARCS,
        arcs.select(["node", "neighbor", "next_block"]).sort_by("node"),
    )
    return pa.Table.from_pylist([message], MESSAGE_SCHEMA)


def start(parcels: pa.Table, origins: pa.Table) -> pa.Table:
    """Initialize BFS level 0 with a path count of 1 at the origin ``node`` of each ``search``."""
    block, messages = _Block(parcels), []
    waves, searches = np.divmod(origins["search"].to_numpy(), WAVE_SIZE)
    cells = (
        np.searchsorted(block.nodes, origins["node"].to_numpy()) * WAVE_SIZE + searches
    )
    for wave in np.unique(waves).tolist():
        n_paths = np.bincount(cells[waves == wave], minlength=block.n_cells).astype(
            float
        )
        messages += block.send(wave, 0, n_paths > 0, n_paths=n_paths)
    return pa.Table.from_pylist(messages, MESSAGE_SCHEMA)


def advance(parcels: pa.Table, hops: int) -> pa.Table:
    """Count shortest paths to the cells at level ``hops``, retaining the block's earlier levels.

    An edge never skips a BFS level, so only the previous two levels are checked for visited cells.
    """
    block = _Block(parcels)
    messages = [
        row
        for row in block.rows
        if row["source"] == block.number and row["hops"] != ARCS
    ]
    for wave in block.waves(hops - 1):
        (n_paths,) = block.along_links(*block.received(wave, hops - 1))
        for row in block.own(wave, hops - 1) + block.own(wave, hops - 2):
            n_paths[_decode_cells(row)[0]] = 0
        messages += block.send(wave, hops, n_paths > 0, n_paths=n_paths)
    return pa.Table.from_pylist(messages, MESSAGE_SCHEMA)


def pass_credit_back(parcels: pa.Table, hops: int) -> pa.Table:
    """Propagate credits from level ``hops + 1`` back to ``hops`` and add the dependencies to the per-node sums."""
    block, messages = _Block(parcels), []
    total = sum_squares = np.zeros(len(block.nodes))
    for row in block.own(SUMS, SUMS):
        _, total, sum_squares = _decode_message(row)
    for wave in block.waves(hops):
        n_paths, credit2, credit3 = np.zeros((3, block.n_cells))
        if next_level := block.received(wave, hops + 1):
            senders, path_counts, *credits = next_level
            contributions = (
                credit + 1 / (path_counts * (hops + 1) ** power)
                for power, credit in enumerate(credits, 2)
            )
            credit2, credit3 = block.along_links(senders, *contributions)
        cells, path_counts = _decode_cells(*block.own(wave, hops))
        n_paths[cells] = path_counts
        dependencies = path_counts * np.maximum(
            3 * hops**2 * credit2[cells] - 2 * hops**3 * credit3[cells], 0
        )
        total = total + np.bincount(cells >> WAVE_BITS, dependencies, len(total))
        sum_squares = sum_squares + np.bincount(
            cells >> WAVE_BITS, dependencies * dependencies, len(total)
        )
        if hops > 1:
            messages += block.send(
                wave,
                hops,
                n_paths > 0,
                n_paths=n_paths,
                credit2=credit2,
                credit3=credit3,
            )
    sums = pa.table({"node": block.nodes, "total": total, "squares": sum_squares})
    return pa.Table.from_pylist(
        [*messages, _encode_message(block.number, block.number, SUMS, SUMS, sums)],
        MESSAGE_SCHEMA,
    )


def unpack_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the output of the final backward step into ``(node, total, squares)`` rows."""
    for batch in filter(len, batches):
        yield from unpacked(batch["parcel"]).to_batches()
