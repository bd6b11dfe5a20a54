"""A per-language mixture of term distributions and its expectation step (E-step), which runs on executors.

Each language has a range of hash buckets, called *cells*. A text is encoded as the list of its terms' cells, prefixed
with the first cell of its language. No term hashes to that cell, so it holds the document count.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Additive smoothing: the pseudocount for every term in every topic.
SMOOTHING = 0.1


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )


class TermMixture:
    """A topic model built from ``counts``, with one column per topic and one row per entry of ascending ``cells``."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray, cells_per_language: int):
        self.cells, self._size = cells, cells[-1] + 1
        self._log_shares = np.empty(counts.shape, np.float32)
        starts = np.flatnonzero(cells % cells_per_language == 0)
        self.languages = [
            slice(start + 1, end)
            for start, end in zip(starts, [*starts[1:], len(cells)])
        ]
        counts = counts + SMOOTHING
        self._log_shares[starts] = np.log(counts[starts])
        for rows in self.languages:
            self._log_shares[rows] = np.log(counts[rows] / counts[rows].sum(axis=0))

    def _mixes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch, the row indices of its cells, and each text's posterior topic probabilities."""
        cell_to_row = np.zeros(self._size, np.int32)
        cell_to_row[self.cells] = np.arange(len(self.cells))
        for batch in batches:
            rows = cell_to_row[batch["cells"].flatten()]
            offsets = batch["cells"].offsets.to_numpy()
            log_scores = np.add.reduceat(
                self._log_shares[rows], offsets[:-1] - offsets[0], dtype=np.float64
            )
            scores = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
            yield batch, rows, scores / scores.sum(axis=1, keepdims=True)

    def expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute the expected count per topic for each ``cell`` in a partition."""
        counts = np.zeros(self._log_shares.shape)
        for batch, rows, posteriors in self._mixes(batches):
            for topic, probs in enumerate(posteriors.T):
                counts[:, topic] += np.bincount(
                    rows, np.repeat(probs, batch["cells"].value_lengths()), len(counts)
                )
        is_nonzero = counts.any(axis=1)
        yield pa.record_batch(
            {
                "cell": self.cells[is_nonzero],
                "counts": _to_list_array(counts[is_nonzero]),
            }
        )

    def with_mixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``cells`` column with ``mix``, each text's topic distribution."""
        for batch, _, posteriors in self._mixes(batches):
            yield batch.drop_columns("cells").append_column(
                "mix", _to_list_array(posteriors)
            )
