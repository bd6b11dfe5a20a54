"""A hashed maximum-entropy model of symbol sequences, with a class-factored softmax (Goodman, 2001).

A symbol is predicted in two steps: its class, then its index within the class. Each step is a softmax over ``width``
outcomes, whose logits are a fixed prior plus one row of a hashed weight table per context feature. Scoring a symbol
therefore reads a few short rows, regardless of the total number of symbols and features. *Branches* split a symbol into
finer symbols with additional softmax steps, whose depth is logarithmic in the number of finer symbols.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from playatlas.llm.batches import lengths_to_offsets, concat_ranges, splitmix64

# End-of-text symbol. It also pads the context before the start of a text.
END = 0

# Lookback distances for each feature: a bigram, a trigram, and two skip bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))

# Additional features over the root symbols of branches. They generalize to rare or unseen contexts.
COARSE_FEATURES = ((1,), (2,))

# Symbols per batch, small enough for their rows to stay in the CPU cache.
BATCH_SYMBOLS = 2048

HUGE_PAGE_BYTES = 2 << 20

# Pseudocount added to a weight's curvature to damp updates to rare features.
DAMPING = 4.0

# Keeps the product of a context's factors within the range of 32-bit floats.
MAX_WEIGHT = 8.0

# A row of counts and a parent symbol for each branch node. Outcome ids continue after those of the prior.
Branches = tuple[np.ndarray, np.ndarray]


def build_branches(
    symbols: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, Branches]:
    """Return a unique leaf symbol for each entry of the sorted ``symbols``, and the branches leading to the leaves."""
    leaves = np.zeros(len(symbols), np.uint32)
    tables = []
    parents = []
    next_id = width**2
    child_ids, pending = leaves, slice(None)
    while len(symbols):
        distinct, sizes = np.unique(symbols, return_counts=True)
        n_rows = -(-sizes // width)
        slots = concat_ranges(lengths_to_offsets(n_rows)[:-1] * width, sizes)
        table = np.zeros((n_rows.sum(), width), np.float32)
        table.ravel()[slots], child_ids[pending] = counts, next_id + slots
        child_ids = np.repeat(distinct.astype(np.int64), n_rows)
        pending = np.repeat(n_rows > 1, n_rows)
        tables.append(table)
        parents.append(child_ids)
        symbols = child_ids[pending]
        counts = table.sum(axis=1)[pending]
        next_id = next_id + table.size
    return leaves, (np.vstack(tables), np.concatenate(parents))


def _cache_aligned_copy(table: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy in NumPy-allocated memory, which uses huge pages, unlike unpickled bytes."""
    buffer = np.empty(table.nbytes + HUGE_PAGE_BYTES, np.uint8)
    aligned = np.ndarray(
        table.shape, table.dtype, buffer, -buffer.ctypes.data % HUGE_PAGE_BYTES
    )
    aligned[:] = table
    return aligned


class MaxentModel:
    """A maximum-entropy model with hashed features and a hierarchical softmax.

    ``prior`` holds the symbol counts, one row per class. ``factors`` holds the exponentiated weights: multiplying
    factors instead of adding weights saves an exponential for every outcome of every symbol.
    """

    def __init__(
        self,
        prior: np.ndarray,
        factors: np.ndarray,
        features: Sequence[Sequence[int]] = FEATURES,
        branches: Branches | None = None,
    ):
        self.prior = prior
        self.factors = _cache_aligned_copy(factors)
        self.features = features
        self.width = len(prior)
        counts, parents = self.branches = branches or (prior[:0], np.zeros(0, np.int64))
        # Row 0 is the softmax over classes, and row c + 1 is the softmax within class c. Branch rows follow.
        self._shares = np.vstack([prior.sum(axis=1), prior, counts], dtype=np.float32)
        self._shares /= np.maximum(self._shares.sum(axis=1, keepdims=True), 1)
        self._led_to_by = np.concatenate(
            [[0], np.arange(self.width), parents + self.width]
        )
        self._stems = self._led_to_by - self.width
        while (is_branch_symbol := self._stems >= prior.size).any():
            self._stems[is_branch_symbol] = parents[
                self._stems[is_branch_symbol] // self.width - self.width
            ]

    def __reduce__(self) -> tuple:
        return MaxentModel, (self.prior, self.factors, self.features, self.branches)

    def _coarse(self, symbols: np.ndarray) -> np.ndarray:
        """Map each symbol to its root symbol in the prior. Symbols already in the prior map to themselves."""
        return np.where(
            symbols < self.prior.size,
            symbols,
            self._stems.take(symbols // self.width + 1),
        )

    def _contexts(self, symbols: np.ndarray) -> np.ndarray:
        """Return the context hash for each feature and position, using only preceding symbols from the same text."""
        hashes = []
        for sequence, features in (
            (symbols, self.features),
            (self._coarse(symbols), COARSE_FEATURES),
        ):
            lagged = [sequence.astype(np.uint64)]
            for lag in range(max(map(max, features))):
                shifted = np.append(np.uint64(END), lagged[-1][:-1])
                lagged.append(
                    np.where(lagged[-1] == END, END, shifted) if lag else shifted
                )
            for lags in features:
                context = np.uint64(len(hashes) << 32)
                for lag in lags:
                    context = splitmix64(context ^ lagged[lag])
                hashes.append(context)
        return np.stack(hashes).view(np.int64)

    def _steps(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (level, positions, feature rows, unnormalized probabilities, targets), from leaf to root.

        The probability buffer is reused, so each batch overwrites the previous batch's values.
        """
        contexts = self._contexts(symbols)
        buffers = np.empty((2, BATCH_SYMBOLS, self.width), np.float32)
        level = 0
        positions = np.arange(len(symbols))
        slots = symbols.astype(np.int64) + self.width
        while len(positions):
            nodes = slots // self.width
            targets = slots - nodes * self.width
            for start in range(0, len(nodes), BATCH_SYMBOLS):
                batch = slice(start, start + BATCH_SYMBOLS)
                rows = contexts.take(positions[batch], axis=1, mode="clip")
                rows += nodes[batch]
                rows &= len(self.factors) - 1
                scores, factors = buffers[:, : rows.shape[1]]
                self._shares.take(nodes[batch], axis=0, out=scores, mode="clip")
                for feature_rows in rows:
                    scores *= self.factors.take(
                        feature_rows, axis=0, out=factors, mode="clip"
                    )
                yield level, positions[batch], rows, scores, targets[batch]
            non_root = np.flatnonzero(nodes > 0)
            level = level + 1
            positions = positions[non_root]
            slots = self._led_to_by[nodes[non_root]]

    def log10_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's log10 probability given its context. ``symbols`` holds the concatenated texts."""
        log_probs = np.zeros(len(symbols))
        ones = np.ones(self.width, np.float32)
        for _, positions, _, scores, targets in self._steps(symbols):
            target_scores = scores.take(np.arange(0, scores.size, self.width) + targets)
            log_probs[positions] += np.log10(target_scores / (scores @ ones))
        return log_probs

    def tally(
        self,
        symbols: np.ndarray,
        seeds: np.ndarray,
        observed: np.ndarray,
        expected: np.ndarray,
    ) -> None:
        """Accumulate feature counts for the true outcome in ``observed`` and for one sampled outcome in ``expected``.

        Their difference is an unbiased estimate of the log-likelihood gradient. Counts are integers and sampling uses
        one seed per position, so the totals do not depend on how texts are partitioned across tasks.
        """
        seeds = splitmix64(seeds)
        cumsum_matrix = np.tri(self.width, dtype=np.float32)
        one = observed.dtype.type(1)
        for level, positions, rows, scores, targets in self._steps(symbols):
            uniforms = (
                splitmix64(seeds[positions] + np.uint64(level)) * 2.0**-64
            ).astype(np.float32)
            cumulative = cumsum_matrix @ scores.T
            sampled = (cumulative[:-1] < cumulative[-1] * uniforms).sum(
                axis=0, dtype=np.uint8
            )
            rows *= self.width
            np.add.at(observed, (rows + targets).ravel(), one)
            np.add.at(expected, (rows + sampled.astype(np.int64)).ravel(), one)

    def stepped(self, observed: np.ndarray, expected: np.ndarray) -> "MaxentModel":
        """Return a new model after one gradient ascent step, divided by per-weight curvature and the feature count."""
        update = (
            (observed - expected)
            / ((observed + expected) / 2 + DAMPING)
            / len(self.features)
        )
        weights = np.clip(
            np.log(self.factors) + update.reshape(self.factors.shape),
            -MAX_WEIGHT,
            MAX_WEIGHT,
        )
        return MaxentModel(self.prior, np.exp(weights), self.features, self.branches)
