"""Scoring texts by a maximum-entropy language model that is trained on the corpus itself.

A text's tokens are its words, with A to Z in lower case, and then one end token. Every token belongs to a *symbol*:
the end and each of the commonest words have their own, and all other words share one with others by their ending. So

    P(token | context) = P(class | context) · P(symbol | class, context) · P(token | symbol, context)

All factors are softmax steps of ``maxent``, and contexts are made of whole words. A shared symbol branches until each
training word has a *leaf* of its own, with one more for unknown words, so the model grows with the vocabulary. Exact
counts for the unigram score stay a table: a head of bounded size goes to the tasks, and the other words are joined.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    crc32,
    desc,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from playatlas.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    rebatch_by_bytes,
    to_list_array,
    slices_by_size,
    concat_ranges,
)
from playatlas.llm.corpus import map_batches, select_texts
from playatlas.llm.maxent import END, FEATURES, Branches, MaxentModel, build_branches
from playatlas.llm.words import WordBatch
from playatlas.operators.joins import lookup_join
from playatlas.sources.scratch import materialize, temporary_scratch

# No word is empty, so the empty string can spell the end token.
END_TOKEN = b""

ENDING_BYTES = 3

# A word's key is its symbol followed by this many bits of its hash.
HASH_BITS = 48

# The head has no longer words, which bounds its size.
LONGEST_HEAD_WORD = 32

TEXT_CHUNK_BYTES = 4 << 20
SYMBOLS_AT_ONCE = 1 << 16

# A task sends tallies as large as the model, so it should have at least this many tokens to show for them.
MIN_TOKENS_PER_TASK = 1_000_000

# Tallies are summed in about as many blocks as there are tasks sending them, but in none smaller than this.
MIN_BLOCK_SIZE = 1024

SCORED = "doc_id long, n_tokens long, n_known long, log_counts double, score double, tail array<binary>"


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each token's place among the distinct ones, those distinct tokens, and the offsets of the texts."""
    words = WordBatch(pc.ascii_lower(texts))
    numbers, distinct = words.numbered
    with_end = pa.concat_arrays([distinct, pa.array([END_TOKEN])])
    return (
        np.insert(numbers, words.offsets[1:], len(distinct)),
        with_end,
        words.offsets + np.arange(len(texts) + 1),
    )


@dataclass(frozen=True)
class Alphabet:
    """The first half of ``n_symbols`` is for the ``own`` tokens, led by the end. The second half is shared."""

    own: pa.Array
    n_symbols: int

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        """The symbol of each token."""
        half = self.n_symbols // 2
        endings = pc.binary_slice(tokens, -ENDING_BYTES, 2**31).dictionary_encode()
        by_ending = (
            half
            + np.fromiter(map(zlib.crc32, endings.dictionary.to_pylist()), np.int64)
            % half
        )
        return (
            pc.coalesce(pc.index_in(tokens, self.own), by_ending[endings.indices])
            .to_numpy()
            .astype(np.uint16)
        )

    def symbol(self, token: Column) -> Column:
        """The same as ``symbols``, as an expression."""
        half = self.n_symbols // 2
        own = self.own.to_pylist()
        by_ending = half + crc32(substring(token, -ENDING_BYTES, ENDING_BYTES)) % half
        return when(token.isin(own), array_position(lit(own), token) - 1).otherwise(
            by_ending
        )


def _keys(tokens: pa.Array, alphabet: Alphabet) -> np.ndarray:
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(tokens),
    )
    return (
        alphabet.symbols(tokens).astype(np.uint64) << HASH_BITS
        | hashes >> 64 - HASH_BITS
    )


@dataclass(frozen=True)
class Vocabulary:
    """The sorted ``keys`` of the words that share a symbol, and their ``leaves``. Hash 0 stands for unknown words."""

    keys: np.ndarray
    leaves: np.ndarray

    def leaves_of(self, tokens: pa.Array, alphabet: Alphabet) -> np.ndarray:
        """The leaf of each token. A symbol that isn't shared is a leaf itself."""
        keys = _keys(tokens, alphabet)
        symbols = keys >> HASH_BITS
        order = np.argsort(keys)
        places = np.empty(len(keys), np.int64)
        # In order, each search finds most of its way in the cache.
        places[order] = np.searchsorted(self.keys, keys[order])
        is_unknown = self.keys.take(places, mode="clip") != keys
        places[is_unknown] = np.searchsorted(
            self.keys, symbols[is_unknown] << HASH_BITS
        )
        return np.where(
            symbols < alphabet.n_symbols // 2, symbols, self.leaves[places]
        ).astype(np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """``counts`` has every training ``token`` with its count ``n``, and ``head`` the commonest of these rows."""

    counts: DataFrame
    head: pa.Table
    n_tokens: int
    n_distinct: int
    alphabet: Alphabet
    vocabulary: Vocabulary
    maxent: MaxentModel


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_bytes(batches, TEXT_CHUNK_BYTES):
        numbers, distinct, _ = _tokenize(chunk["text"])
        yield pa.record_batch({"token": distinct, "n": np.bincount(numbers)})


def _vocabulary(
    counts: DataFrame, alphabet: Alphabet, width: int
) -> tuple[Vocabulary, Branches]:
    """A leaf for every word that shares a symbol, and branches whose priors are the words' add-one counts."""
    unknown = (
        np.arange(alphabet.n_symbols // 2, alphabet.n_symbols, dtype=np.uint64)
        << HASH_BITS
    )

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys(batch["token"], alphabet)
            yield pa.record_batch({"key": keys.view(np.int64), "n": batch["n"]}).filter(
                keys >= unknown[0]
            )

    words = map_batches(counts, keyed, "key long, n long").toArrow()
    keys = np.append(unknown, words["key"].to_numpy().view(np.uint64))
    order = np.argsort(keys)
    shares = (
        np.append(
            np.zeros(len(unknown), np.float32), words["n"].to_numpy().astype(np.float32)
        )[order]
        + 1
    )
    keys = keys[order]
    leaves, branches = build_branches(
        (keys >> HASH_BITS).astype(np.uint16), shares, width
    )
    return Vocabulary(keys, leaves), branches


def _encode_symbols(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet, vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_bytes(batches, TEXT_CHUNK_BYTES):
        numbers, distinct, offsets = _tokenize(chunk["text"])
        symbols = to_binary_array(
            vocabulary.leaves_of(distinct, alphabet).take(numbers), offsets
        )
        yield pa.record_batch({"seed": chunk["seed"], "symbols": symbols})


def _compress_count_block(number: int, tallies: np.ndarray) -> pa.RecordBatch:
    """A block of tallies in the narrowest type that holds them, compressed."""
    narrow = tallies.astype(np.min_scalar_type(tallies.max()))
    return pa.record_batch(
        {
            "block": [number],
            "dtype": [narrow.dtype.str],
            "tallies": [zstandard.compress(narrow, 1)],
        }
    )


def _sum_count_blocks(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    sums: dict[int, np.ndarray] = {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        tallies = np.frombuffer(zstandard.decompress(row["tallies"]), row["dtype"])
        sums[row["block"]] = sums.get(row["block"], np.uint64(0)) + tallies
    return sums


def _gradient_step(texts: DataFrame, n_tasks: int, model: MaxentModel) -> MaxentModel:
    """Tasks tally their texts under the current factors, the tallies are summed by a shuffle, and a step is taken."""
    prior = model.prior
    factors = model.factors
    features = model.features
    n_blocks = min(n_tasks, math.ceil(factors.size / MIN_BLOCK_SIZE))
    current: Broadcast = texts.sparkSession.sparkContext.broadcast(
        (factors, model.branches)
    )

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = MaxentModel(prior, current.value[0], features, current.value[1])
        tallies = np.zeros((2, local.factors.size), np.uint32)
        for chunk in rebatch_by_bytes(batches, 4 * SYMBOLS_AT_ONCE, "symbols"):
            data, offsets = to_byte_buffer(chunk["symbols"])
            seeds = concat_ranges(chunk["seed"].to_numpy(), np.diff(offsets) // 4).view(
                np.uint64
            )
            local.tally(data.view(np.uint32), seeds, *tallies)
        return (
            _compress_count_block(*block)
            for block in enumerate(np.array_split(tallies.ravel(), n_blocks))
        )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compress_count_block(number, block)
            for number, block in _sum_count_blocks(batches).items()
        )

    schema = "block long, dtype string, tallies binary"
    blocks = map_batches(texts.coalesce(n_tasks), tally, schema).repartitionById(
        n_blocks, col("block").cast("int")
    )
    sums = _sum_count_blocks(map_batches(blocks, add_up, schema).toArrow().to_batches())
    current.destroy()
    if not sums:
        return model
    tallies = np.concatenate(
        [sums.pop(number) for number in range(n_blocks)], dtype=np.float32
    )
    return model.stepped(*tallies.reshape(2, -1))


def _most_frequent_tokens(counts: DataFrame, size: int) -> pa.Table:
    """At most ``size`` of the commonest tokens. A histogram of the counts gives the limit, so nothing is sorted."""
    level = floor(4 * log2("n"))
    histogram = sorted(counts.groupBy(level).count().collect(), reverse=True)
    totals = accumulate(n_tokens for _, n_tokens in histogram)
    levels = [row[0] for row, total in zip(histogram, totals) if total <= size]
    return counts.filter(level.isin(levels)).toArrow().combine_chunks()


def train_language_model(
    documents: DataFrame,
    width: int = 32,
    table_bits: int = 17,
    features: Sequence[Sequence[int]] = FEATURES,
    n_steps: int = 6,
    n_epochs: int = 1,
    head_size: int = 1 << 18,
) -> LanguageModel:
    """Count all tokens, then fit the weights on all of them: each epoch takes ``n_steps`` over shares of the texts.

    There are ``width`` classes of ``width`` symbols, at most 256, and ``2 ** table_bits`` rows of weights.
    ``head_size`` only moves work between tasks and a join. Every row counts, repeats and null ids too, and an empty
    or null text is one end token. Without rows, the model knows nothing but still scores.
    """
    texts = select_texts(documents)
    counted = map_batches(texts, _count, "token binary, n long")
    counts = materialize(counted.groupBy("token").agg(F.sum("n").alias("n")))
    n_own = width**2 // 2
    short = counts.filter(length("token") <= LONGEST_HEAD_WORD)
    commonest = (
        short.filter(col("token") != END_TOKEN)
        .orderBy(desc("n"), "token")
        .take(n_own - 1)
    )
    alphabet = Alphabet(
        pa.array([END_TOKEN, *(bytes(row.token) for row in commonest)]), width**2
    )

    by_symbol = (
        counts.groupBy(alphabet.symbol(col("token")))
        .agg(F.sum("n"), count("*"))
        .collect()
    )
    symbols, n_tokens, n_distinct = np.array(by_symbol, dtype=np.int64).reshape(-1, 3).T
    prior = np.bincount(symbols, n_tokens + n_distinct, width**2).astype(float)
    prior[n_own:] += 1
    prior[END] = max(prior[END], 1)

    vocabulary, branches = _vocabulary(counts, alphabet, width)
    maxent = MaxentModel(
        prior.reshape(width, width),
        np.ones((1 << table_bits, width), np.float32),
        features,
        branches,
    )
    spell = partial(_encode_symbols, alphabet=alphabet, vocabulary=vocabulary)
    with temporary_scratch():
        seeded = texts.select(xxhash64("doc_id", "text").alias("seed"), "text")
        spelled = materialize(map_batches(seeded, spell, "seed long, symbols binary"))
        n_tasks = max(1, int(n_tokens.sum()) // (n_steps * MIN_TOKENS_PER_TASK))
        for epoch in range(n_epochs):
            reseeded = spelled.withColumn("seed", xxhash64("seed", lit(epoch)))
            for step in range(n_steps):
                maxent = _gradient_step(
                    reseeded.filter(pmod("seed", n_steps) == step), n_tasks, maxent
                )
    head = _most_frequent_tokens(short, head_size)
    return LanguageModel(
        counts,
        head,
        int(n_tokens.sum()),
        int(n_distinct.sum()),
        alphabet,
        vocabulary,
        maxent,
    )


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    head: pa.Table,
    alphabet: Alphabet,
    vocabulary: Vocabulary,
    maxent: MaxentModel,
) -> Iterator[pa.RecordBatch]:
    """Each text's score, and its unigram counts but for those of its ``tail``, the tokens outside the head."""
    for chunk in rebatch_by_bytes(batches, TEXT_CHUNK_BYTES):
        numbers, distinct, offsets = _tokenize(chunk["text"])
        symbols = vocabulary.leaves_of(distinct, alphabet).take(numbers)
        counts = (
            head["n"].take(pc.index_in(distinct, head["token"])).fill_null(0).to_numpy()
        )
        in_tail = np.flatnonzero((counts == 0).take(numbers))
        tail_offsets = np.searchsorted(in_tail, offsets)
        stretches = (
            symbols[offsets[some.start] : offsets[some.stop]]
            for some in slices_by_size(offsets, SYMBOLS_AT_ONCE)
        )
        logs = np.concatenate(list(map(maxent.log10_probabilities, stretches)))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.diff(offsets - tail_offsets),
                "log_counts": np.add.reduceat(
                    np.log10(counts + 1).take(numbers), offsets[:-1]
                ),
                "score": np.add.reduceat(logs, offsets[:-1]),
                "tail": to_list_array(distinct.take(numbers[in_tail]), tail_offsets),
            }
        )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """For every row: ``doc_id``, ``n_tokens``, ``n_known`` to the training texts, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text, and ``base_score`` that of add-one smoothed unigrams, for
    comparison. An empty or null text is scored as its end token. Null and repeated ids simply pass through.
    """
    score = partial(
        _score_batches,
        head=model.head,
        alphabet=model.alphabet,
        vocabulary=model.vocabulary,
        maxent=model.maxent,
    )
    scored = map_batches(select_texts(documents), score, SCORED)
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    tails = (
        lookup_join(
            scored.select("row", explode("tail").alias("token")), model.counts, "token"
        )
        .groupBy("row")
        .agg(
            count("*").alias("n_in_tail"), F.sum(log10(col("n") + 1)).alias("log_tail")
        )
    )
    log_counts = col("log_counts") + zeroifnull("log_tail")
    return scored.join(tails, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("n_in_tail")).alias("n_known"),
        (
            log_counts
            - col("n_tokens") * math.log10(model.n_tokens + model.n_distinct + 1)
        ).alias("base_score"),
        "score",
    )
