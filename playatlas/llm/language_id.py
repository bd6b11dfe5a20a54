"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample of labeled texts. At inference, it processes every byte of every text in
batches of segments and predicts language probabilities at each position, which are mean-pooled per text.
Prediction needs no shuffle and uses only the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from playatlas.llm.batches import (
    to_byte_buffer,
    rebatch_by_bytes,
    to_list_array,
    concat_ranges,
    run_start_mask,
)
from playatlas.llm.corpus import map_batches, select_texts
from playatlas.llm.gru import PADDING, ByteTagger
from playatlas.operators.ranking import top_per_group
from playatlas.sources.scratch import materialize

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

SEGMENT_BYTES = 64
SEGMENTS_PER_BATCH = 1024

# Maximum training bytes taken from each sampled text, starting at a random offset.
EXCERPT_BYTES = 1024

SEGMENTS_PER_STEP = 64
LEARNING_RATE = 0.06


class _Segments:
    """ASCII-lowercased texts split into fixed-length segments. Segment ``s`` belongs to text ``owners[s]``."""

    def __init__(self, texts: pa.Array):
        self._data, self.offsets = to_byte_buffer(pc.ascii_lower(texts))
        counts = -(-np.diff(self.offsets) // SEGMENT_BYTES)
        self.owners = np.repeat(np.arange(len(texts)), counts)
        self._starts = self.offsets[self.owners] + SEGMENT_BYTES * concat_ranges(
            np.zeros_like(counts), counts
        )

    def read(self, indices: slice | np.ndarray) -> np.ndarray:
        """Return the selected segments as a padded array of shape (time steps, segments)."""
        positions = self._starts[indices] + np.arange(SEGMENT_BYTES)[:, None]
        in_bounds = positions < self.offsets[self.owners[indices] + 1]
        return np.where(
            in_bounds, self._data.take(positions, mode="clip"), np.int16(PADDING)
        )

    def groups(self) -> Iterator[slice]:
        """Return slices that split the segments into batches of at most ``SEGMENTS_PER_BATCH``."""
        return (
            slice(start, start + SEGMENTS_PER_BATCH)
            for start in range(0, len(self.owners), SEGMENTS_PER_BATCH)
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained tagger and its mapping from label index to language."""

    languages: tuple[str, ...]
    tagger: ByteTagger

    def pool(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's most likely language and that language's mean probability over the text's bytes."""
        language_codes = pa.array([*self.languages, UNDETERMINED])
        for chunk in rebatch_by_bytes(batches):
            segments = _Segments(chunk["text"])
            prob_sums = np.zeros((len(chunk), len(self.languages)))
            for group in segments.groups():
                np.add.at(
                    prob_sums,
                    segments.owners[group],
                    self.tagger.probabilities(segments.read(group)).sum(axis=0).T,
                )
            has_letter = pc.match_substring_regex(
                chunk["text"], LETTER_PATTERN
            ).to_numpy(zero_copy_only=False)
            language = language_codes.take(
                np.where(has_letter, prob_sums.argmax(axis=1), len(self.languages))
            )
            score = np.divide(
                prob_sums.max(axis=1),
                prob_sums.sum(axis=1),
                out=np.zeros(len(chunk)),
                where=has_letter,
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "lang_pred": language, "score": score}
            )

    def label(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's spans of consecutive bytes with the same predicted language."""
        for chunk in rebatch_by_bytes(batches):
            segments = _Segments(chunk["text"])
            predictions = [np.zeros(0, np.int64)]
            for inputs in map(segments.read, segments.groups()):
                predictions.append(
                    self.tagger.probabilities(inputs)
                    .argmax(axis=1)
                    .T[inputs.T != PADDING]
                )
            labels = np.concatenate(predictions)
            text_ids = np.repeat(np.arange(len(chunk)), np.diff(segments.offsets))
            boundaries = np.append(
                np.flatnonzero(run_start_mask(labels, text_ids)), len(labels)
            )
            starts = boundaries[:-1]
            text_offsets = segments.offsets[text_ids[boundaries[:-1]]]
            fields = (
                starts - text_offsets,
                boundaries[1:] - text_offsets,
                pa.array(self.languages).take(labels[starts]),
            )
            spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
            spans_by_text = to_list_array(
                spans, np.searchsorted(starts, segments.offsets)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "spans": spans_by_text})


def _sample_excerpts(
    documents: DataFrame, per_language: int, max_texts: int, seed: int
) -> pa.Table:
    """Return excerpts of each language's distinct texts with the smallest hashes, sorted by language.

    A first pass estimates a hash threshold per language, so that little more than the sample itself is shuffled.
    """
    text_hash = xxhash64(lit(seed), "text")
    start = pmod(
        text_hash, greatest(octet_length("text") - EXCERPT_BYTES + 1, lit(1))
    ).cast("int")
    excerpt = substring(col("text").cast("binary"), start + 1, EXCERPT_BYTES)
    valid_df = documents.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    excerpts_df = valid_df.select(
        col("lang").cast("string"), text_hash.alias("draw"), excerpt.alias("excerpt")
    )
    sample_fraction = (2 * per_language + 20) / approx_count_distinct("draw")
    thresholds_df = excerpts_df.groupBy("lang").agg(
        ((sample_fraction - 0.5) * 2.0**64).alias("limit")
    )
    # The sample can hold at most max_texts languages, which bounds the broadcast size.
    joined_df = excerpts_df.join(
        broadcast(materialize(thresholds_df.orderBy("lang").limit(max_texts))), "lang"
    )
    candidates_df = (
        joined_df.filter(col("draw") <= col("limit")).drop("limit").distinct()
    )
    ranked_df = top_per_group(candidates_df, ["lang"], ["draw"], per_language)
    return ranked_df.orderBy("rank", "lang").limit(max_texts).toArrow().sort_by("lang")


def train_language_identifier(
    documents: DataFrame,
    per_language: int = 1000,
    max_texts: int = 100_000,
    hidden: int = 8,
    n_steps: int = 200,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, sampling at most ``per_language`` rows per language and ``max_texts`` in total.

    Languages are sampled uniformly during training. The defaults suit a handful of languages; increase ``hidden`` and
    ``n_steps`` for more. Rows with a null language or no letters are skipped. If no rows remain, the only language
    is ``und``.
    """
    rng = np.random.default_rng(seed)
    sample = _sample_excerpts(documents, per_language, max_texts, seed)
    if not sample.num_rows:
        return LanguageIdentifier((UNDETERMINED,), ByteTagger(1, hidden, rng))
    labels = sample["lang"].combine_chunks().dictionary_encode()
    segments = _Segments(
        sample["excerpt"].combine_chunks().cast(pa.binary()).view(pa.string())
    )
    n_languages = len(labels.dictionary)
    lang_offsets = np.searchsorted(
        labels.indices.to_numpy()[segments.owners], np.arange(n_languages + 1)
    )
    sampled_labels = rng.integers(n_languages, size=(n_steps, SEGMENTS_PER_STEP))
    batches = (
        (segments.read(rng.integers(lang_offsets[y], lang_offsets[y + 1])), y)
        for y in sampled_labels
    )
    tagger = ByteTagger(n_languages, hidden, rng)
    tagger.fit(batches, np.linspace(LEARNING_RATE, 0, n_steps, endpoint=False))
    return LanguageIdentifier(tuple(labels.dictionary.to_pylist()), tagger)


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its pooled probability ``score`` for every row.

    Texts that are null or contain no letters get ``und`` with score 0. Ties go to the language that sorts first.
    Null and duplicate ids pass through unchanged.
    """
    return map_batches(
        select_texts(documents),
        identifier.pool,
        "doc_id long, lang_pred string, score double",
    )


def language_spans(documents: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return each row's ``doc_id`` and the single-language ``spans`` covering its text, as half-open byte ranges."""
    schema = "doc_id long, spans array<struct<start: long, end: long, lang: string>>"
    return map_batches(select_texts(documents), identifier.label, schema)
