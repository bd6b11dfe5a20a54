"""Encode documents to token ids and decode them without a shuffle, matching the tokenizers library exactly.

No tokens are added, and there is no truncation or padding. A literal special token in a text is encoded as its id and
restored on decoding. Rows are processed independently, so null and duplicate ids pass through.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playatlas.llm.batches import (
    to_binary_array,
    rebatch_by_bytes,
    to_list_array,
    lengths_to_offsets,
)
from playatlas.llm.bpe import BLOCK_BYTES, Vocabulary, decode_texts, encode_texts
from playatlas.llm.corpus import map_batches, select_texts
from playatlas.llm.merges import NO_TOKEN


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids`` array, which is empty for an empty or null text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, BLOCK_BYTES):
            token_ids = to_list_array(*encode_texts(vocabulary, chunk["text"]))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "token_ids": token_ids})

    return map_batches(
        select_texts(documents), encode, "doc_id long, token_ids array<int>"
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from ``token_ids``. Nulls and unknown ids are skipped."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["token_ids"].flatten().fill_null(NO_TOKEN).to_numpy()
            offsets = lengths_to_offsets(
                batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": decode_texts(vocabulary, tokens, offsets),
                }
            )

    return map_batches(
        encoded.select(col("doc_id").cast("long"), "token_ids"),
        decode,
        "doc_id long, text string",
    )


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``n_tokens``, ``token_ids``, ``decoded`` and ``lossless``.

    With ``packed``, the ids are a single binary value of little-endian unsigned 32-bit integers instead of an array.
    """

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, BLOCK_BYTES):
            tokens, offsets = encode_texts(vocabulary, chunk["text"])
            decoded = decode_texts(vocabulary, tokens, offsets)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": offsets[1:] - offsets[:-1],
                    "token_ids": (
                        to_binary_array(tokens.astype("<u4"), offsets)
                        if packed
                        else to_list_array(tokens, offsets)
                    ),
                    "decoded": decoded,
                    "lossless": pc.equal(decoded, chunk["text"]),
                }
            )

    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id long, n_tokens long, token_ids {ids_type}, decoded string, lossless boolean"
    return map_batches(select_texts(documents), encode_and_decode, schema)
