"""Format conversations for training from ``(conv_id, turn, role, text)`` rows."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    lag,
    length,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playatlas.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate
from playatlas.llm.corpus import map_batches

TURNS_PER_PART = 1024

# Number of rows converted to Python objects at a time while computing digests.
ROWS_PER_BATCH = 256

DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_out_of_order": pa.int64(),
        "is_complete": pa.bool_(),
    }
)


def _with_states(conversations: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``position`` in its conversation and its ``state``, the role of the previous turn.

    Turns are bucketed by turn number (the ``stretch`` column) so that separate tasks can sort one conversation. Only
    the size and last role of each bucket are shuffled to a single partition per conversation.
    """
    bucket = struct(
        col("conv_id").cast("long").alias("conv_id"),
        expr(f"turn div {turns_per_part}").alias("no"),
    )
    content_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turns = conversations.select(bucket.alias("stretch"), "turn", *content_cols)

    conversation_window = Window.partitionBy("stretch.conv_id").orderBy(
        asc_nulls_last("stretch.no")
    )
    buckets = turns.groupBy("stretch").agg(
        count("*").alias("size"), F.max(struct("turn", "role")).alias("last")
    )
    bucket_starts = buckets.select(
        "stretch",
        (F.sum("size").over(conversation_window) - col("size")).alias("n_before"),
        lag("last.role").over(conversation_window).alias("entry_state"),
    )
    bucket_window = Window.partitionBy("stretch").orderBy("turn", "role", "text")
    return turns.join(
        bucket_starts.where(col("n_before") > 0), "stretch", "left"
    ).withColumns(
        {
            "position": zeroifnull("n_before") + row_number().over(bucket_window) - 1,
            "state": coalesce(lag("role").over(bucket_window), "entry_state"),
        }
    )


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation as ``segments`` of ``(text, loss)`` and as their concatenated ``text``.

    Conversations are split into parts of at most ``turns_per_part`` turns. Each part is one row with ``conv_id``, the
    zero-based position ``first_turn``, and ``n_turns``. ``out_of_order`` lists the positions that violate the
    template's turn order, and ``may_end`` is true if the part ends in an accepting state. Invalid conversations are
    still formatted.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    """
    is_allowed = template.order.allows(col("state"), col("role"))
    turn = struct(
        "position", template.segments(col("role"), col("text")).alias("segments")
    )
    parts = (
        _with_states(conversations, turns_per_part)
        .groupBy("stretch", expr(f"position div {turns_per_part}").alias("part"))
        .agg(
            F.min("position").alias("first_turn"),
            count("*").alias("n_turns"),
            sort_array(collect_list(when(~is_allowed, col("position")))).alias(
                "out_of_order"
            ),
            max_by("role", "position").isin(*template.order.accepting).alias("may_end"),
            flatten(sort_array(collect_list(turn))["segments"]).alias("segments"),
        )
    )
    return parts.select(
        "stretch.conv_id", "*", concat_ws("", "segments.text").alias("text")
    ).drop("stretch", "part")


def parse_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Add the ``turns`` parsed from each part's text, and ``loss_text``, the unescaped text included in the loss."""
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    loss_text = concat_ws(
        "", transform(loss_segments, lambda segment: template.unescape(segment["text"]))
    )
    return formatted.withColumns(
        {"turns": template.parse(col("text")), "loss_text": loss_text}
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_out_of_order"), 0
    )
    for part in parts:
        turns_hash.update(part["transcript"])
        loss_hash.update(part["loss_text"])
        totals = {name: total + part[name] for name, total in totals.items()}
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, "is_complete": part["may_end"]} | totals | digests


def _digest_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(ROWS_PER_BATCH)
    )
    parts = (part for chunk in chunks for part in chunk.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    return (
        pa.RecordBatch.from_pylist(list(rows), DIGEST_SCHEMA)
        for rows in batched(digests, ROWS_PER_BATCH)
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute per-conversation sizes and digests to reconcile ``parse_formatted_conversations`` with the source.

    ``turns_sha256`` hashes each role and text, both followed by a newline, and ``loss_sha256`` hashes the text included
    in the loss. SHA-256 can't be computed in parallel, so the parts are hashed incrementally, in order.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts = parse_formatted_conversations(formatted, template).select(
        "conv_id",
        "first_turn",
        "may_end",
        concat_ws("", lines).cast("binary").alias("transcript"),
        col("loss_text").cast("binary"),
        size("turns").alias("n_turns"),
        length("loss_text").alias("loss_chars"),
        length("text").alias("formatted_chars"),
        size("out_of_order").alias("n_out_of_order"),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_batches(
        sorted_parts, _digest_sorted_batches, from_arrow_schema(DIGEST_SCHEMA)
    )
