"""Format conversations as training text, with a loss mask and placeholders for attachments."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
# What chat templates and tokenizers read as control marks; "<|" covers this template's own.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
# Tokens that a model spends on one unit of each kind of attachment: image patches, audio frames, document pages.
TOKENS_PER_UNIT = {"image": 1, "audio": 1, "document": 600}


def text_parts(text: Column) -> Column:
    """One text part, for tables whose turns are plain text."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            F.coalesce(text, F.lit("")).alias("text"),
            F.lit(None).cast("string").alias("reference"),
            F.lit(0).alias("units"),
        )
    )


def escape_controls(text: Column) -> Column:
    """Break up control marks with a backslash; backslashes are doubled, so this can be undone."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in CONTROL:
        out = F.replace(out, F.lit(mark), F.lit(mark[0] + "\\" + mark[1:]))
    return out


def unescape_controls(text: Column) -> Column:
    """The text as it was before ``escape_controls``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of typed parts with ``kind`` (text, image,
    audio or document), ``text``, ``reference`` and ``units``. Turns are ordered by ``turn`` (nulls first), equal
    ones by role and content; repeated rows are turns of their own. Null roles, texts and part
    lists count as empty, and a part of an unknown kind is read as text.

    Returns ``conv_id``; ``formatted``; ``loss_spans``, the places (``start``, ``end`` in characters) of the
    assistant's contents; ``attachments``, each placeholder's ``kind``, ``reference`` and ``tokens`` in
    order; and ``attachment_tokens``, what they add to the text once expanded.
    """
    kinds = F.array(*map(F.lit, TOKENS_PER_UNIT))
    rates = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    attached = F.filter(F.coalesce("parts", F.array()), lambda p: F.coalesce(F.array_contains(kinds, p["kind"]), F.lit(False)))
    flat = F.transform(
        "parts",
        lambda p: F.when(F.array_contains(kinds, p["kind"]), F.concat(F.lit("<|"), p["kind"], F.lit("|>"))).otherwise(
            escape_controls(F.coalesce(p["text"], F.lit("")))
        ),
    )
    role = F.coalesce("role", F.lit(""))
    rows = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.concat(F.lit(TURN), escape_controls(role), F.lit(BODY)).alias("opening"),
        F.coalesce(F.array_join(flat, ""), F.lit("")).alias("content"),
        F.transform(attached, lambda p: F.struct(p["kind"].alias("kind"), p["reference"].alias("reference"), (F.coalesce(p["units"], F.lit(0)) * rates[p["kind"]]).alias("tokens"))).alias("attached"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    size = F.length("opening") + F.length("content") + F.lit(len(END))
    ended = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rows.withColumn("place", F.row_number().over(order)).withColumn("after", ended - F.lit(len(END)))
    span = F.when(F.col("role") == "assistant", F.struct((F.col("after") - F.length("content")).alias("start"), F.col("after").alias("end")))
    turn = F.struct("place", F.concat("opening", "content", F.lit(END)).alias("text"), span.alias("span"), "attached")
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return whole.select(
        "conv_id",
        F.array_join(F.col("turns.text"), "").alias("formatted"),
        F.filter(F.col("turns.span"), lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten(F.col("turns.attached")).alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda total, a: total + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    pieces = F.slice(F.split(formatted, re.escape(TURN)), 2, 1 << 30)

    def read(piece: Column) -> Column:
        halves = F.split(F.substring_index(piece, END, 1), re.escape(BODY))
        return F.struct(unescape_controls(halves[0]).alias("role"), unescape_controls(halves[1]).alias("text"))

    return F.transform(pieces, read)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    masked = F.transform(spans, lambda s: unescape_controls(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
    return F.array_join(masked, "")
