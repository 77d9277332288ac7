"""Formatting conversations of typed content parts as training text, with native column expressions only.

A turn becomes ``<turn role>``, a line break, its parts and ``</turn>``.  Text parts are
escaped, so ``<`` only ever starts a control string and any text can be read back.  Other
parts become placeholders in order, and their references and token counts are recorded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens that a model spends on one unit of an attachment: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}

_END = "</turn>\n"


def escape(text: Column) -> Column:
    """Rewrite backslashes and angle brackets, reversibly."""
    for plain, coded in (("\\", "\\b"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for plain, coded in ((">", "\\g"), ("<", "\\l"), ("\\", "\\b")):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def text_parts(text: Column) -> Column:
    """A message of plain text as a list with one text part."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), none.cast("string").alias("ref"), none.cast("double").alias("units")))


def _visit(done: Column, part: Column, learn: Column, tokens_per_unit: dict[str, int]) -> Column:
    """Add one part to the turn's text, to the spans to learn and to the attachments."""
    is_text = part["kind"].eqNullSafe("text")
    known = part["kind"].isin(list(tokens_per_unit))
    kind = F.when(known, part["kind"]).otherwise(F.lit("attachment"))
    piece = F.when(is_text, escape(F.coalesce(part["text"], F.lit("")))).otherwise(F.concat(F.lit("<"), kind, F.lit(">")))
    each = F.coalesce(*[F.when(part["kind"] == k, F.lit(n)) for k, n in tokens_per_unit.items()], F.lit(0))
    tokens = F.ceil(F.coalesce(part["units"], F.lit(1.0)) * each).cast("long")
    span = F.struct((F.length(done["text"]) + 1).alias("start"), F.length(piece).alias("chars"))
    attachment = F.struct(kind.alias("kind"), part["ref"].alias("ref"), tokens.alias("tokens"))
    return F.struct(
        F.concat(done["text"], piece).alias("text"),
        F.when(is_text & learn, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        F.when(is_text, done["attachments"]).otherwise(F.concat(done["attachments"], F.array(attachment))).alias("attachments"),
    )


def format_chats(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts",
    learn_role: str = "assistant", tokens_per_unit: dict[str, int] | None = None,
) -> DataFrame:
    """One row per conversation: its formatted text, what to learn from and its attachments.

    ``parts`` is a list of ``kind, text, ref, units``.  Returns ``<conversation>, formatted,
    loss_spans, attachments, attachment_tokens``.  A loss span names a turn, counted from
    zero, and the characters of a text part of ``learn_role`` in it.  Attachments stand in
    the order of their placeholders; unknown kinds cost no tokens, and missing units count
    as one.  Turns follow ``turn``, then role and text where it ties; repeated rows stay.  A
    null role, text or list of parts is empty.
    """
    learn = F.col(role).eqNullSafe(learn_role)
    start = F.struct(
        F.concat(F.lit("<turn "), escape(F.coalesce(F.col(role), F.lit(""))), F.lit(">\n")).alias("text"),
        F.array().cast("array<struct<start:int,chars:int>>").alias("spans"),
        F.array().cast("array<struct<kind:string,ref:string,tokens:bigint>>").alias("attachments"),
    )
    listed = F.coalesce(F.col(parts), F.array().cast(messages.schema[parts].dataType))
    turns = messages.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.aggregate(listed, start, lambda done, part: _visit(done, part, learn, tokens_per_unit or TOKENS_PER_UNIT)).alias("t"),
    )
    ordered = F.sort_array(F.collect_list(F.struct("turn", "t.text", "t.spans", "t.attachments")))
    chats = turns.groupBy("conversation").agg(ordered.alias("turns"))
    of_turn = F.transform("turns", lambda t, at: F.transform(t["spans"], lambda s: F.struct(at.alias("turn"), s["start"], s["chars"])))
    attachments = F.flatten("turns.attachments")
    return chats.select(
        F.col("conversation").alias(conversation),
        F.concat(F.array_join("turns.text", _END), F.lit(_END)).alias("formatted"),
        F.flatten(of_turn).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"),
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """Add what the formatted text holds: ``turns``, a list of ``role, text``, and ``learned``, the text under the loss spans.

    Placeholders of attachments are left out of the texts.
    """
    pieces = F.split("formatted", _END)
    with_pieces = chats.withColumn("_pieces", F.slice(pieces, 1, F.size(pieces) - 1))

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, ">\n", 1)
        body = F.substring(piece, F.length(head) + 3, F.length(piece))
        role = F.substring(head, F.lit(len("<turn ") + 1), F.length(head))
        return F.struct(unescape(role).alias("role"), unescape(F.regexp_replace(body, "<[^>]*>", "")).alias("text"))

    learned = F.transform("loss_spans", lambda s: unescape(F.substring(F.get("_pieces", s["turn"]), s["start"], s["chars"])))
    return with_pieces.select(
        *chats.columns, F.transform("_pieces", turn).alias("turns"), F.array_join(learned, "").alias("learned")
    )
