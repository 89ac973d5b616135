"""Format conversations for training, reversibly.

The turns of a conversation are collected and sorted; adjacent turns of one role
are merged into one block. A block reads

    <|turn|>ROLE<|text|>FIRST TEXT<|next|>SECOND TEXT<|end|>

Control strings inside roles and texts are made inert: every ``<``, ``[`` and
backslash is followed by an added backslash, so neither the marks above nor those
of other common templates can appear, and taking the added ones away restores
the text. The formatted conversation comes with its segments, each marked as
counting towards the training loss or not. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def _join(texts: Column) -> Column:
    return F.array_join(texts, "")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``(conv_id, formatted, segments)``.

    ``segments`` are ``(text, loss)`` pairs whose texts make up ``formatted``; exactly
    the texts of ``loss_roles`` have ``loss`` set. Turns are ordered by ``turn`` (NULL
    first), then role and text. NULL roles and texts count as empty, and NULL ids
    form one conversation. Repeated rows are turns of their own. Other columns are
    ignored.
    """
    cleaned = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
        *(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))))
    sorted_turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text", escape(F.col("text")).alias("escaped"))))
    grouped = cleaned.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    turns_of = F.col("turns")
    starts = F.filter(F.sequence(F.lit(0), F.size(turns_of) - 1),
                      lambda i: (i == 0) | (F.get(turns_of, i)["role"] != F.get(turns_of, i - 1)["role"]))
    merged = F.transform(F.col("starts"), lambda start, i: F.struct(
        F.get(turns_of, start)["role"].alias("role"),
        F.slice(turns_of, start + 1, F.coalesce(F.get(F.col("starts"), i + 1), F.size(turns_of)) - start)["escaped"].alias("texts")))

    def segments(block: Column) -> Column:
        no = F.lit(False)
        texts = F.transform(block["texts"], lambda t, i: F.array(
            _segment(F.when(i > 0, NEXT).otherwise(""), no), _segment(t, block["role"].isin(*loss_roles))))
        head = _segment(F.concat(F.lit(TURN), escape(block["role"]), F.lit(TEXT)), no)
        return F.concat(F.array(head), F.flatten(texts), F.array(_segment(F.lit(END), no)))

    return (grouped.withColumn("starts", starts).withColumn("blocks", merged)
            .select("conv_id", F.flatten(F.transform("blocks", segments)).alias("segments"))
            .select("conv_id", _join(F.col("segments")["text"]).alias("formatted"), "segments"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``(role, text)``."""

    def parts(value: Column, mark: str) -> Column:
        return F.split(value, rf"\Q{mark}\E")

    def turns(block: Column) -> Column:
        role_and_texts = parts(F.replace(block, F.lit(END), F.lit("")), TEXT)
        role = unescape(F.get(role_and_texts, F.lit(0)))
        return F.transform(parts(F.get(role_and_texts, F.lit(1)), NEXT),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = parts(formatted, TURN)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), turns))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the output, to compare them with their source.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_chars`` and ``loss_sha256`` cover all text under the loss mask, unescaped.
    """
    loss = _join(F.filter("segments", lambda s: s["loss"])["text"])
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (formatted.select("conv_id", parse_turns(F.col("formatted")).alias("turns"), unescape(loss).alias("loss"),
                             F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(_join(lines), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
