"""Turning conversation rows into training strings with a loss mask, in native expressions.

A conversation becomes one string of blocks. A block opens with its role, holds one or more
turns of that role and ends with ``</s>``:

    <|role|>user<|text|>first turn<|next|>second turn</s>

Adjacent turns of one role share a block, with ``<|next|>`` between them, so merging loses
nothing. Control strings inside roles and texts are escaped by one backslash after their
first character and restored by taking it away again; control strings that already carry
backslashes get one more, which makes the escape reversible for every input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.llm.tables import read_table

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "</s>"
# Bodies of the strings that models or this template treat as control, after their first character.
CONTROL = {"<": r"\|role\|>|\|text\|>|\|next\|>|/?s>|</?SYS>>", r"\[": r"/?INST\]"}


def escape(text: Column) -> Column:
    for first, rest in CONTROL.items():
        text = F.regexp_replace(text, rf"({first})(\\*)(?={rest})", r"$1\\$2")
    return text


def unescape(text: Column) -> Column:
    for first, rest in CONTROL.items():
        text = F.regexp_replace(text, rf"({first})\\(\\*)(?={rest})", "$1$2")
    return text


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists (start, length) in code points of the formatted string, 1-based,
    one for each turn of ``trained_role``; empty turns have length 0. Rows are ordered by
    turn, then role, then text; a null turn comes first, a null role or text is empty, and
    repeated rows all count. Only the four conversation columns are read, so extra columns
    cannot clash. No rows give no conversations.
    """
    turns = (
        conversations.groupBy("conv_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("turn"),
                        F.coalesce(F.col("role"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text"), F.lit("")).alias("text"),
                    )
                )
            ).alias("turns")
        )
    )
    # The opening of a turn depends on whether the turn before it has the same role.
    opening = lambda t, i: F.when((i > 0) & (F.get("turns", i - 1)["role"] == t["role"]), F.lit(NEXT)).otherwise(
        F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(ROLE), escape(t["role"]), F.lit(TEXT))
    )
    pieces = turns.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t, i: F.struct(opening(t, i).alias("opening"), escape(t["text"]).alias("text"), (t["role"] == trained_role).alias("trained")),
        ).alias("pieces"),
    )
    formatted = F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["opening"], p["text"])), ""), F.lit(END))
    widths = F.transform("pieces", lambda p: F.struct((F.length(p["opening"])).alias("opening"), F.length(p["text"]).alias("text"), p["trained"].alias("trained")))
    placed = pieces.select("conv_id", formatted.alias("formatted"), widths.alias("widths"))
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def place(state: Column, w: Column) -> Column:
        span = F.struct((state["at"] + w["opening"]).alias("start"), w["text"].alias("length"))
        spans = F.when(w["trained"], F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((state["at"] + w["opening"] + w["text"]).alias("at"), spans.alias("spans"))

    return placed.select("conv_id", "formatted", F.aggregate("widths", start, place, lambda s: s["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted string, in order."""
    blocks = F.filter(F.split(formatted, END), lambda b: b != "")

    def block_turns(block: Column) -> Column:
        body = F.split(F.substring_index(block, TEXT, -1), r"<\|next\|>")
        role = F.regexp_replace(F.substring_index(block, TEXT, 1), r"^<\|role\|>", "")
        return F.transform(body, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, block_turns))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, read back from the formatted string.

    They tell whether the roles and texts survive formatting and whether the loss mask
    covers exactly the assistant's words.
    """
    read = format_conversations(conversations).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"], s["length"]))), "").alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    listing = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listing, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do all stored conversations survive formatting? Their digests, one row each."""
    return chat_digests(read_table(spark, data_dir, "conversations"))
