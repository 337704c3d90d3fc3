"""Conversations as training examples, one for every reply.

Each assistant turn becomes an example with all turns before it as context, and only the reply's
text is to be learned.  The template writes a turn as ``<|role|>``, a line feed, the text and
``<|end|>`` with a line feed.  Strings that a tokenizer or template could take for a mark get a
``~`` after their first character, so that no text can end a turn or open one; reading takes it
out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END = "<|end|>\n"
# What makes a mark of "<", "|" or "[" before it: <| |> <s> </s> [INST] [/INST] <<SYS>> <</SYS>>
_MARK = r"(?=\||>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<|\[])(~*){_MARK}", "$1~$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<|\[])~(~*){_MARK}", "$1$2")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_end) for every assistant turn.

    ``conversations`` has a row for each turn: conv_id, turn, role, text.  Characters
    ``loss_start`` to ``loss_end`` of ``text`` (from 0, end excluded) are to be learned.  A
    conversation that doesn't end with a reply has one more example, with all of its turns and
    nothing to learn, so that no turn is lost.  Turns with the same number are ordered by role and
    text, repeated rows are turns of their own, and null roles and texts are empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    opened = F.transform("turns", lambda t: F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>\n")))
    grouped = grouped.select("conv_id", F.col("turns.role").alias("roles"), opened.alias("opened"),
                             F.transform("turns", lambda t: escape(t["text"])).alias("texts"))
    count = F.size("roles")
    replies = F.filter(F.sequence(F.lit(1), count), lambda i: F.element_at("roles", i) == "assistant")
    rest = F.when(F.element_at("roles", -1) != "assistant", F.array(count + 1)).otherwise(F.array().cast("array<int>"))
    example = grouped.withColumn("turns", F.zip_with("opened", "texts", lambda o, t: F.concat(o, t, F.lit(_END)))).select(
        "*", F.explode(F.concat(replies, rest)).alias("example"))
    before = F.array_join(F.slice("turns", F.lit(1), F.col("example") - 1), "")
    reply = F.coalesce(F.get("texts", F.col("example") - 1), F.lit(""))
    return example.select(
        "conv_id", "example", F.concat(before, F.coalesce(F.get("opened", F.col("example") - 1), F.lit(""))).alias("before"),
        reply.alias("reply"), F.when(F.col("example") <= count, _END).otherwise("").alias("end")).select(
        "conv_id", "example", F.concat("before", "reply", "end").alias("text"), F.length("before").alias("loss_start"),
        (F.length("before") + F.length("reply")).alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted text."""
    written = F.filter(F.split(text, r"<\|end\|>\n"), lambda t: t != "")
    return F.transform(written, lambda t: F.struct(
        unescape(F.substring(F.substring_index(t, "|>\n", 1), F.lit(3), F.length(t))).alias("role"),
        unescape(F.substring(t, F.length(F.substring_index(t, "|>\n", 1)) + 4, F.length(t))).alias("text")))


def read_learned(text: Column, start: Column, end: Column) -> Column:
    """The text to be learned from a formatted example."""
    return unescape(F.substring(text, start + 1, end - start))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Turns and learned text of every conversation, read back from its examples.

    Returns conv_id, n_turns, turns_sha256 (of role, text and a line feed after each),
    loss_chars, loss_sha256 and formatted_chars.
    """
    learned = F.struct("example", read_learned(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("text"))
    grouped = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"), F.array_sort(F.collect_list(learned)).alias("learned"),
        F.sum(F.length("text")).alias("formatted_chars"))
    grouped = grouped.select("conv_id", read_turns(F.col("whole")).alias("turns"),
                             F.array_join("learned.text", "").alias("learned"), "formatted_chars")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return grouped.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
