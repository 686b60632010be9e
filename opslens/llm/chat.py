"""Rebuild conversations from event logs and render them as marked-up training text with a loss mask.

A log holds, in sequence, events of four kinds: ``message`` begins a message,
``delta`` adds text to it, and ``edit`` and ``regenerate`` put new text in place of
all it had so far. Folding them leaves the final messages of each conversation.

The markup sets each message between control strings. Where a text itself holds the
beginning of a control string, a backslash is put into it; reading takes it out again.
Everything is done in Spark's own functions. All events of a conversation meet in one
task, as its text is one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
#: The role whose texts are learned.
LEARNED = "assistant"


def escaped(text: Column) -> Column:
    """Put one more backslash between each ``<`` and ``|`` that only backslashes part."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def escaped_role(role: Column) -> Column:
    """A role in one line: line breaks, and what stands for them, are written as character references."""
    return escaped(F.replace(F.replace(role, F.lit("&"), F.lit("&amp;")), F.lit("\n"), F.lit("&#10;")))


def unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("&#10;"), F.lit("\n")), F.lit("&amp;"), F.lit("&"))


def fold_events(log: DataFrame) -> DataFrame:
    """``(conv_id, messages)``: each conversation's final messages as an array of ``role`` and ``text``.

    ``log`` has the columns conv_id, seq, kind, role and text; others are ignored.
    Events of equal ``seq`` go by kind, role and text, those without one first;
    repeated rows count each time. NULL texts and roles are read as empty, a NULL kind as
    ``message``; a conversation's first event begins a message whatever its kind. A
    message has the role of its first event. NULL is a conversation of its own.
    """
    events = log.select(
        "conv_id",
        "seq",
        F.coalesce("kind", F.lit("message")).alias("kind"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("seq", F.desc("kind"), "role", "text")
    numbered = (
        events.withColumn("at", F.row_number().over(in_order))
        .withColumn("begins", (F.col("kind") == "message") | (F.col("at") == 1))
        .withColumn("message", F.sum(F.col("begins").cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    anew = F.when(F.col("kind") != "delta", F.col("at"))
    parts = numbered.groupBy("conv_id", "message").agg(
        F.min_by("role", "at").alias("role"),
        F.coalesce(F.max(anew), F.lit(0)).alias("from"),
        F.collect_list(F.struct("at", "text")).alias("parts"),
    )
    text = F.array_join(F.transform(F.array_sort(F.filter("parts", lambda p: p["at"] >= F.col("from"))), lambda p: p["text"]), "")
    messages = parts.select("conv_id", F.struct("message", "role", text.alias("text")).alias("m")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("m")).alias("m")
    )
    return messages.select("conv_id", F.transform("m", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text"))).alias("messages"))


def render(conversations: DataFrame) -> DataFrame:
    """``(conv_id, parts)``: the marked-up text in parts, each with ``text`` and whether it counts in the ``loss``.

    The parts joined are the whole text. Exactly the texts of the learned role count.
    A line break in a role is written as a character reference.
    """
    head = lambda m: F.concat(F.lit(BEGIN), escaped_role(m["role"]), F.lit("\n"))

    def parts(m: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(head(m), F.lit(False)), piece(escaped(m["text"]), m["role"] == LEARNED), piece(F.lit(END), F.lit(False)))

    return conversations.select("conv_id", F.flatten(F.transform("messages", parts)).alias("parts"))


def format_conversations(log: DataFrame) -> DataFrame:
    return render(fold_events(log))


def read_messages(formatted: Column) -> Column:
    """The messages of a marked-up text as an array of ``role`` and ``text``."""
    turns = F.split(formatted, r"<\|im_start\|>", -1)

    def message(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substring(turn, F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(END))
        return F.struct(unescaped_role(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.slice(turns, F.lit(2), F.greatest(F.size(turns) - 1, F.lit(0))), message)


def learned_text(parts: Column) -> Column:
    """All text under the loss mask, as it was before markup."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")
