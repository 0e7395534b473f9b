"""Conversations from their event logs, and training text from conversations, with SQL functions only.

Events of a conversation are in order of ``seq``. A ``delta`` adds to its
message, an ``edit`` replaces the message's text, and a ``regenerate`` starts it
anew. The template marks turns with control strings; the same strings inside a
text are escaped, and the escaping can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """No control string is left: ``<|`` gets a ``!`` in between, and so does every ``<!|`` and the like."""
    return F.regexp_replace(text, r"<(!*)\|", r"<!$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<!(!*)\|", r"<$1|")


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, message, role, text`` from ``conv_id, seq, message, kind, role, text``.

    Repeated events count once. A NULL text is empty; the role is that of the message's first
    event that has one, else empty. An unknown kind counts as a ``delta``. Events
    without a ``seq`` come first.
    """
    event = F.struct(F.coalesce("seq", F.lit(-(2**63))).alias("seq"), F.col("kind").isin("edit", "regenerate").alias("anew"), F.coalesce("text", F.lit("")).alias("text"), "role")
    log = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("log"))
    anew = F.coalesce(F.array_max(F.transform(F.filter("log", lambda e: e["anew"]), lambda e: e["seq"])), F.lit(-(2**63)))
    kept = F.filter("log", lambda e: F.coalesce(e["seq"] >= F.col("anew"), F.lit(False)))
    role = F.try_element_at(F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull()), F.lit(1))
    return log.withColumn("anew", anew).select(
        "conv_id", "message", F.coalesce(role, F.lit("")).alias("role"), F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss``: each conversation as one text, and where its assistant texts are.

    ``loss`` has ``start`` and ``length`` of every assistant text in code points, in order. A
    line break in a role becomes a space.
    """
    role = escape(F.translate("role", "\n", " "))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    parts = messages.select("conv_id", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    placed = parts.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    span = F.when(F.col("role") == "assistant", F.struct("start", F.length("body").cast("long").alias("length")))
    turn = F.struct("message", F.concat("head", "body", F.lit(END)).alias("turn"))
    return placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.array_sort(F.collect_list(span)).alias("loss")).select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"), "loss")


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of every turn of a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(START) + 1, 2**31 - 1), "\n", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"\A[^\n]*\n", "")).alias("text")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader finds in the output of :func:`render`: turns, their digest, and the text that counts for the loss."""
    read = formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", loss_text(F.col("formatted"), F.col("loss")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
