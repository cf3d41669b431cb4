r"""Rebuild conversations from event logs and render them for training.

An event log holds messages as they came about: streamed pieces, edits and new
attempts.  Events are folded into each message's final text, and the messages of a
conversation become one string:

    <|im_start|>role
    text<|im_end|>

Control strings inside roles and texts get a backslash after their first
character, and one more if they have some already, so the result never holds a
false mark and ``unescaped`` restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: What may follow "<" or "[" in the control strings of common chat templates.
_TAILS = r"\||/?s>|/?INST\]|/?SYS>"
#: Kinds of events that replace what a message said before.
REPLACING = ("edit", "regenerate")


def escaped(text: Column) -> Column:
    """Take the effect from control strings in a text, reversibly."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_TAILS})", r"$1$2\\")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, rf"([<\[])(\\*)\\(?={_TAILS})", "$1$2")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events into messages: conv_id, position (from 0), role and text.

    ``events`` has conv_id, seq, kind, message, role and text.  A message's text
    is that of its last "edit" or "regenerate" event and of all events after it,
    joined in the order of seq; other kinds ("message", "delta") only add.
    Messages stand in the order of their first events.  NULL text and role count
    as empty; events with equal seq follow each other by kind and text.
    """
    own = Window.partitionBy("conv_id", "message")
    last = F.max(F.when(F.col("kind").isin(*REPLACING), F.col("seq"))).over(own)
    pieces = F.array_sort(F.collect_list(F.struct(
        "seq", "kind", F.coalesce("text", F.lit("")).alias("text"))))
    messages = (events.withColumns({"_last": last, "_first": F.min("seq").over(own)})
                .where("_last is null or seq is null or seq >= _last")
                .groupBy("conv_id", "message")
                .agg(F.min("_first").alias("first"), F.coalesce(F.max("role"), F.lit("")).alias("role"),
                     F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text")))
    order = Window.partitionBy("conv_id").orderBy("first", "message")
    return messages.select("conv_id", (F.row_number().over(order) - 1).alias("position"), "role", "text")


def rendered(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One training string per conversation: conv_id, formatted and loss_spans, the
    (start, length) in characters of every text of the role to learn from.  NULL
    text and role count as empty."""
    role = F.regexp_replace(F.regexp_replace(F.coalesce("role", F.lit("")), r"\\", r"\\\\"), "\n", r"\\n")
    head = F.concat(F.lit("<|im_start|>"), escaped(role), F.lit("\n"))
    body = escaped(F.coalesce("text", F.lit("")))
    turns = messages.select("conv_id", "position", F.col("role").eqNullSafe(learn_from).alias("learn"),
                            head.alias("head"), body.alias("body"))
    turn = F.concat("head", "body", F.lit("<|im_end|>\n"))
    before = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length(turn)).over(before), F.lit(0)) + F.length("head")
    placed = turns.select("conv_id", F.struct(
        "position", turn.alias("turn"), "learn", start.alias("start"), F.length("body").cast("long").alias("length")).alias("t"))
    return (placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
            .select("conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
                    F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(
                        t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans")))


def read_back(formatted: Column) -> Column:
    """The (role, text) turns of a rendered conversation."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    role = lambda t: unescaped(F.substring_index(F.substring(t, 13, 2**31 - 1), "\n", 1))
    plain = lambda r: F.array_join(F.transform(
        F.split(r, r"\\\\"), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")
    return F.transform(turns, lambda t: F.struct(
        plain(role(t)).alias("role"),
        unescaped(F.substring(t, F.locate("\n", t) + 1, F.length(t))).alias("text")))


def digests(conversations: DataFrame) -> DataFrame:
    """Sizes and checksums of rendered conversations, taken from the strings
    themselves: conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and
    formatted_chars."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss_spans", lambda s: unescaped(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    return (conversations.withColumns({"turns": read_back(F.col("formatted")), "loss": loss})
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(turns, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def turn_events(conversations: DataFrame) -> DataFrame:
    """Finished turns (conv_id, turn, role, text) as events, a message per row.

    Rows with the same turn are messages of their own, in the order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.row_number().over(order).alias("seq"),
        F.lit("message").alias("kind"), F.row_number().over(order).alias("message"), "role",
        F.col("text").cast("string").alias("text"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render finished conversations and return their digests."""
    return digests(rendered(final_messages(turn_events(conversations))))
