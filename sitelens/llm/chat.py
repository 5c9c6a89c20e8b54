"""Training examples from conversations: one for every reply of the assistant.

A turn is written as ``<turn>role<text>text</turn>``. Inside roles and texts
``\\`` becomes ``\\b`` and ``<`` becomes ``\\l``, so that no text can hold a mark
and the original comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column) -> Column:
    return _replace(_replace(text, "\\", "\\b"), "<", "\\l")


def unescape(text: Column) -> Column:
    return _replace(_replace(text, "\\l", "<"), "\\b", "\\")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn, with all turns before it as context.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Columns:
    ``conv_id``; ``example``, from 0; ``text``, the context and this reply;
    ``loss_start`` and ``loss_chars``, the only characters of it to train on (the
    reply, without marks); and ``rest``, the turns after the last reply, which
    belong to no example's text and are empty on other rows. A conversation
    without a reply gives one row with nothing to train on.

    Turns are ordered by number (null first), then role and text; a repeated row
    is a turn of its own. Null roles and texts are empty. Rows without conv_id are
    one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    rows = rows.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t.role == ASSISTANT).alias("reply"),
        F.concat(F.lit("<turn>"), escape(t.role), F.lit("<text>")).alias("head"),
        escape(t.text).alias("body"))).alias("turns"))
    written = lambda turns: F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["body"], F.lit("</turn>"))), "")
    places = F.filter(F.transform("turns", lambda t, i: F.when(t["reply"], i)), lambda i: i.isNotNull())
    rows = rows.withColumn("places", places).select("conv_id", "turns", F.size("places").alias("n"),
                                                    F.posexplode_outer("places").alias("example", "at"))
    turns, at = F.col("turns"), F.col("at")
    before = F.when(at.isNull(), F.lit("")).otherwise(written(F.slice(turns, F.lit(1), F.coalesce(at, F.lit(0)))))
    reply = F.get(turns, at)
    last = at.isNull() | (F.col("example") == F.col("n") - 1)
    after = F.slice(turns, F.coalesce(at + 2, F.lit(1)), F.size(turns))
    return rows.select(
        "conv_id", F.coalesce("example", F.lit(0)).alias("example"), before.alias("before"),
        F.coalesce(reply["head"], F.lit("")).alias("head"), F.coalesce(reply["body"], F.lit("")).alias("body"),
        F.when(last, written(after)).otherwise(F.lit("")).alias("rest"), at.isNotNull().alias("any"),
    ).select(
        "conv_id", "example",
        F.concat("before", "head", "body", F.when(F.col("any"), F.lit("</turn>")).otherwise(F.lit(""))).alias("text"),
        (F.length("before") + F.length("head")).alias("loss_start"), F.length("body").alias("loss_chars"), "rest")


def read_turns(text: Column) -> Column:
    """The turns of written text, as an array of (role, text)."""
    parts = F.filter(F.split(text, "</turn>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, 7, 1 << 30), "<text>", 1)).alias("role"),
        unescape(F.substring_index(p, "<text>", -1)).alias("text")))


def examples_digest(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their text.

    Number and digest of all turns; number and digest of the characters that are
    trained on, in order; and the length of the conversation as written.
    """
    loss = unescape(F.col("text").substr(F.col("loss_start") + 1, F.col("loss_chars")))
    rows = examples.groupBy("conv_id").agg(
        F.max_by(F.concat("text", "rest"), "example").alias("written"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", loss.alias("loss")))),
                                 lambda e: e.loss), "").alias("loss"))
    turns = read_turns(F.col("written"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return rows.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("written").cast("long").alias("formatted_chars"))
