"""Conversations from messages that quote each other, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.session import discard, materialize

#: The marks in front of a quoted line, and a line that introduces a quote.
_MARKS = r"^(?:[ \t]*>)+"
_INTRODUCTION = r"(?m)^[^\n>]*\bwrote:[ \t]*\n(?:[ \t]*\n)?(?=[ \t]*>)"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def _lines(body: Column) -> Column:
    """Each line's quote level and its text without marks."""
    text = F.regexp_replace(F.regexp_replace(F.coalesce(body, F.lit("")), "\r\n?", "\n"), _INTRODUCTION, "")
    return F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(_level(line).alias("level"), F.regexp_replace(line, _MARKS + "[ \t]?", "").alias("text")),
    )


def _at_level(lines: Column, level: Column) -> Column:
    """The text of one quote level; other lines leave a gap."""
    return F.array_join(F.transform(lines, lambda x: F.when(x["level"] == level, x["text"]).otherwise("")), "\n")


def _passages(text: Column) -> Column:
    """Hashes of the paragraphs of a text, letter case and white space aside."""
    words = F.transform(
        F.split(text, r"\n[ \t]*\n"), lambda p: F.trim(F.regexp_replace(F.lower(p), r"\s+", " "))
    )
    return F.transform(F.array_distinct(F.filter(words, lambda p: p != "")), lambda p: F.sha2(p, 256))


def _to_roots(parents: DataFrame) -> DataFrame:
    """Follow every message's parents to the first one, in steps that double in length.

    Only messages that have not arrived take another step.
    """
    first = F.coalesce("parent_id", "message_id")
    step = materialize(
        parents.select(
            "message_id", first.alias("root"), F.col("parent_id").isNotNull().cast("long").alias("depth")
        ).withColumn("arrived", F.col("depth") == 0)
    )
    while not step.where("not arrived").isEmpty():
        above = step.select(
            F.col("message_id").alias("root"),
            F.col("root").alias("further"),
            F.col("depth").alias("more"),
            F.col("arrived").alias("there"),
        )
        moved = (
            step.where("not arrived")
            .join(above, "root")
            .select("message_id", F.col("further").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), "there")
        )
        longer = materialize(step.where("arrived").union(moved))
        discard(step)
        step = longer
    return step


def _with_originals(quotes: DataFrame, written: DataFrame) -> DataFrame:
    """Quotes with the latest earlier message that wrote their passage, as ``original``.

    Passages are dealt in order of time into ranges of about equal size, so that
    a frequent one spans several. A quote without a writer in its own range can
    only have the last one of all earlier ranges.
    """
    key, writer = ["topic", "passage"], F.struct("sent", "message_id")
    columns = [*key, "sent", "message_id"]
    ranges = materialize(
        quotes.select(*columns, "level", F.lit(False).alias("own"))
        .union(written.select(*columns, F.lit(0), F.lit(True)))
        .repartitionByRange(*columns)
        .withColumn("range", F.spark_partition_id())
    )
    last = F.max(F.when(F.col("own"), F.struct(*key, writer.alias("writer"))))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranges.groupBy("range").agg(last.alias("end")).select("range", F.max("end").over(earlier).alias("end"))
    # Of one message, the quotes come before its own passages: none quotes itself.
    so_far = Window.partitionBy("range", *key).orderBy("sent", "message_id", "own").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same = (F.col("end.topic") == F.col("topic")) & (F.col("end.passage") == F.col("passage"))
    return (
        ranges.withColumn("here", F.max(F.when(F.col("own"), writer)).over(so_far))
        .where("not own")
        .join(F.broadcast(ends), "range")
        .withColumn("original", F.coalesce("here", F.when(same, F.col("end.writer"))))
        .where("original is not null")
        .select("message_id", "level", "original")
    )


def reply_threads(messages: DataFrame) -> DataFrame:
    """Link messages to those they quote and order them as conversations.

    Reads ``message_id`` (bigint, unique), ``topic`` (messages of different
    topics aren't linked, null is a topic too), ``sent`` (bigint, a time),
    ``role`` and ``body``. Returns one row per message: ``conversation_id`` (the
    message that began it), ``depth`` (replies from there to this one), ``sent``,
    ``message_id``, ``parent_id``, ``role`` and ``text`` without quotes. Ordered
    by ``depth``, ``sent`` and ``message_id``, a conversation shows every reply
    after the message that it answers.

    Quoted passages are compared by a hash of their words with the own passages
    of earlier messages. The parent is found through the shallowest quote that
    has an original; of several, the latest message counts. A passage that was
    written more than once belongs to the latest message before the quote that
    wrote it. Messages without such a quote begin a conversation. A null body is
    an empty text; rows without ``message_id`` are left out, and of rows that
    repeat one the earliest stays.
    """
    read = materialize(
        messages.where(F.col("message_id").isNotNull())
        .select(
            F.col("message_id").cast("bigint").alias("message_id"),
            F.coalesce(F.col("topic").cast("string"), F.lit("")).alias("topic"),
            F.coalesce(F.col("sent").cast("bigint"), F.lit(0)).alias("sent"),
            F.col("role").cast("string").alias("role"),
            _lines(F.col("body")).alias("lines"),
        )
        .groupBy("message_id")
        .agg(F.min(F.struct("sent", "topic", "role", "lines")).alias("m"))
        .select("message_id", "m.*")
    )
    deepest = F.array_max(F.transform("lines", lambda x: x["level"]))
    written = read.select(
        "message_id", "topic", "sent", F.explode(_passages(_at_level(F.col("lines"), F.lit(0)))).alias("passage")
    )
    quotes = (
        read.where(deepest > 0)
        .select("message_id", "topic", "sent", "lines", F.explode(F.sequence(F.lit(1), deepest)).alias("level"))
        .select("message_id", "topic", "sent", "level", F.explode(_passages(_at_level(F.col("lines"), F.col("level")))).alias("passage"))
    )
    parents = (
        _with_originals(quotes, written)
        .groupBy("message_id")
        .agg(F.max(F.struct((-F.col("level")).alias("near"), "original")).alias("best"))
        .select("message_id", F.col("best.original.message_id").alias("parent_id"))
    )
    linked = materialize(read.select("message_id", "sent").join(parents, "message_id", "left"))
    placed = _to_roots(linked)
    text = F.trim(F.regexp_replace(_at_level(F.col("lines"), F.lit(0)), r"\n(?:[ \t]*\n)+", "\n\n"))
    return (
        read.select("message_id", "sent", "role", F.regexp_replace(text, r"^\s+|\s+$", "").alias("text"))
        .join(linked.select("message_id", "parent_id"), "message_id")
        .join(placed.select("message_id", "root", "depth"), "message_id")
        .select(
            F.col("root").alias("conversation_id"),
            "depth",
            "sent",
            "message_id",
            "parent_id",
            "role",
            "text",
        )
    )
