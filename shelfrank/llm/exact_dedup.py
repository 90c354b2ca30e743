"""Exact duplicates of document texts, found without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import materialize

#: Tasks that may hold winners of one text before the last step.
SALTS = 32


def _text(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"], F.lit(""))


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _combine(rows: DataFrame, first: list[Column], again: list[Column]) -> DataFrame:
    """One row per digest and full text, combined in three steps.

    Map tasks combine their own rows, the winners of each text meet in up to
    ``SALTS`` tasks, and one row from each of those meets in the last. The text
    is part of the key throughout, so equal digests never stand for equal texts.
    """
    salted = rows.withColumn("salt", F.spark_partition_id() % SALTS)
    return salted.groupBy("digest", "body", "salt").agg(*first).groupBy("digest", "body").agg(*again)


def exact_duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] | None = None) -> DataFrame:
    """Group rows of equal text; the row with the largest ``doc_id`` stays.

    Reads ``doc_id`` and ``text`` of ``docs`` and ignores other columns. Returns
    one row per row: ``doc_id``, ``keep_id``, ``group_size`` (rows with this
    text), ``kept`` and ``text_sha256`` (what ``digest`` gives). Null and empty texts are equal. A row
    without ``doc_id`` stays only if no row of its group has one. Rows that
    repeat both ``doc_id`` and text are marked alike.

    Rows find their group by digest. Should different texts share one, those
    rows find it by their text instead.
    """
    rows = docs.select("doc_id", _text(docs).alias("body")).withColumn("digest", (digest or _sha256)(F.col("body")))
    groups = _combine(
        rows,
        [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")],
        [F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")],
    )
    winners = materialize(groups.drop("body"))
    shared = winners.groupBy("digest").count().where("count > 1").select("digest")
    if shared.isEmpty():
        found = rows.drop("body").join(winners, "digest")
    else:
        found = rows.join(groups, ["digest", "body"]).drop("body")
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One whole row of ``docs`` for each distinct text: that of the largest ``doc_id``.

    Null and empty texts are equal. Among rows that repeat the ``doc_id`` too,
    any one stays.
    """
    rest = F.struct(F.struct(*(c for c in docs.columns if c != "text")).alias("columns"), F.col("text").isNull().alias("no_text"))
    rows = docs.select(_text(docs).alias("body"), F.struct("doc_id").alias("rank"), rest.alias("rest"))
    rows = rows.withColumn("digest", F.sha2("body", 256))
    best = [F.max_by("rest", "rank").alias("rest"), F.max("rank").alias("rank")]
    kept = _combine(rows, best, best)
    text = F.when(~F.col("rest.no_text"), F.col("body")).alias("text")
    return kept.select(*(text if c == "text" else F.col(f"rest.columns.`{c}`") for c in docs.columns))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate groups of all ``documents``."""
    return exact_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
