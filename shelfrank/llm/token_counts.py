"""Document lengths in tokens, and what any context limit keeps of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.bpe import default_rank_file, encode_documents
from shelfrank.session import materialize

#: Lengths whose suffix sums are made in one task.
SPAN = 1024


def length_table(lengths: DataFrame) -> DataFrame:
    """Histogram of ``n_tokens`` with suffix sums over all longer documents.

    One row for each length that occurs: ``length``, ``docs``; ``docs_over``
    and ``tokens_over`` (documents longer than that, and their tokens);
    ``docs_share`` (share of documents that are no longer: the quantile that
    this length answers); ``tokens_kept`` and ``tokens_cut`` (tokens that a
    context limit of this length keeps and cuts off). Null lengths count as 0.
    An empty input gives an empty table.

    The histogram is written down once, with a row for each length. Its suffix sums are
    made within spans of ``SPAN`` lengths and then over the spans' totals, of
    which there is one for every ``SPAN`` tokens of the longest document.
    """
    counts = materialize(
        lengths.groupBy(F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("length")).agg(F.count("*").alias("docs"))
    )
    counts = counts.withColumn("tokens", F.col("length") * F.col("docs")).withColumn(
        "span", F.floor(F.col("length") / SPAN)
    )
    longer = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = (
        counts.groupBy("span")
        .agg(F.sum("docs").alias("d"), F.sum("tokens").alias("t"))
        .select(
            "span",
            F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("docs_above"),
            F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("tokens_above"),
            F.sum("d").over(whole).alias("all_docs"),
            F.sum("t").over(whole).alias("all_tokens"),
        )
    )
    inside = Window.partitionBy("span").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    over = counts.join(spans, "span").select(
        "length",
        "docs",
        "all_docs",
        "all_tokens",
        (F.col("docs_above") + F.coalesce(F.sum("docs").over(inside), F.lit(0))).alias("docs_over"),
        (F.col("tokens_above") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))).alias("tokens_over"),
    )
    cut = F.col("tokens_over") - F.col("length") * F.col("docs_over")
    return over.select(
        "length",
        "docs",
        "docs_over",
        "tokens_over",
        (1 - F.col("docs_over") / F.col("all_docs")).alias("docs_share"),
        (F.col("all_tokens") - cut).alias("tokens_kept"),
        cut.alias("tokens_cut"),
    )


def kept_at(table: DataFrame, limit: int) -> DataFrame:
    """Tokens that any limit keeps and cuts, from the nearest row of ``length_table``.

    Between two lengths that occur, every longer document keeps one more token
    for each step of the limit.
    """
    below = table.where(F.col("length") <= limit).agg(F.max_by(F.struct("*"), "length").alias("r"))
    more = (limit - F.col("r.length")) * F.col("r.docs_over")
    none = table.agg(F.sum(F.col("length") * F.col("docs")).alias("total"), F.sum("docs").alias("docs"))
    return below.crossJoin(none).select(
        F.lit(limit).alias("limit"),
        F.coalesce(F.col("r.tokens_kept") + more, limit * F.col("docs"), F.lit(0)).alias("tokens_kept"),
        F.coalesce(F.col("r.tokens_cut") - more, F.col("total") - limit * F.col("docs"), F.lit(0)).alias("tokens_cut"),
    )


def token_length_table(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """The length table of all ``documents``, encoded with byte-level BPE."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("text")
    return length_table(encode_documents(docs, rank_file or default_rank_file()))
