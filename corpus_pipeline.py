"""Turn raw documents into token ids for training.

Toxic documents go first, then exact and near duplicates; what is left is mixed
to the sources' target weights and encoded. ``run`` does all of it::

    python -c "import corpus_pipeline as c; from shelfrank.session import build_session; \\
               c.run(build_session(), '/data/corpus').show()"

The folder holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``) and ``labels.parquet`` (``doc_id``, ``toxic``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from shelfrank.session import discard, materialize


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python a few megabytes at a time, also while a returned table is written."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", near_dedup.BATCH_BYTES)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, learnt from the labels, doesn't call toxic.

    Null and empty texts stay, and so do all if no label says toxic.
    """
    bound_batches(spark)
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; null and empty texts are one."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts share four fifths of their runs of five words.

    Texts without words belong to no group.
    """
    bound_batches(spark)
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts drawn so that each source has its share of the words.

    Documents without words are left out; a null source is one of its own.
    """
    bound_batches(spark)
    return mixing.mix_texts(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and the text that they decode to; a null text has none."""
    bound_batches(spark)
    decoded = bpe.encode_documents(docs, bpe.default_rank_file(), decoded=True)
    return decoded.withColumn("text", decoded["decoded"].cast("string")).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each reads the table that the one before wrote."""
    docs, written = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        discard(*written)
        written = [docs]
    return docs
