"""Jobs that score sessions with the model-free click-through rate and
measure it per session: a baseline every trained ranker must beat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import metrics as mx
from shelfrank.operators.rollups import CONTENT_CTR
from shelfrank.plans.common import open_sources, signal
from shelfrank.plans.splits import split_rows
from shelfrank.sources import Sources
from shelfrank.sources.schemas import CONTENT, LABELS, SESSION, TERM


def with_ctr_score(src: Sources, rows: DataFrame, out: str = "score") -> DataFrame:
    """Add the product's search click-through rate as ``out``, 0 where absent."""
    ctr = signal(src, CONTENT_CTR)
    if ctr is None:
        return rows.withColumn(out, F.lit(0.0))
    joined = rows.join(ctr.select(CONTENT, "content_ctr"), on=CONTENT, how="left")
    return joined.withColumn(out, F.coalesce(F.col("content_ctr"), F.lit(0.0))).drop("content_ctr")


def session_ndcg(spark: SparkSession, root: str) -> DataFrame:
    """Mean NDCG@10 of the click-through-rate score over training sessions, per label."""
    src = open_sources(spark, root)
    scored = with_ctr_score(src, src.load("train_sessions"))
    return mx.session_ndcg(scored, LABELS, "score", k=10)


def session_auc(spark: SparkSession, root: str) -> DataFrame:
    """Mean session AUC of the click-through-rate score over training sessions, per label."""
    src = open_sources(spark, root)
    scored = with_ctr_score(src, src.load("train_sessions"))
    return mx.session_auc(scored, LABELS, "score")


def ctr_baseline_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Validation NDCG@10 and session AUC of the click-through-rate score."""
    src = open_sources(spark, root)
    val = split_rows(src.load("train_sessions")).where(F.col("split") == "validation")
    scored = with_ctr_score(src, val)
    labels = ["clicked", "ordered"]
    per = mx.per_session_metrics(mx.long_labels(scored, labels, "score"), k=10)
    return mx.summarize(per, labels).select(
        "label",
        F.col("ndcg").alias("ndcg_at_10"),
        "ndcg_sessions",
        "mean_auc",
        "auc_sessions",
    )


def session_ndcg_by_term(spark: SparkSession, root: str) -> DataFrame:
    """Mean NDCG@10 for clicks of the click-through-rate score, per search term.

    Training rows are grouped by (term, session); each group is one ranking.
    Every term of the training sessions appears, the null term included;
    terms with no session to average report 0.0 over 0 sessions.
    """
    src = open_sources(spark, root)
    train = src.load("train_sessions")
    scored = with_ctr_score(src, train)
    long = mx.long_labels(scored, ["clicked"], "score", keys=(TERM, SESSION))
    per = mx.per_session_metrics(long, k=10, keys=(TERM, SESSION))
    agg = per.groupBy(TERM).agg(F.avg("ndcg").alias("ndcg"), F.count("ndcg").alias("sessions"))
    terms = train.select(TERM).distinct()
    joined = terms.join(agg.withColumnRenamed(TERM, "_t"), terms[TERM].eqNullSafe(F.col("_t")), "left")
    return joined.select(
        TERM,
        F.coalesce("ndcg", F.lit(0.0)).alias("ndcg"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
    )
