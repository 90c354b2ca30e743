"""Jobs that blend per-action scores and write ordered product lists.

Without trained models, four model-free signals stand in for the per-action
scores: product click-through rate (click), product conversion rate (order)
and the user's own cart and favourite ratios for the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import ranking as rk
from shelfrank.operators.rollups import CONTENT_CVR, USER_CONTENT_FUNNEL
from shelfrank.plans.common import open_sources, signal
from shelfrank.plans.evaluation import with_ctr_score
from shelfrank.session import new_work_path
from shelfrank.sources import Sources
from shelfrank.sources.schemas import CONTENT, SESSION, USER
from shelfrank.sources.sinks import read_ranking_csv, write_ranking_csv


def stand_in_scores(src: Sources, rows: DataFrame) -> DataFrame:
    """click, order, cart and favourite scores from log rates, 0 where absent."""
    out = with_ctr_score(src, rows, "click_score")
    cvr = signal(src, CONTENT_CVR)
    if cvr is not None:
        out = out.join(cvr.select(CONTENT, F.col("content_cvr").alias("order_score")), CONTENT, "left")
    else:
        out = out.withColumn("order_score", F.lit(None).cast("double"))
    funnel = signal(src, USER_CONTENT_FUNNEL)
    if funnel is not None:
        out = out.join(
            funnel.select(
                USER,
                CONTENT,
                F.col("user_content_cart_ratio").alias("cart_score"),
                F.col("user_content_fav_ratio").alias("fav_score"),
            ),
            [USER, CONTENT],
            "left",
        )
    else:
        out = out.withColumn("cart_score", F.lit(None).cast("double")).withColumn(
            "fav_score", F.lit(None).cast("double")
        )
    for c in ("order_score", "cart_score", "fav_score"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    return out


def blended_test(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    test = src.load("test_sessions").select(SESSION, USER, CONTENT)
    return rk.blend_scores(stand_in_scores(src, test))


def blend_scores(spark: SparkSession, root: str) -> DataFrame:
    """One blended score per test candidate."""
    return blended_test(spark, root).select(SESSION, CONTENT, "final_score")


def rank_in_session(spark: SparkSession, root: str) -> DataFrame:
    """Each test candidate's rank within its session by blended score."""
    ranked = rk.rank_in_session(blended_test(spark, root))
    return ranked.select(SESSION, CONTENT, "final_score", "rank")


def ranked_lists(spark: SparkSession, root: str) -> DataFrame:
    """One space-separated product list per test session, best first."""
    return rk.ranked_lists(blended_test(spark, root))


def popularity_ranking(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Rank test sessions by product click-through rate and write the lists as CSV.

    Returns the lists read back from the written file.
    """
    src = open_sources(spark, root)
    test = src.load("test_sessions").select(SESSION, CONTENT)
    lists = rk.ranked_lists(with_ctr_score(src, test), score="score")
    path = output or new_work_path(spark, "popularity_ranking")
    write_ranking_csv(lists, path)
    return read_ranking_csv(spark, path)
