"""Reports for the people who run the search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.drift import distribution_gaps, value_counts
from shelfrank.operators.joins import join_same_day_price, join_signals
from shelfrank.plans.common import content_signals, open_sources
from shelfrank.sources import Sources
from shelfrank.sources.schemas import CONTENT, SESSION, TERM, USER

#: Columns of the price snapshots that a ranker reads as they are.
PRICE_SIGNALS = ["selling_price", "original_price", "content_review_count", "content_rate_avg"]

def search_term_report(spark: SparkSession, root: str) -> DataFrame:
    """Per search term: how much it is searched, clicked and ordered from, to find terms that fail.

    One row for every term of the term log, the user-term log or the training
    sessions; a table without the term counts 0. Terms match exactly.
    """
    term_log = spark.read.parquet(f"{root}/term_search_log.parquet")
    user_log = spark.read.parquet(f"{root}/user_term_log.parquet")
    sessions = open_sources(spark, root).load("train_sessions")
    searched = term_log.groupBy(TERM).agg(
        F.sum("total_search_impression").alias("term_impr"), F.sum("total_search_click").alias("term_click")
    )
    searchers = user_log.groupBy(TERM).agg(F.count_distinct(USER).alias("searchers"))
    outcomes = (
        sessions.groupBy(TERM, SESSION)
        .agg(F.max("clicked").alias("clicked"), F.max("ordered").alias("ordered"))
        .groupBy(TERM)
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("clicked") == 1).alias("clicked_sessions"),
            F.count_if(F.col("ordered") == 1).alias("ordered_sessions"),
        )
    )
    shown = sessions.groupBy(TERM).agg(F.count_distinct(CONTENT).alias("products_shown"))
    stacked = searched
    for part in (searchers, outcomes, shown):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in stacked.columns if c != TERM]
    report = stacked.where(F.col(TERM).isNotNull()).groupBy(TERM).agg(*totals)
    ctr = F.col("term_click") / (F.col("term_impr") + 1e-6)
    return report.select(
        TERM,
        "term_impr",
        "term_click",
        ctr.alias("term_ctr"),
        "searchers",
        "sessions",
        "clicked_sessions",
        "ordered_sessions",
        "products_shown",
    )


def signal_counts(src: Sources) -> DataFrame:
    """How many training and test candidates have each value of each signal.

    Rates are looked up once for each of their keys, which stands for all
    candidates that share it.
    """
    rates = content_signals(src)
    sides = [src.load("train_sessions"), src.load("test_sessions")]
    counts = value_counts(*[join_same_day_price(side, src.load("content_prices")) for side in sides], PRICE_SIGNALS)
    for keys in dict.fromkeys(tuple(keys) for _, keys, _ in rates):
        same = [rate for rate in rates if tuple(rate[1]) == keys]
        names = [c for _, _, cols in same for c in cols]
        grouped = [side.groupBy(*keys).agg(F.count("*").alias("candidates")) for side in sides]
        counts = counts.union(value_counts(*[join_signals(side, same) for side in grouped], names, "candidates"))
    return counts


def signal_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each ranking signal of the test candidates lies from that of training.

    One row per signal: rows and share of nulls on either side, and the
    greatest distance ``ks`` between the two distributions (0 to 1). A
    candidate with two price snapshots on its day counts twice for prices. The
    rates of an absent log are null throughout.
    """
    return distribution_gaps(signal_counts(open_sources(spark, root)))
