"""Jobs that attach dimensions and signals to the test candidates, and the
session-pair and sampling jobs over the user-product search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import joins as jn
from shelfrank.operators import pairs as pr
from shelfrank.operators.impute import zero_fill as fill_zero
from shelfrank.operators.rollups import CONTENT_CTR, USER_CONTENT_FUNNEL, build_signal
from shelfrank.plans.common import (
    content_signals,
    log_or_empty,
    open_sources,
    session_pairs,
    signal,
)
from shelfrank.sources.schemas import CONTENT, SOURCES, USER

SESSION_COLUMNS = SOURCES["test_sessions"].column_names
PRIORITY_RATE = 0.2
PRIORITY_SEED = 42


def guarded_join(spark: SparkSession, root: str) -> DataFrame:
    """Test candidates with their product's search rollup, when that log exists."""
    src = open_sources(spark, root)
    test = src.load("test_sessions")
    return jn.guarded_join(test, signal(src, CONTENT_CTR), CONTENT)


def join_content_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Test candidates with product categories, counts, creation date and tags."""
    src = open_sources(spark, root)
    out = jn.join_content_metadata(src.load("test_sessions"), src.load("content_metadata"))
    return out.select(*SESSION_COLUMNS, *jn.METADATA_COLUMNS)


def join_same_day_price(spark: SparkSession, root: str) -> DataFrame:
    """Test candidates with the price snapshot(s) of their search day."""
    src = open_sources(spark, root)
    out = jn.join_same_day_price(src.load("test_sessions"), src.load("content_prices"))
    return out.select(*SESSION_COLUMNS, "ts_date", "update_date", *jn.PRICE_COLUMNS)


def join_user_profile(spark: SparkSession, root: str) -> DataFrame:
    """Test candidates with user attributes and age, tenure and gender flags."""
    src = open_sources(spark, root)
    users = src.load("user_metadata")
    out = jn.join_user_profile(src.load("test_sessions"), users)
    extra = [c for c in jn.user_profile(users).columns if c != USER]
    return out.select(*SESSION_COLUMNS, *extra)


def join_log_signals(spark: SparkSession, root: str) -> DataFrame:
    """Test candidates with every available log rate, each on its own key."""
    src = open_sources(spark, root)
    sigs = content_signals(src)
    out = jn.join_signals(src.load("test_sessions"), sigs)
    rate_cols = [c for frame, _, cols in sigs if frame is not None for c in cols]
    return out.select(*SESSION_COLUMNS, *rate_cols)


def union_session_pairs(spark: SparkSession, root: str) -> DataFrame:
    """(user, product) of every training and test row, duplicates kept."""
    src = open_sources(spark, root)
    return pr.union_session_pairs(src.load("train_sessions"), src.load("test_sessions"))


def distinct_session_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (user, product) pairs shown in training or test sessions."""
    return session_pairs(open_sources(spark, root))


def session_pair_filter(spark: SparkSession, root: str) -> DataFrame:
    """User-product search log rows whose pair was shown in some session."""
    src = open_sources(spark, root)
    log = log_or_empty(src, "user_content_search_log")
    return pr.session_pair_filter(log, session_pairs(src))


def priority_sample(spark: SparkSession, root: str) -> DataFrame:
    """All session-pair rows plus a seeded 20% of the rest, summed per pair."""
    src = open_sources(spark, root)
    log = log_or_empty(src, "user_content_search_log")
    return pr.priority_sample(log, session_pairs(src), PRIORITY_RATE, PRIORITY_SEED)


def priority_sample_stats(spark: SparkSession, root: str) -> DataFrame:
    """Priority, sampled and total rows of the priority sample, and the share kept."""
    src = open_sources(spark, root)
    log = log_or_empty(src, "user_content_search_log")
    return pr.priority_sample_stats(log, session_pairs(src), PRIORITY_RATE, PRIORITY_SEED)


def zero_fill(spark: SparkSession, root: str) -> DataFrame:
    """Test candidates with user-product funnel signals, missing numbers set to 0."""
    src = open_sources(spark, root)
    test = src.load("test_sessions").select("session_id", USER, CONTENT)
    funnel = signal(src, USER_CONTENT_FUNNEL)
    if funnel is None:
        funnel = spark.createDataFrame([], _funnel_schema(spark))
    joined = test.join(funnel, on=[USER, CONTENT], how="left")
    cols = USER_CONTENT_FUNNEL.columns
    return fill_zero(joined.select("session_id", USER, CONTENT, *cols), cols)


def _funnel_schema(spark: SparkSession):
    empty = spark.createDataFrame([], SOURCES["user_content_sitewide_log"].schema)
    return build_signal(USER_CONTENT_FUNNEL, empty).schema

