"""Jobs over whole sessions: sizes, last search times and the validation split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import split as sp
from shelfrank.operators.metrics import label_summary as summarize_labels
from shelfrank.plans.common import open_sources
from shelfrank.sources.schemas import CONTENT, LABELS, SESSION


def session_last_ts(spark: SparkSession, root: str) -> DataFrame:
    """Latest search time of each training session."""
    return sp.session_last_ts(open_sources(spark, root).load("train_sessions"))


def session_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Candidate rows per training and test session."""
    src = open_sources(spark, root)
    return sp.session_sizes(src.load("train_sessions"), src.load("test_sessions"))


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """The latest 5% of training sessions, flagged for validation."""
    return sp.time_split(open_sources(spark, root).load("train_sessions"))


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """The fallback split: a seeded 1% of training sessions."""
    return sp.random_split(open_sources(spark, root).load("train_sessions"))


def split_rows(train: DataFrame) -> DataFrame:
    """Training rows labelled 'train' or 'validation' by the time split."""
    return sp.apply_split(train, sp.validation_sessions(train))


def apply_split(spark: SparkSession, root: str) -> DataFrame:
    """Every training row with its session's split; labels unchanged."""
    train = open_sources(spark, root).load("train_sessions")
    return split_rows(train).select(SESSION, CONTENT, *LABELS, "split")


def label_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives and sessions per training label."""
    return summarize_labels(open_sources(spark, root).load("train_sessions"), LABELS)
