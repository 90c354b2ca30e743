"""Helpers shared by the query jobs: sources, optional logs and signal tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import pairs as pr
from shelfrank.operators.rollups import (
    CONTENT_CTR,
    CONTENT_CVR,
    TERM_CONTENT_CTR,
    USER_CONTENT_CTR,
    USER_CONTENT_FUNNEL,
    USER_CVR,
    USER_SEARCH_CTR,
    SignalSpec,
    build_signal,
)
from shelfrank.sources import SOURCES, Sources

#: The rollup of each product and user log.
LOG_SIGNALS = [
    CONTENT_CTR,
    CONTENT_CVR,
    TERM_CONTENT_CTR,
    USER_CVR,
    USER_SEARCH_CTR,
    USER_CONTENT_CTR,
    USER_CONTENT_FUNNEL,
]

#: Training rows that models fitted side by side may hold together. Spark ML keeps
#: some hundred bytes of each row for each fit, on disk once memory is full.
ROWS_AT_ONCE = 10_000_000


def fits_at_once(rows: int, most: int) -> int:
    """How many models, ``most`` at the most, to fit side by side on ``rows`` rows each.

    A small fit leaves executors idle between its passes; a large one fills them alone.
    """
    return max(1, min(most, ROWS_AT_ONCE // max(1, rows)))


def open_sources(spark: SparkSession, root: str | Sources) -> Sources:
    return root if isinstance(root, Sources) else Sources(spark, root)


def log_or_empty(src: Sources, name: str) -> DataFrame:
    """An optional log, or an empty frame of its declared schema when absent."""
    frame = src.optional(name)
    if frame is None:
        return src.spark.createDataFrame([], SOURCES[name].schema)
    return frame


def signal(src: Sources, spec: SignalSpec, dealt_by: str | None = None) -> DataFrame | None:
    """The spec's rollup of its log, or ``None`` when the log is absent or empty.

    ``dealt_by`` names one of several keys by which the log is shuffled instead
    of all, for a join with rows that are dealt out by it too.
    """
    log = src.optional(spec.source)
    if log is None:
        return None
    return build_signal(spec, log if dealt_by is None else log.repartition(dealt_by))


def session_pairs(src: Sources) -> DataFrame:
    return pr.distinct_session_pairs(src.load("train_sessions"), src.load("test_sessions"))


def user_content_ctr_signal(src: Sources, dealt_by: str | None = None) -> DataFrame | None:
    """Search click rate per session pair, or ``None``; ``dealt_by`` as in :func:`signal`."""
    log = src.optional("user_content_search_log")
    if log is None or dealt_by is None:
        return None if log is None else pr.user_content_ctr(log, session_pairs(src))
    shown = pr.union_session_pairs(src.load("train_sessions"), src.load("test_sessions"))
    return pr.user_content_ctr(log.repartition(dealt_by), shown.repartition(dealt_by))


def content_signals(src: Sources) -> list[tuple[DataFrame | None, list[str], list[str]]]:
    """Every log-derived rate, each with its join keys and columns."""
    return [
        (signal(src, CONTENT_CTR), list(CONTENT_CTR.keys), ["content_ctr"]),
        (signal(src, CONTENT_CVR), list(CONTENT_CVR.keys), ["content_cvr"]),
        (signal(src, TERM_CONTENT_CTR), list(TERM_CONTENT_CTR.keys), ["term_content_ctr"]),
        (signal(src, USER_CVR), list(USER_CVR.keys), ["user_cvr"]),
        (signal(src, USER_SEARCH_CTR), list(USER_SEARCH_CTR.keys), ["user_search_ctr"]),
        (user_content_ctr_signal(src), ["user_id_hashed", "content_id_hashed"], ["user_content_ctr"]),
        (signal(src, USER_CONTENT_FUNNEL), list(USER_CONTENT_FUNNEL.keys), ["user_content_cvr"]),
    ]
