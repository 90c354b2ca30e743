"""Enrichment joins from the search sessions to dimensions and log signals.

All joins are left equi-joins keyed by product, user, (product, term),
(user, product) or (product, calendar date). Each right side has at most one
row per key, except same-day prices, which keep duplicate snapshots on
purpose. Spark picks the strategy: AQE broadcasts a right side whose measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise uses a
sort-merge join whose hot keys its skew handling splits.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import columns as fx
from shelfrank.sources.schemas import CONTENT, USER

METADATA_COLUMNS = [
    "level1_category_name",
    "level2_category_name",
    "leaf_category_name",
    "attribute_type_count",
    "total_attribute_option_count",
    "merchant_count",
    "filterable_label_count",
    "content_creation_date",
    "cv_tags",
]

PRICE_COLUMNS = [
    "original_price",
    "selling_price",
    "discounted_price",
    "content_review_count",
    "content_review_wth_media_count",
    "content_rate_count",
    "content_rate_avg",
]


def guarded_join(
    left: DataFrame,
    right: DataFrame | None,
    on: str | Sequence[str],
    how: str = "left",
    check_empty: bool = False,
) -> DataFrame:
    """Join, or return ``left`` unchanged when ``right`` is absent.

    Sources read through :class:`~shelfrank.sources.Sources` are already
    ``None`` when absent or empty; ``check_empty`` also probes ``right`` with
    a one-row job for frames built elsewhere.
    """
    if right is None or (check_empty and right.isEmpty()):
        return left
    keys = [on] if isinstance(on, str) else list(on)
    joined = left.join(right, on=keys, how=how)
    added = [c for c in right.columns if c not in keys]
    return joined.select(*left.columns, *added)


def join_content_metadata(sessions: DataFrame, metadata: DataFrame) -> DataFrame:
    """Product categories, counts, creation date and tags, copied as they are."""
    present = [c for c in METADATA_COLUMNS if c in metadata.columns]
    return sessions.join(metadata.select(CONTENT, *present), on=CONTENT, how="left")


def same_day_prices(prices: DataFrame) -> DataFrame:
    """Price snapshots keyed by product and calendar date of the snapshot."""
    present = [c for c in PRICE_COLUMNS if c in prices.columns]
    return prices.select(
        CONTENT, fx.calendar_date("update_date").alias("ts_date"), "update_date", *present
    )


def join_same_day_price(sessions: DataFrame, prices: DataFrame) -> DataFrame:
    """The snapshot(s) of each search's own calendar day; not an as-of join.

    A search with k same-day snapshots appears k times, and once with nulls
    when there is none; other days are never used.
    """
    with_date = sessions.withColumn("ts_date", fx.calendar_date("ts_hour"))
    return with_date.join(same_day_prices(prices), on=[CONTENT, "ts_date"], how="left")


def user_profile(users: DataFrame, year: int = fx.AGE_REFERENCE_YEAR) -> DataFrame:
    """User attributes plus age, tenure and gender flags.

    Tenure and gender flags appear only when their source column exists.
    """
    cols = [F.col(c) for c in users.columns]
    age = fx.user_age("user_birth_year", year)
    cols.append(age.alias("user_age"))
    cols += [c.alias(n) for n, c in fx.age_bands(age).items()]
    if "user_tenure_in_days" in users.columns:
        cols += [c.alias(n) for n, c in fx.tenure_bands("user_tenure_in_days").items()]
    if "user_gender" in users.columns:
        cols += [c.alias(n) for n, c in fx.gender_flags("user_gender").items()]
    return users.select(*cols)


def join_user_profile(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Left-join user attributes and derived flags; a null user matches nothing."""
    return sessions.join(user_profile(users), on=USER, how="left")


def join_signals(
    sessions: DataFrame,
    signals: Iterable[tuple[DataFrame | None, Sequence[str], Sequence[str]]],
) -> DataFrame:
    """Fold :func:`guarded_join` over ``(signal, keys, columns)`` triples.

    Absent signals are skipped and their columns never appear. Each signal
    has one row per key, so no session row is multiplied.
    """
    out = sessions
    for frame, keys, cols in signals:
        if frame is None:
            continue
        out = guarded_join(out, frame.select(*keys, *cols), list(keys))
    return out


def combine_dimensions(
    parts: Iterable[tuple[DataFrame | None, Sequence[str]]], keys: Sequence[str]
) -> DataFrame | None:
    """Full-outer-join tables that share ``keys`` and have one row per key.

    Left-joining the result once gives the same rows and columns as
    left-joining each part in turn, but the big side is shuffled once per key
    instead of once per part. Absent parts are skipped; ``None`` if all are.
    """
    out = None
    for frame, cols in parts:
        if frame is None:
            continue
        part = frame.select(*keys, *cols)
        out = part if out is None else out.join(part, on=list(keys), how="full_outer")
    return out
