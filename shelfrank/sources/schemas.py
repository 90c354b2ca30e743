"""Declared schemas of the twelve input tables.

A session table lists the products (candidates) shown for one search, with
four 0/1 user actions on the training side. Product, price and user tables
are dimensions; the seven counter logs hold additive daily or hourly counts.
Session tables and the three dimensions are required; a log may be absent,
and the features it feeds are then dropped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

USER = "user_id_hashed"
CONTENT = "content_id_hashed"
TERM = "search_term_normalized"
SESSION = "session_id"

LABELS = ("clicked", "ordered", "added_to_cart", "added_to_fav")

STRING = T.StringType()
LONG = T.LongType()
BYTE = T.ByteType()
DOUBLE = T.DoubleType()
TIMESTAMP = T.TimestampNTZType()
DATE = T.DateType()


@dataclass(frozen=True)
class SourceSpec:
    """One input table: its columns in order, and which of them may be absent."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: bool
    optional_columns: frozenset[str] = field(default_factory=frozenset)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]


_SESSION_COLUMNS = (
    (SESSION, STRING),
    (USER, STRING),
    (CONTENT, STRING),
    (TERM, STRING),
    ("ts_hour", TIMESTAMP),
)

SOURCES: dict[str, SourceSpec] = {
    s.name: s
    for s in [
        SourceSpec(
            "train_sessions",
            _SESSION_COLUMNS + tuple((label, BYTE) for label in LABELS),
            required=True,
        ),
        SourceSpec("test_sessions", _SESSION_COLUMNS, required=True),
        SourceSpec(
            "content_metadata",
            (
                (CONTENT, STRING),
                ("level1_category_name", STRING),
                ("level2_category_name", STRING),
                ("leaf_category_name", STRING),
                ("attribute_type_count", LONG),
                ("total_attribute_option_count", LONG),
                ("merchant_count", LONG),
                ("filterable_label_count", LONG),
                ("content_creation_date", TIMESTAMP),
                ("cv_tags", STRING),
            ),
            required=True,
        ),
        SourceSpec(
            "content_prices",
            (
                (CONTENT, STRING),
                ("update_date", TIMESTAMP),
                ("original_price", DOUBLE),
                ("selling_price", DOUBLE),
                ("discounted_price", DOUBLE),
                ("content_review_count", LONG),
                ("content_review_wth_media_count", LONG),
                ("content_rate_count", LONG),
                ("content_rate_avg", DOUBLE),
            ),
            required=True,
        ),
        SourceSpec(
            "user_metadata",
            (
                (USER, STRING),
                ("user_birth_year", LONG),
                ("user_tenure_in_days", LONG),
                ("user_gender", STRING),
            ),
            required=True,
        ),
        SourceSpec(
            "content_search_log",
            (
                (CONTENT, STRING),
                ("log_date", DATE),
                ("total_search_impression", LONG),
                ("total_search_click", LONG),
            ),
            required=False,
        ),
        SourceSpec(
            "content_sitewide_log",
            (
                (CONTENT, STRING),
                ("log_date", DATE),
                ("total_click", LONG),
                ("total_cart", LONG),
                ("total_fav", LONG),
                ("total_order", LONG),
            ),
            required=False,
        ),
        SourceSpec(
            "content_term_log",
            (
                (CONTENT, STRING),
                (TERM, STRING),
                ("log_date", DATE),
                ("total_search_impression", LONG),
                ("total_search_click", LONG),
            ),
            required=False,
        ),
        SourceSpec(
            "user_sitewide_log",
            (
                (USER, STRING),
                ("log_date", DATE),
                ("total_click", LONG),
                ("total_cart", LONG),
                ("total_fav", LONG),
                ("total_order", LONG),
            ),
            required=False,
        ),
        SourceSpec(
            "user_search_log",
            (
                (USER, STRING),
                ("log_date", DATE),
                ("total_search_impression", LONG),
                ("total_search_click", LONG),
            ),
            required=False,
        ),
        SourceSpec(
            "user_content_search_log",
            (
                (USER, STRING),
                (CONTENT, STRING),
                ("ts_hour", TIMESTAMP),
                ("total_search_impression", LONG),
                ("total_search_click", LONG),
            ),
            required=False,
        ),
        SourceSpec(
            "user_content_sitewide_log",
            (
                (USER, STRING),
                (CONTENT, STRING),
                ("ts_hour", TIMESTAMP),
                ("total_click", LONG),
                ("total_cart", LONG),
                ("total_fav", LONG),
                ("total_order", LONG),
            ),
            required=False,
        ),
    ]
}

_SEARCH_COUNTERS = (("log_date", DATE), ("total_search_impression", LONG), ("total_search_click", LONG))

#: Optional logs by search term, which only some jobs read.
TERM_LOGS: dict[str, SourceSpec] = {
    "term_search_log": SourceSpec("term_search_log", ((TERM, STRING), *_SEARCH_COUNTERS), required=False),
    "user_term_log": SourceSpec("user_term_log", ((USER, STRING), (TERM, STRING), *_SEARCH_COUNTERS), required=False),
}
