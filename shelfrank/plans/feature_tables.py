"""The ranker's feature tables: every candidate of train and test, enriched once.

Train and test rows are stacked and go through one plan of joins, so each
dimension and log rollup is built and joined once for both. Row features are
derived before imputation, z-scores are taken within (split, session), and
missing values are then filled: 18 columns with their training median, every
other numeric column with 0.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import columns as fx
from shelfrank.operators import joins as jn
from shelfrank.operators.features import session_zscores
from shelfrank.operators.impute import exact_medians, fill_with, zero_fill
from shelfrank.operators.rollups import (
    CONTENT_CTR,
    CONTENT_CVR,
    TERM_CONTENT_CTR,
    USER_CONTENT_FUNNEL,
    USER_CVR,
    USER_SEARCH_CTR,
)
from shelfrank.plans.common import signal, user_content_ctr_signal
from shelfrank.session import discard, materialize, setting
from shelfrank.sources import Sources
from shelfrank.sources.schemas import CONTENT, LABELS, SESSION, TERM, USER

# The fixed features, in model order.
FIXED_FEATURES = [
    "selling_price",
    "original_price",
    "content_review_count",
    "content_rate_avg",
    "attribute_type_count",
    "merchant_count",
    "price_to_rating",
    "has_reviews",
    "high_rating",
    "multi_merchant",
    "user_age",
    "hour_of_day",
    "day_of_week",
    "price_zscore",
    "rating_zscore",
    "content_freshness_days",
    "is_new_product",
    "term_exact_word_match",
    "term_in_cv_tags",
    "discount_pct",
    "media_review_ratio",
    "user_is_young",
    "user_new",
    "user_old",
    "user_is_female",
    "user_is_male",
]

# Features that exist only when their log (or user column) is present, in model order.
OPTIONAL_FEATURES = [
    "content_ctr",
    "content_cvr",
    "user_cvr",
    "user_content_ctr",
    "user_content_cvr",
    "has_user_content_history",
    "has_user_content_interaction",
    "user_content_total_click",
    "user_content_cart_ratio",
    "user_content_fav_ratio",
    "term_content_ctr",
    "user_search_ctr",
]

# Filled with the training median; every other numeric column is filled with 0.
MEDIAN_FILLED = [
    "selling_price",
    "original_price",
    "content_review_count",
    "content_rate_avg",
    "attribute_type_count",
    "merchant_count",
    "price_to_rating",
    "user_age",
    "content_freshness_days",
    "price_zscore",
    "rating_zscore",
    "discount_pct",
    "content_ctr",
    "content_cvr",
    "user_cvr",
    "user_content_ctr",
    "user_content_cvr",
    "term_content_ctr",
]

ROW_KEY = ["_row_a", "_row_b"]
KEY_COLUMNS = ["split", SESSION, USER, CONTENT, *ROW_KEY]

#: Texts of a candidate that no feature needs once its product's tables are joined.
TEXTS = ["level1_category_name", "level2_category_name", "leaf_category_name", "cv_tags", TERM]


def with_row_key(rows: DataFrame) -> DataFrame:
    """Tag each source row with two independent hashes of all its columns.

    Same-day price snapshots can copy a candidate row; the key lets outputs
    fold those copies back into one row per source row. Identical source rows
    share a key, and each of them is kept.
    """
    cols = [F.col(c) for c in rows.columns]
    return rows.withColumns({"_row_a": F.xxhash64(*cols), "_row_b": F.hash(*cols)})


@dataclass
class FeatureTables:
    """Train and test candidates with features, and the model's feature list."""

    rows: DataFrame
    features: list[str]
    medians: dict[str, float | None]

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def with_product(src: Sources, rows: DataFrame, logs: bool) -> DataFrame:
    """Add what is known of each product: its attributes and same-day prices, and with ``logs`` its signals.

    Every key here includes the product, so all tables are dealt out by it and
    the candidates are shuffled once for all joins.
    """
    metadata = src.load("content_metadata")
    rows = jn.join_same_day_price(rows.repartition(CONTENT), src.load("content_prices").repartition(CONTENT))
    product = jn.combine_dimensions(
        [
            (metadata, [c for c in jn.METADATA_COLUMNS if c in metadata.columns]),
            (signal(src, CONTENT_CTR) if logs else None, ["content_ctr"]),
            (signal(src, CONTENT_CVR) if logs else None, ["content_cvr"]),
        ],
        [CONTENT],
    )
    rows = jn.guarded_join(rows, product, CONTENT)
    if not logs:
        return rows
    return jn.join_signals(
        rows,
        [
            (signal(src, TERM_CONTENT_CTR, CONTENT), [CONTENT, TERM], ["term_content_ctr"]),
            (user_content_ctr_signal(src, CONTENT), [USER, CONTENT], ["user_content_ctr", "has_user_content_history"]),
            (
                signal(src, USER_CONTENT_FUNNEL, CONTENT),
                [USER, CONTENT],
                [
                    "user_content_total_click",
                    "user_content_cvr",
                    "user_content_cart_ratio",
                    "user_content_fav_ratio",
                    "has_user_content_interaction",
                ],
            ),
        ],
    )


def searchers(src: Sources, sessions: DataFrame, logs: bool) -> DataFrame:
    """Each session's user with the attributes, and with ``logs`` the signals, of that user."""
    users = jn.user_profile(src.load("user_metadata"))
    known = jn.combine_dimensions(
        [
            (users, [c for c in users.columns if c != USER]),
            (signal(src, USER_CVR) if logs else None, ["user_cvr"]),
            (signal(src, USER_SEARCH_CTR) if logs else None, ["user_search_ctr"]),
        ],
        [USER],
    )
    return sessions.select(SESSION, USER).distinct().join(known, USER)


def enriched_candidates(
    src: Sources, rows: DataFrame, logs: bool = True, between: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """``rows`` of sessions with every join and row feature, before imputation.

    ``split`` tells training rows from test rows; z-scores stay within it. Rows
    that have their log signals already need no ``logs``. The candidates are
    shuffled twice: by product, and without its texts by session, where each
    session's user is looked up once. ``between`` may write them down in between.
    """
    users = searchers(src, rows, logs)
    rows = with_product(src, rows, logs)
    rows = rows.withColumns(
        {
            "content_freshness_days": fx.freshness_days("ts_hour", "content_creation_date"),
            "term_exact_word_match": fx.term_exact_word_match("cv_tags", "search_term_normalized"),
            "term_in_cv_tags": fx.term_in_tags("cv_tags", "search_term_normalized"),
        }
    )
    rows = session_zscores(
        (between(rows) if between else rows).repartition(SESSION),
        {"price_zscore": "selling_price", "rating_zscore": "content_rate_avg"},
        keys=("split", SESSION),
    )
    rows = jn.guarded_join(rows, users.repartition(SESSION), [SESSION, USER])
    return rows.withColumns(
        {
            "hour_of_day": fx.hour_of_day("ts_hour"),
            "day_of_week": fx.iso_weekday("ts_hour"),
            "price_to_rating": fx.price_to_rating("selling_price", "content_rate_avg"),
            **fx.product_flags("content_review_count", "content_rate_avg", "merchant_count"),
            "is_new_product": fx.is_new_product(F.col("content_freshness_days")),
            "discount_pct": fx.discount_pct("original_price", "selling_price"),
            "media_review_ratio": fx.media_review_ratio(
                "content_review_wth_media_count", "content_review_count"
            ),
        }
    )


def feature_list(columns: list[str]) -> list[str]:
    present = set(columns)
    fixed = [f for f in FIXED_FEATURES if f in present]
    return fixed + [f for f in OPTIONAL_FEATURES if f in present]


def write_candidates(
    src: Sources, rows: DataFrame, keep: Sequence[str], logs: bool = True
) -> tuple[DataFrame, list[str]]:
    """Write down the columns ``keep`` and the features of :func:`enriched_candidates`, and name the features.

    The candidates are also written between their two shuffles, so that the disk
    holds the files of one shuffle at a time; Spark deletes them after each write. Joins by product and a second key
    take rows that are dealt out by product as they are, which Spark does only
    if it is told to.
    """
    written: list[DataFrame] = []

    def write(part: DataFrame) -> DataFrame:
        with (
            setting(src.spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"),
            setting(src.spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"),
        ):
            written.append(materialize(part))
        return written[-1]

    enriched = enriched_candidates(src, rows, logs, lambda part: write(part.drop(*TEXTS)))
    features = feature_list(enriched.columns)
    table = write(enriched.select(*[c for c in keep if c in enriched.columns], *features))
    discard(written[0])
    return table, features


def fill_features(rows: DataFrame, features: list[str], medians: dict[str, float | None]) -> DataFrame:
    """Features as doubles without nulls: ``medians`` first, 0 for all others."""
    filled = zero_fill(fill_with(rows, medians), [c for c in features if c not in medians])
    return filled.withColumns({f: F.col(f).cast("double") for f in features})


def build_feature_tables(src: Sources) -> FeatureTables:
    """Features of every train and test candidate, imputed with training medians.

    Test rows have no labels; theirs are null.
    """
    train = with_row_key(src.load("train_sessions")).withColumn("split", F.lit("train"))
    test = with_row_key(src.load("test_sessions")).withColumn("split", F.lit("test"))
    rows, features = write_candidates(src, train.unionByName(test, allowMissingColumns=True), [*KEY_COLUMNS, *LABELS])
    medians = exact_medians(rows.where(F.col("split") == "train"), [c for c in MEDIAN_FILLED if c in features])
    return FeatureTables(fill_features(rows, features, medians), features, medians)
