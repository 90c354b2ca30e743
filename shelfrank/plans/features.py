"""Jobs that derive candidate features: time, user, price, product and term
features, within-session z-scores, and median imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions import columns as fx
from shelfrank.operators import joins as jn
from shelfrank.operators.features import session_zscores
from shelfrank.operators.impute import approx_medians, exact_medians, fill_with
from shelfrank.plans.common import open_sources
from shelfrank.sources import Sources
from shelfrank.sources.schemas import CONTENT, SESSION, USER

IMPUTED_PRICE_COLUMNS = ["selling_price", "original_price", "content_review_count", "content_rate_avg"]


def time_features(spark: SparkSession, root: str) -> DataFrame:
    """Hour of day, ISO weekday and calendar date of each test search."""
    test = open_sources(spark, root).load("test_sessions")
    return test.select(
        SESSION,
        CONTENT,
        "ts_hour",
        fx.hour_of_day("ts_hour").alias("hour_of_day"),
        fx.iso_weekday("ts_hour").alias("day_of_week"),
        fx.calendar_date("ts_hour").alias("ts_date"),
    )


def user_age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Age in the measuring year (2025) and young/adult/senior flags per user."""
    users = open_sources(spark, root).load("user_metadata")
    age = fx.user_age("user_birth_year")
    return users.select(
        USER, age.alias("user_age"), *[c.alias(n) for n, c in fx.age_bands(age).items()]
    )


def user_tenure_bands(spark: SparkSession, root: str) -> DataFrame:
    """New, mid and old membership flags per user."""
    users = open_sources(spark, root).load("user_metadata")
    return users.select(
        USER, *[c.alias(n) for n, c in fx.tenure_bands("user_tenure_in_days").items()]
    )


def user_gender_flags(spark: SparkSession, root: str) -> DataFrame:
    """Exact-match female and male flags per user."""
    users = open_sources(spark, root).load("user_metadata")
    return users.select(USER, *[c.alias(n) for n, c in fx.gender_flags("user_gender").items()])


def _per_snapshot(spark: SparkSession, root: str, name: str, value) -> DataFrame:
    prices = open_sources(spark, root).load("content_prices")
    return prices.select(CONTENT, "update_date", value.alias(name))


def price_to_rating(spark: SparkSession, root: str) -> DataFrame:
    """Selling price per rating point, per price snapshot."""
    return _per_snapshot(
        spark, root, "price_to_rating", fx.price_to_rating("selling_price", "content_rate_avg")
    )


def discount_pct(spark: SparkSession, root: str) -> DataFrame:
    """Discount below the original price as a fraction, per price snapshot."""
    return _per_snapshot(
        spark, root, "discount_pct", fx.discount_pct("original_price", "selling_price")
    )


def media_review_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of reviews carrying media, per price snapshot."""
    return _per_snapshot(
        spark,
        root,
        "media_review_ratio",
        fx.media_review_ratio("content_review_wth_media_count", "content_review_count"),
    )


def product_flags(spark: SparkSession, root: str) -> DataFrame:
    """Has-reviews, high-rating and multi-merchant flags on each training search's day."""
    src = open_sources(spark, root)
    train = src.load("train_sessions")
    with_meta = jn.join_content_metadata(train, src.load("content_metadata"))
    with_price = jn.join_same_day_price(with_meta, src.load("content_prices"))
    flags = fx.product_flags("content_review_count", "content_rate_avg", "merchant_count")
    return with_price.select(SESSION, CONTENT, *[c.alias(n) for n, c in flags.items()])


def content_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Days from product creation to the search date, and a new-product flag."""
    src = open_sources(spark, root)
    joined = jn.join_content_metadata(src.load("test_sessions"), src.load("content_metadata"))
    days = fx.freshness_days("ts_hour", "content_creation_date")
    return joined.select(
        SESSION,
        CONTENT,
        days.alias("content_freshness_days"),
        fx.is_new_product(days).alias("is_new_product"),
    )


def _train_with_tags(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return jn.join_content_metadata(src.load("train_sessions"), src.load("content_metadata"))


def term_exact_word_match(spark: SparkSession, root: str) -> DataFrame:
    """Whether the search term occurs as whole words in the product's tags."""
    joined = _train_with_tags(spark, root)
    match = fx.term_exact_word_match("cv_tags", "search_term_normalized")
    return joined.select(SESSION, CONTENT, match.alias("term_exact_word_match"))


def term_in_cv_tags(spark: SparkSession, root: str) -> DataFrame:
    """Whether the search term matches anywhere in the product's tags."""
    joined = _train_with_tags(spark, root)
    match = fx.term_in_tags("cv_tags", "search_term_normalized")
    return joined.select(SESSION, CONTENT, match.alias("term_in_cv_tags"))


def _train_same_day(spark: SparkSession, root: str) -> DataFrame:
    src = open_sources(spark, root)
    return jn.join_same_day_price(src.load("train_sessions"), src.load("content_prices"))


def price_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Selling price standardised within each training session."""
    z = session_zscores(_train_same_day(spark, root), {"price_zscore": "selling_price"})
    return z.select(SESSION, CONTENT, "selling_price", "price_zscore")


def rating_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Rating standardised within each training session."""
    z = session_zscores(_train_same_day(spark, root), {"rating_zscore": "content_rate_avg"})
    return z.select(SESSION, CONTENT, "content_rate_avg", "rating_zscore")


def priced_candidates(src: Sources) -> DataFrame:
    """Train and test rows with same-day prices, tagged by ``split``."""
    prices = src.load("content_prices")
    parts = []
    for split, name in (("train", "train_sessions"), ("test", "test_sessions")):
        joined = jn.join_same_day_price(src.load(name), prices)
        parts.append(
            joined.select(
                F.lit(split).alias("split"),
                SESSION,
                CONTENT,
                *[F.col(c).cast("double").alias(c) for c in IMPUTED_PRICE_COLUMNS],
            )
        )
    return parts[0].unionByName(parts[1])


def median_impute(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing prices and ratings in train and test with the exact training median."""
    rows = priced_candidates(open_sources(spark, root))
    medians = exact_medians(rows.where(F.col("split") == "train"), IMPUTED_PRICE_COLUMNS)
    return fill_with(rows, medians)


def approx_median_impute(spark: SparkSession, root: str) -> DataFrame:
    """The same fill with a one-pass approximate median, for very large inputs."""
    rows = priced_candidates(open_sources(spark, root))
    medians = approx_medians(rows.where(F.col("split") == "train"), IMPUTED_PRICE_COLUMNS)
    return fill_with(rows, medians)
