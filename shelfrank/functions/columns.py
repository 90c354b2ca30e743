"""Scalar column expressions: rates, flags, date parts and term matching.

Everything here is a built-in Spark expression and stays inside whole-stage
code generation, except the regular-expression term matches: the pattern
differs on every row, so they run as Arrow-batched pandas UDFs that compile
each distinct term once per worker.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Added to every rate's denominator: 0/0 gives 0 and x/0 gives x * 1e6.
EPS = 1e-6

# The calendar year ages are measured in.
AGE_REFERENCE_YEAR = 2025


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def flag(condition: Column) -> Column:
    """1/0 as tinyint; null when the condition is null."""
    return condition.cast("tinyint")


def smoothed_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / (den + 1e-6)`` as a double, never clipped; null if either is null."""
    return _c(num).cast("double") / (_c(den).cast("double") + F.lit(EPS))


def hour_of_day(ts: str | Column) -> Column:
    return F.hour(_c(ts)).cast("int")


def iso_weekday(ts: str | Column) -> Column:
    """ISO weekday: Monday 1 to Sunday 7."""
    return (F.weekday(_c(ts)) + F.lit(1)).cast("int")


def calendar_date(ts: str | Column) -> Column:
    return F.to_date(_c(ts))


def user_age(birth_year: str | Column, year: int = AGE_REFERENCE_YEAR) -> Column:
    return (F.lit(year).cast("bigint") - _c(birth_year)).cast("bigint")


def age_bands(age: Column) -> dict[str, Column]:
    """Young below 25, adult 25 to 45 inclusive, senior above 45."""
    return {
        "user_is_young": flag(age < 25),
        "user_is_adult": flag((age >= 25) & (age <= 45)),
        "user_is_senior": flag(age > 45),
    }


def tenure_bands(tenure: str | Column) -> dict[str, Column]:
    """New below 180 days, mid 180 to 719, old from 720; negatives are new."""
    t = _c(tenure)
    return {
        "user_new": flag(t < 180),
        "user_mid": flag((t >= 180) & (t < 720)),
        "user_old": flag(t >= 720),
    }


def gender_flags(gender: str | Column) -> dict[str, Column]:
    """Exact, case- and space-sensitive match on ``female`` and ``male``."""
    g = _c(gender)
    return {
        "user_is_female": flag(g == F.lit("female")),
        "user_is_male": flag(g == F.lit("male")),
    }


def price_to_rating(selling_price: str | Column, rate_avg: str | Column) -> Column:
    return smoothed_ratio(selling_price, rate_avg)


def discount_pct(original_price: str | Column, selling_price: str | Column) -> Column:
    """Discount as a fraction of the original price; negative for a mark-up."""
    return smoothed_ratio(_c(original_price) - _c(selling_price), original_price)


def media_review_ratio(media_reviews: str | Column, reviews: str | Column) -> Column:
    return smoothed_ratio(media_reviews, reviews)


def product_flags(
    review_count: str | Column, rate_avg: str | Column, merchant_count: str | Column
) -> dict[str, Column]:
    return {
        "has_reviews": flag(_c(review_count) > 0),
        "high_rating": flag(_c(rate_avg) > 4.0),
        "multi_merchant": flag(_c(merchant_count) > 1),
    }


def freshness_days(ts: str | Column, created: str | Column) -> Column:
    """Days from the product's creation date to the search date; may be negative."""
    return F.datediff(calendar_date(ts), calendar_date(created)).cast("int")


def is_new_product(days: Column, window_days: int = 30) -> Column:
    return flag(days <= window_days)


# A brace that does not open a {n}, {n,} or {n,m} quantifier: Python reads it
# as a literal, but the JVM's pattern syntax rejects it.
_STRAY_BRACE = re.compile(r"\{(?!\d+(,\d*)?\})")
# Escapes and character classes, in which a brace stands for itself.
_QUOTED = re.compile(r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]", re.S)
# A term with any of these may mean more than its own characters.
_SPECIAL = r"[\\\[\](){}.*+?^$|]"


@lru_cache(maxsize=65536)
def _compiles(pattern: str) -> bool:
    if _STRAY_BRACE.search(_QUOTED.sub("_", pattern)):
        return False
    try:
        re.compile(pattern)
    except (re.error, RecursionError, OverflowError):
        return False
    return True


@lru_cache(maxsize=65536)
def _pattern(term: str, padded: bool):
    pattern = f" {term} " if padded else term
    return re.compile(pattern) if _compiles(term) and _compiles(pattern) else None


def _matches(tags: pd.Series, terms: pd.Series, padded: bool) -> pd.Series:
    out = []
    for t, q in zip(tags, terms):
        if t is None or q is None or (isinstance(t, float) and t != t) or (isinstance(q, float) and q != q):
            out.append(None)
            continue
        pat = _pattern(q, padded)
        if pat is None:
            out.append(None)
        else:
            out.append(1 if pat.search(f" {t} " if padded else t) else 0)
    return pd.Series(out, dtype="Int8")


@F.pandas_udf(T.ByteType())
def _regex_anywhere(tags: pd.Series, terms: pd.Series) -> pd.Series:
    return _matches(tags, terms, padded=False)


@F.pandas_udf(T.ByteType())
def _regex_whole_words(tags: pd.Series, terms: pd.Series) -> pd.Series:
    return _matches(tags, terms, padded=True)


def _unless_plain(term: Column, plain: Column, match, tags: Column) -> Column:
    """Only terms with special characters, a small share, have their tags sent to Python."""
    special = F.rlike(term, F.lit(_SPECIAL))
    by_pattern = match(F.when(special, tags), F.when(special, term))
    return F.when(tags.isNull() | term.isNull(), F.lit(None)).when(special, by_pattern).otherwise(plain)


def term_in_tags(tags: str | Column, term: str | Column, literal: bool = False) -> Column:
    """1 if the term matches anywhere in the tags, as a case-sensitive pattern.

    A term that is not a valid pattern gives null instead of failing the job;
    null tags or term give null. Patterns are compiled once per distinct term
    in each Python worker and matched over Arrow batches. ``literal=True``
    matches the term as plain text, in the JVM.
    """
    t, q = _c(tags), _c(term)
    plain = flag(F.contains(t, q))
    return plain if literal else _unless_plain(q, plain, _regex_anywhere, t)


def term_exact_word_match(
    tags: str | Column, term: str | Column, literal: bool = False
) -> Column:
    """1 if the space-padded term occurs in the space-padded tags.

    So ``ring`` does not match ``red rings``, and comma-joined tags are one
    word. Invalid patterns and null inputs give null, as in :func:`term_in_tags`.
    """
    t, q = _c(tags), _c(term)
    padded_tags = F.concat(F.lit(" "), t, F.lit(" "))
    plain = flag(F.contains(padded_tags, F.concat(F.lit(" "), q, F.lit(" "))))
    return plain if literal else _unless_plain(q, plain, _regex_whole_words, t)
