"""Edge cases of the operators on small tables built here."""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.functions import columns as fx
from shelfrank.operators import joins as jn
from shelfrank.operators.gradients import lambdarank_gradients
from shelfrank.operators.pairs import priority_sample, session_pair_filter
from shelfrank.operators.rollups import CONTENT_CTR, build_signal, log_rollup


def test_time_parts(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 13),), (dt.datetime(2024, 1, 7, 0),)], "ts timestamp_ntz"
    )
    rows = df.select(fx.hour_of_day("ts"), fx.iso_weekday("ts")).collect()
    assert [tuple(r) for r in rows] == [(13, 1), (0, 7)]


def test_smoothed_ratio(spark):
    df = spark.createDataFrame([(0, 0), (3, 0), (1, None)], "n long, d long")
    got = [r[0] for r in df.select(fx.smoothed_ratio("n", "d")).collect()]
    assert got[0] == 0.0
    assert got[1] == pytest.approx(3_000_000.0)
    assert got[2] is None


def test_age_tenure_gender_bands(spark):
    years = spark.createDataFrame([(2001,), (2000,), (1980,), (1979,), (None,)], "y long")
    age = fx.user_age("y")
    bands = years.select(*[c.alias(n) for n, c in fx.age_bands(age).items()]).collect()
    assert [tuple(r) for r in bands] == [(1, 0, 0), (0, 1, 0), (0, 1, 0), (0, 0, 1), (None, None, None)]
    tenure = spark.createDataFrame([(179,), (180,), (719,), (720,), (-3,)], "t long")
    t = tenure.select(*[c.alias(n) for n, c in fx.tenure_bands("t").items()]).collect()
    assert [tuple(r) for r in t] == [(1, 0, 0), (0, 1, 0), (0, 1, 0), (0, 0, 1), (1, 0, 0)]
    gender = spark.createDataFrame([("female",), ("Female",), (" male",), (None,)], "g string")
    g = gender.select(*[c.alias(n) for n, c in fx.gender_flags("g").items()]).collect()
    assert [tuple(r) for r in g] == [(1, 0), (0, 0), (0, 0), (None, None)]


def test_product_flags_and_freshness(spark):
    df = spark.createDataFrame([(0, 4.0, 1)], "reviews long, rate double, merchants long")
    flags = fx.product_flags("reviews", "rate", "merchants")
    assert tuple(df.select(*flags.values()).first()) == (0, 0, 0)
    day = dt.datetime(2025, 6, 1, 10)
    dates = spark.createDataFrame(
        [(day, day - dt.timedelta(days=30)), (day, day - dt.timedelta(days=31)),
         (day, day + dt.timedelta(days=1)), (day, None)],
        "ts timestamp_ntz, created timestamp_ntz",
    )
    days = fx.freshness_days("ts", "created")
    got = [tuple(r) for r in dates.select(days, fx.is_new_product(days)).collect()]
    assert got == [(30, 1), (31, 0), (-1, 1), (None, None)]


def test_term_matching(spark):
    # Made-up tags and terms, including one that is not a valid pattern.
    df = spark.createDataFrame(
        [("red rings", "ring"), ("2x5 rug", "2.5"), ("a b", "("), (None, "x"), ("Ring", "ring")],
        "tags string, term string",
    )
    out = df.select(
        fx.term_exact_word_match("tags", "term").alias("word"),
        fx.term_in_tags("tags", "term").alias("any"),
        fx.term_in_tags("tags", "term", literal=True).alias("lit"),
    ).collect()
    assert [tuple(r) for r in out] == [
        (0, 1, 1),
        (1, 1, 0),
        (None, None, 0),
        (None, None, None),
        (0, 0, 0),
    ]


def test_rollup_null_counters_sum_to_zero(spark):
    log = spark.createDataFrame(
        [("a", None, None), ("a", None, None), (None, 1, 2), (None, 3, None)],
        "content_id_hashed string, total_search_impression long, total_search_click long",
    )
    rows = {r[0]: tuple(r[1:]) for r in build_signal(CONTENT_CTR, log).collect()}
    assert rows["a"] == (0, 0, 0.0)
    assert rows[None][:2] == (4, 2)


def test_guarded_join_skips_absent_right(spark):
    left = spark.createDataFrame([("s", "c")], "session_id string, content_id_hashed string")
    assert jn.guarded_join(left, None, "content_id_hashed").columns == left.columns
    empty = spark.createDataFrame([], "content_id_hashed string, v long")
    out = jn.guarded_join(left, empty, "content_id_hashed", check_empty=True)
    assert out.columns == left.columns


def test_same_day_price_is_exact_date(spark):
    sessions = spark.createDataFrame(
        [("s1", "p1", dt.datetime(2025, 6, 2, 9)), ("s2", "p2", dt.datetime(2025, 6, 2, 9))],
        "session_id string, content_id_hashed string, ts_hour timestamp_ntz",
    )
    prices = spark.createDataFrame(
        [("p1", dt.datetime(2025, 6, 1), 10.0),
         ("p2", dt.datetime(2025, 6, 2), 5.0), ("p2", dt.datetime(2025, 6, 2, 8), 6.0)],
        "content_id_hashed string, update_date timestamp_ntz, selling_price double",
    )
    out = jn.join_same_day_price(sessions, prices).select("session_id", "selling_price").collect()
    got = sorted((r[0], r[1]) for r in out)
    assert got == [("s1", None), ("s2", 5.0), ("s2", 6.0)]


@pytest.fixture(params=["true", "false"])
def joined_ranges(spark, request):
    """Small ranges are joined into one, or stay apart."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, request.param)
    yield
    spark.conf.set(setting, "true")


def test_priority_sample_extreme_rates(spark):
    log = spark.createDataFrame(
        [("u1", "p1", 2, 1), ("u1", "p1", 3, 0), ("u2", "p2", 5, 5), ("u3", "p3", 1, 1), (None, "p1", 4, 4)],
        "user_id_hashed string, content_id_hashed string, total_search_impression long, total_search_click long",
    )
    pairs = spark.createDataFrame([("u1", "p1"), (None, "p1")], "user_id_hashed string, content_id_hashed string")
    sums = {"user_content_impr": "total_search_impression", "user_content_click": "total_search_click"}
    none_kept = {tuple(r[:2]): tuple(r[3:]) for r in priority_sample(log, pairs, rate=0.0).collect()}
    filtered = log_rollup(session_pair_filter(log, pairs), ["user_id_hashed", "content_id_hashed"], sums)
    assert none_kept == {tuple(r[:2]): tuple(r[2:]) for r in filtered.collect()}
    all_kept = priority_sample(log, pairs, rate=1.0)
    assert all_kept.count() == 4
    assert math.isclose(all_kept.agg(F.sum("user_content_impr")).first()[0], 15)


@pytest.mark.parametrize(
    "term,anywhere,words",
    [
        ("ring", 1, 0),
        ("red", 1, 1),
        (r"a\{b", 1, 1),
        ("a[{]b", 1, 1),
        ("a{b", None, None),
        ("(?i)RED", 1, None),
        ("r.d", 1, 1),
        ("(", None, None),
        (None, None, None),
    ],
)
def test_terms_match_as_patterns(spark, term, anywhere, words):
    row = spark.createDataFrame([("red rings a{b", term)], "tags string, term string")
    got = row.select(fx.term_in_tags("tags", "term"), fx.term_exact_word_match("tags", "term")).first()
    assert tuple(got) == (anywhere, words)


def test_gradients_equal_a_loop_over_pairs_without_a_join(spark):
    rows = [("a", 0.5, 0), ("b", 0.2, 1), ("c", 0.1, 0), ("d", 0.0, 1), ("e", -1.0, 0)]
    df = spark.createDataFrame([("s", *r) for r in rows], "session_id string, content_id_hashed string, score double, y long")
    out = lambdarank_gradients(df, score="score", truncation=2)
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()
    ideal = 1 + 1 / math.log2(3)
    expected = {r[0]: [0.0, 0.0] for r in rows}
    for i, (a, s_a, y_a) in enumerate(rows, 1):
        for j, (b, s_b, y_b) in enumerate(rows, 1):
            if y_a > y_b and min(i, j) <= 2:
                d = abs(1 / math.log2(1 + i) - 1 / math.log2(1 + j)) / ideal
                p = 1 / (1 + math.exp(s_a - s_b))
                for who, sign in ((a, 1), (b, -1)):
                    expected[who][0] += sign * p * d
                    expected[who][1] += p * (1 - p) * d
    assert {r.content_id_hashed: (r.g, r.h) for r in out.collect()} == {k: pytest.approx(tuple(v)) for k, v in expected.items()}
