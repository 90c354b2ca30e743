"""Queries without SQL stating their result, checked against brute force or their laws."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfrank.plans import enrich, features, ranking, splits
from shelfrank.sources import Sources
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_term_matches_follow_python_regex(spark, scale):
    root = data_root(scale)
    word = features.term_exact_word_match(spark, root).collect()
    anywhere = features.term_in_cv_tags(spark, root).collect()
    src = Sources(spark, root)
    rows = (
        src.load("train_sessions")
        .join(src.load("content_metadata"), "content_id_hashed", "left")
        .select("session_id", "content_id_hashed", "search_term_normalized", "cv_tags")
        .collect()
    )

    def expect(tags, term, padded):
        if tags is None or term is None:
            return None
        try:
            pat = re.compile(f" {term} " if padded else term)
        except re.error:
            return None
        return int(bool(pat.search(f" {tags} " if padded else tags)))

    brute = Counter((r[0], r[1], expect(r[3], r[2], False)) for r in rows)
    got = Counter((r[0], r[1], r[2]) for r in anywhere)
    assert got == brute
    brute_word = Counter((r[0], r[1], expect(r[3], r[2], True)) for r in rows)
    got_word = Counter((r[0], r[1], r[2]) for r in word)
    assert got_word == brute_word


def test_guarded_join_without_log(spark, tmp_path):
    root = data_root("sf0.001")
    paths = {"content_search_log": str(tmp_path / "absent.parquet")}
    src = Sources(spark, root, paths)
    out = enrich.guarded_join(spark, src)
    assert out.columns == src.load("test_sessions").columns
    assert out.count() == src.load("test_sessions").count()


def test_random_split_and_priority_bounds(spark):
    root = data_root("sf0.01")
    flags = splits.random_split(spark, root)
    n = flags.count()
    assert flags.where("is_validation").count() == math.floor(0.01 * n)
    stats = enrich.priority_sample_stats(spark, root).first()
    rest = stats["total_rows"] - stats["priority_rows"]
    assert abs(stats["sampled_rows"] - 0.2 * rest) <= 4 * math.sqrt(0.16 * rest) + 1
    sample = enrich.priority_sample(spark, root)
    full = enrich.session_pair_filter(spark, root).groupBy("user_id_hashed", "content_id_hashed").agg(
        F.sum("total_search_impression").alias("impr")
    )
    pri = sample.where("is_priority").join(full, ["user_id_hashed", "content_id_hashed"])
    assert pri.where(F.col("impr") != F.col("user_content_impr")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranked_lists_are_permutations(spark, scale):
    root = data_root(scale)
    lists = {r[0]: r[1].split(" ") for r in ranking.ranked_lists(spark, root).collect()}
    test = Sources(spark, root).load("test_sessions").select("session_id", "content_id_hashed").collect()
    rows = Counter()
    for r in test:
        rows[(r[0], r[1])] += 1
    got = Counter((s, c) for s, ids in lists.items() for c in ids)
    assert got == rows
