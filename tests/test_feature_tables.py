"""The ranker's feature matrix."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from shelfrank.operators import joins as jn
from shelfrank.plans import feature_tables
from shelfrank.plans.feature_tables import FIXED_FEATURES, OPTIONAL_FEATURES, build_feature_tables, enriched_candidates
from shelfrank.session import materialize, setting
from shelfrank.sources import Sources
from tests.conftest import data_root


def test_combined_dimensions_equal_separate_joins(spark):
    left = spark.createDataFrame(
        [("a", 1), ("b", 2), ("c", 3), ("a", 4)], "content_id_hashed string, n long"
    )
    one = spark.createDataFrame([("a", 10.0), ("c", 30.0)], "content_id_hashed string, x double")
    two = spark.createDataFrame([("b", 2.5), ("c", 3.5), ("z", 9.0)], "content_id_hashed string, y double")
    combined = jn.guarded_join(
        left, jn.combine_dimensions([(one, ["x"]), (two, ["y"]), (None, ["w"])], ["content_id_hashed"]),
        "content_id_hashed",
    )
    separate = jn.guarded_join(jn.guarded_join(left, one, "content_id_hashed"), two, "content_id_hashed")
    assert sorted(map(tuple, combined.collect())) == sorted(map(tuple, separate.collect()))
    assert combined.columns == separate.columns


def test_candidates_are_not_shuffled_by_pairs_of_keys(spark):
    """Tables by product and term, day or user are joined to candidates that are dealt out by product."""
    src = Sources(spark, data_root("sf0.001"))
    rows = enriched_candidates(src, src.load("train_sessions").withColumn("split", F.lit("train")))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    ):
        plan = rows.select("session_id", *FIXED_FEATURES, *OPTIONAL_FEATURES)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(content_id_hashed#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(content_id_hashed#\d+, \w+#", plan)


def test_candidates_are_written_between_their_shuffles(spark, monkeypatch):
    """No write holds the candidates' shuffle by product and the one by session at once, and each deletes its own."""
    keys, left = [], []

    def shuffle_files():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f for f in disk.getAllFiles().mkString("|").split("|") if "/shuffle_" in f}

    def write(rows):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        keys.append(set(re.findall(r"hashpartitioning\((\w+)#", plan)) & {"content_id_hashed", "session_id"})
        before = shuffle_files()
        table = materialize(rows)
        left.append(shuffle_files() - before)
        return table

    monkeypatch.setattr(feature_tables, "materialize", write)
    build_feature_tables(Sources(spark, data_root("sf0.001")))
    assert keys == [{"content_id_hashed"}, {"session_id"}] and left == [set(), set()]
