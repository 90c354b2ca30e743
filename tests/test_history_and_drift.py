"""Rates before a search's day, and distances between distributions."""

from __future__ import annotations

import datetime as dt

from shelfrank.operators.drift import distribution_gaps, value_counts
from shelfrank.plans.reports import signal_counts
from shelfrank.sources import Sources
from tests.conftest import data_root


def test_distance_between_distributions(spark):
    train = spark.createDataFrame([(1.0, 5), (2.0, 5), (3.0, 5), (None, 5)], "x double, y long")
    test = spark.createDataFrame([(2.0,), (3.0,), (3.0,), (4.0,)], "x double")
    rows = {r.signal: r for r in distribution_gaps(value_counts(train, test, ["x", "y"])).collect()}
    assert abs(rows["x"].ks - (2 / 3 - 1 / 4)) < 1e-9
    assert (rows["x"].train_rows, rows["x"].test_rows, rows["x"].train_null_share) == (4, 4, 0.25)
    assert rows["y"].ks is None and rows["y"].test_null_share == 1.0
    swapped = {r.signal: r.ks for r in distribution_gaps(value_counts(test, train, ["x", "y"])).collect()}
    assert abs(swapped["x"] - rows["x"].ks) < 1e-9


def test_a_row_can_stand_for_several(spark):
    once = spark.createDataFrame([(1.0, 2), (2.0, 1), (None, 3)], "x double, times long")
    each = spark.createDataFrame([(1.0,), (1.0,), (2.0,), (None,), (None,), (None,)], "x double")
    found = [sorted(map(str, value_counts(*sides).collect())) for sides in ((once, once, ["x"], "times"), (each, each, ["x"]))]
    assert found[0] == found[1]


def test_drift_looks_rates_up_once_for_each_key(spark):
    """Candidates of either side are counted by each of the four keys before their rates are joined."""
    plan = signal_counts(Sources(spark, data_root("sf0.001")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("AS candidates#") == 8
