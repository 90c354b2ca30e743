"""How far the distributions of columns lie apart between two sets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfrank.session import materialize


def value_counts(train: DataFrame, test: DataFrame, signals: Sequence[str], times: str | None = None) -> DataFrame:
    """``signal``, ``value`` and how many rows of either side have it, nulls too.

    A column that a side lacks counts as null. A row stands for as many as its
    column ``times`` says, if one is named.
    """
    sides = []
    for rows, is_test in ((train, False), (test, True)):
        cols = [(F.col(c) if c in rows.columns else F.lit(None)).cast("double").alias(c) for c in signals]
        n = F.lit(1) if times is None else F.col(times)
        long = rows.select(n.cast("bigint").alias("n"), *cols).unpivot(["n"], list(signals), "signal", "value")
        sides.append(long.withColumn("is_test", F.lit(is_test)))
    return sides[0].union(sides[1]).groupBy("signal", "value").agg(
        F.sum(F.expr("IF(is_test, 0, n)")).alias("train"), F.sum(F.expr("IF(is_test, n, 0)")).alias("test")
    )


def distribution_gaps(counts: DataFrame) -> DataFrame:
    """Rows, share of nulls and Kolmogorov-Smirnov distance of each signal's two sides.

    ``counts`` has the columns of :func:`value_counts`. The distance is null if
    a side has no value. Values are dealt out in order and written down; running
    sums are made inside each part and over the parts' totals, so no task holds
    all values of a signal.
    """
    part = F.spark_partition_id().alias("part")
    placed = materialize(counts.repartitionByRange("signal", "value").select("*", part))
    sides = ("train", "test")
    missing = F.col("value").isNull()
    rows = placed.groupBy("signal").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in sides],
        *[F.sum(F.when(missing, F.col(s)).otherwise(0)).alias(f"{s}_nulls") for s in sides],
    )
    known = placed.where(~missing)
    whole = Window.partitionBy("signal")
    above = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        known.groupBy("signal", "part")
        .agg(*[F.sum(s).alias(s) for s in sides])
        .select(
            "signal",
            "part",
            *[F.coalesce(F.sum(s).over(above), F.lit(0)).alias(f"{s}_before") for s in sides],
            *[F.sum(s).over(whole).alias(f"{s}_all") for s in sides],
        )
    )
    inside = Window.partitionBy("signal", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    reached = known.select("signal", "part", *[F.sum(s).over(inside).alias(s) for s in sides]).join(parts, ["signal", "part"])
    share = {s: F.try_divide(F.col(f"{s}_before") + F.col(s), F.col(f"{s}_all")) for s in sides}
    gaps = reached.groupBy("signal").agg(F.max(F.abs(share["train"] - share["test"])).alias("ks"))
    return rows.join(gaps, "signal", "left").select(
        "signal",
        *[f"{s}_rows" for s in sides],
        *[F.try_divide(f"{s}_nulls", f"{s}_rows").alias(f"{s}_null_share") for s in sides],
        "ks",
    )
