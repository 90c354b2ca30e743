"""LambdaRank gradients of a fixed score, as a DataFrame job.

This is the gradient step of the booster, for inspection and testing at any
scale: each candidate is compared with the top ``truncation`` of its session,
which come with it as a short list, so no row is written for a pair of which
both are among them, and a session of n candidates has at most
``truncation * n`` pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfrank.operators.metrics import gain_between
from shelfrank.sources.schemas import CONTENT, SESSION


def lambdarank_gradients(
    candidates: DataFrame,
    label: str = "y",
    score: str | None = None,
    truncation: int = 30,
    sigma: float = 1.0,
) -> DataFrame:
    """Per candidate ``g`` (ascent direction) and ``h`` for one LambdaRank round.

    ``candidates`` has one row per (session, item) with a label; ``score``
    (default: all 0) orders each session, ties by item id ascending. Pairs
    (i, j) with ``y_i > y_j`` and ``min(r_i, r_j) <= truncation`` contribute
    ``d = |(2^y_i - 2^y_j)(1/log2(1 + r_i) - 1/log2(1 + r_j))| / IDCG`` with
    ``p = 1 / (1 + exp(sigma (s_i - s_j)))``: ``g`` gains ``sigma p d`` for i
    and loses it for j, ``h`` gains ``sigma^2 p (1 - p) d`` for both.
    """
    s = F.col(score).cast("double") if score else F.lit(0.0)
    base = candidates.select(SESSION, CONTENT, F.col(label).cast("double").alias("y"), s.alias("s"))
    session = Window.partitionBy(SESSION)
    best_first = F.row_number().over(session.orderBy(F.desc("y")))
    gain = (F.pow(F.lit(2.0), "y") - 1) * gain_between(F.col("place") - 1, F.col("place"), truncation)
    top = F.struct(F.col(CONTENT).alias("id"), "y", "s", "r")
    ranked = (
        base.withColumn("place", best_first)
        .withColumn("gain", gain)
        .withColumn("r", F.row_number().over(session.orderBy(F.desc("s"), F.asc(CONTENT))))
        .select(
            SESSION,
            CONTENT,
            "y",
            "s",
            "r",
            F.sum("gain").over(session).alias("idcg"),
            F.collect_list(F.when(F.col("r") <= truncation, top)).over(session).alias("tops"),
        )
    )
    sign = "IF(y > top.y, 1D, -1D)"
    d = "abs((pow(2D, y) - pow(2D, top.y)) * (1 / log2(r + 1) - 1 / log2(top.r + 1))) / idcg"
    p = f"(1 / (1 + exp({sigma}D * {sign} * (s - top.s))))"
    pull = f"struct(top.id AS id, {sign} * {sigma}D * {p} * {d} AS g, {sigma * sigma}D * {p} * (1 - {p}) * {d} AS h)"
    own = "aggregate(pairs, struct(0D AS g, 0D AS h), (sum, pair) -> struct(sum.g + pair.g AS g, sum.h + pair.h AS h))"
    # A pair of two top candidates is met from both sides, any other from its lower candidate only.
    given = f"IF(r > {truncation}, transform(pairs, pair -> struct(pair.id AS id, -pair.g AS g, pair.h AS h)), array())"
    return (
        ranked.withColumn("pairs", F.expr(f"transform(filter(tops, top -> top.y != y), top -> {pull})"))
        .select(SESSION, CONTENT, F.expr(own).alias("own"), F.expr(given).alias("given"))
        .select(SESSION, F.expr(f"inline(concat(array(struct({CONTENT} AS id, own.g AS g, own.h AS h)), given))"))
        .groupBy(SESSION, F.col("id").alias(CONTENT))
        .agg(F.sum("g").alias("g"), F.sum("h").alias("h"))
    )
