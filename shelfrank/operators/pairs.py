"""Session (user, product) pairs, the pair-log filter and priority sampling.

The user-product logs are the largest inputs, while only pairs actually shown
in a session can feed a feature. A ``left_semi`` join against the distinct
session pairs keeps just those rows before anything is aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.rollups import USER_CONTENT_CTR, build_signal, log_rollup
from shelfrank.sources.schemas import CONTENT, USER

PAIR = [USER, CONTENT]


def union_session_pairs(train: DataFrame, test: DataFrame) -> DataFrame:
    """(user, product) of every training row followed by every test row."""
    return train.select(*PAIR).unionByName(test.select(*PAIR))


def distinct_session_pairs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct (user, product) pairs over both session tables; null users kept."""
    return union_session_pairs(train, test).distinct()


def session_pair_filter(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows of a user-product log whose pair occurs in ``pairs``; nulls never match."""
    return log.join(pairs.select(*PAIR), on=PAIR, how="left_semi")


def user_content_ctr(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Search click rate per session pair, from the filtered user-product log."""
    return build_signal(USER_CONTENT_CTR, session_pair_filter(log, pairs))


def uniform_hash(cols: list[str], seed: int) -> Column:
    """A number in [0, 1) from a seeded 64-bit hash of the given columns.

    Identical rows get identical numbers, whatever the partitioning or order.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def mark_priority(log: DataFrame, pairs: DataFrame, rate: float, seed: int) -> DataFrame:
    """Tag each log row with ``is_priority`` and whether the sample keeps it.

    Priority rows (session pairs) are always kept; every other row is kept
    when its seeded hash falls below ``rate``. The session pairs are made
    distinct first, so the left join never multiplies a log row.
    """
    tagged_pairs = pairs.select(*PAIR).distinct().withColumn("is_priority", F.lit(True))
    marked = log.join(tagged_pairs, on=PAIR, how="left").withColumn(
        "is_priority", F.coalesce(F.col("is_priority"), F.lit(False))
    )
    draw = uniform_hash(log.columns, seed)
    return marked.withColumn("is_kept", F.col("is_priority") | (draw < F.lit(rate)))


def priority_sample(
    log: DataFrame, pairs: DataFrame, rate: float = 0.2, seed: int = 42
) -> DataFrame:
    """Keep all session-pair rows and a seeded ``rate`` share of the rest, summed per pair.

    Kept rows are not reweighted, so a non-priority pair's sums never exceed
    its full sums; priority pairs' sums are exact.
    """
    kept = mark_priority(log, pairs, rate, seed).where("is_kept")
    sums = dict(USER_CONTENT_CTR.sums)
    summed = log_rollup(kept, [*PAIR, "is_priority"], sums)
    return summed.select(*PAIR, "is_priority", *sums)


def priority_sample_stats(
    log: DataFrame, pairs: DataFrame, rate: float = 0.2, seed: int = 42
) -> DataFrame:
    """One row: total, priority and sampled row counts and the percentage kept."""
    marked = mark_priority(log, pairs, rate, seed)
    stats = marked.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_priority")).alias("priority_rows"),
        F.count_if(~F.col("is_priority") & F.col("is_kept")).alias("sampled_rows"),
    )
    kept = F.col("priority_rows") + F.col("sampled_rows")
    return stats.select(
        "total_rows",
        "priority_rows",
        "sampled_rows",
        F.when(F.col("total_rows") == 0, F.lit(0.0))
        .otherwise(F.lit(100.0) * kept / F.col("total_rows"))
        .alias("kept_pct"),
    )
