"""Counter-log rollups: sums per key, and the rates derived from them.

Every signal is one ``groupBy(keys).agg(sum)`` over a whole log. Spark runs it
as a partial aggregation in each map task followed by a final one after the
shuffle, so a hot key (one product with a third of the rows) costs at most one
partial row per map task. Sums treat null counters as 0 and a key whose
counters are all null sums to 0; null keys form their own group; repeated
rows count each time. Logs are used whole, including days after the sessions
they describe, so callers that need a cutoff filter the log first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.columns import flag, smoothed_ratio
from shelfrank.sources.schemas import CONTENT, TERM, USER


def log_rollup(log: DataFrame, keys: list[str], sums: dict[str, str]) -> DataFrame:
    """Sum counters by any key list: ``sums`` maps output name to input column."""
    aggs = [
        F.coalesce(F.sum(F.col(src)), F.lit(0)).cast("bigint").alias(out)
        for out, src in sums.items()
    ]
    return log.groupBy(*keys).agg(*aggs)


@dataclass(frozen=True)
class SignalSpec:
    """A rollup of one log: keys, summed counters, rates and history flags."""

    name: str
    source: str
    keys: tuple[str, ...]
    sums: dict[str, str]
    rates: dict[str, tuple[str, str]] = field(default_factory=dict)
    flags: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [*self.sums, *self.rates, *self.flags]


def signal_columns(spec: SignalSpec) -> list[Column]:
    """The spec's sums, rates and flags, over a frame that holds the sums."""
    rates = [smoothed_ratio(n, d).alias(r) for r, (n, d) in spec.rates.items()]
    flags = [flag(F.col(base) > 0).alias(f) for f, base in spec.flags.items()]
    return [*[F.col(c) for c in spec.sums], *rates, *flags]


def build_signal(spec: SignalSpec, log: DataFrame) -> DataFrame:
    """Roll up ``log`` by the spec's keys and add its rates and flags."""
    return log_rollup(log, list(spec.keys), spec.sums).select(*spec.keys, *signal_columns(spec))


_SEARCH = {"impr": "total_search_impression", "click": "total_search_click"}

CONTENT_CTR = SignalSpec(
    "content_ctr",
    "content_search_log",
    (CONTENT,),
    {"content_impr": _SEARCH["impr"], "content_click": _SEARCH["click"]},
    {"content_ctr": ("content_click", "content_impr")},
)
CONTENT_CVR = SignalSpec(
    "content_cvr",
    "content_sitewide_log",
    (CONTENT,),
    {"content_total_click": "total_click", "content_total_order": "total_order"},
    {"content_cvr": ("content_total_order", "content_total_click")},
)
TERM_CONTENT_CTR = SignalSpec(
    "term_content_ctr",
    "content_term_log",
    (CONTENT, TERM),
    {"term_content_impr": _SEARCH["impr"], "term_content_click": _SEARCH["click"]},
    {"term_content_ctr": ("term_content_click", "term_content_impr")},
)
USER_CVR = SignalSpec(
    "user_cvr",
    "user_sitewide_log",
    (USER,),
    {"user_total_click": "total_click", "user_total_order": "total_order"},
    {"user_cvr": ("user_total_order", "user_total_click")},
)
USER_SEARCH_CTR = SignalSpec(
    "user_search_ctr",
    "user_search_log",
    (USER,),
    {"user_search_impr": _SEARCH["impr"], "user_search_click": _SEARCH["click"]},
    {"user_search_ctr": ("user_search_click", "user_search_impr")},
    {"has_user_search_history": "user_search_impr"},
)
TERM_CTR = SignalSpec(
    "term_ctr",
    "content_term_log",
    (TERM,),
    {"term_impr": _SEARCH["impr"], "term_click": _SEARCH["click"]},
    {"term_ctr": ("term_click", "term_impr")},
)
USER_CONTENT_CTR = SignalSpec(
    "user_content_ctr",
    "user_content_search_log",
    (USER, CONTENT),
    {"user_content_impr": _SEARCH["impr"], "user_content_click": _SEARCH["click"]},
    {"user_content_ctr": ("user_content_click", "user_content_impr")},
    {"has_user_content_history": "user_content_impr"},
)
USER_CONTENT_FUNNEL = SignalSpec(
    "user_content_funnel",
    "user_content_sitewide_log",
    (USER, CONTENT),
    {
        "user_content_total_click": "total_click",
        "user_content_total_order": "total_order",
        "user_content_total_cart": "total_cart",
        "user_content_total_fav": "total_fav",
    },
    {
        "user_content_cvr": ("user_content_total_order", "user_content_total_click"),
        "user_content_cart_ratio": ("user_content_total_cart", "user_content_total_click"),
        "user_content_fav_ratio": ("user_content_total_fav", "user_content_total_click"),
    },
    {"has_user_content_interaction": "user_content_total_click"},
)
USER_TERM_CTR = SignalSpec(
    "user_term_ctr",
    "train_sessions",
    (USER, TERM),
    {"user_term_impr": "impression", "user_term_click": "clicked"},
    {"user_term_ctr": ("user_term_click", "user_term_impr")},
)


def content_sitewide_totals(log: DataFrame) -> DataFrame:
    """All four sitewide counters of the product log, summed per product."""
    return log_rollup(
        log,
        [CONTENT],
        {c: c for c in ("total_click", "total_cart", "total_fav", "total_order")},
    )


def term_ctr(content_term_log: DataFrame) -> DataFrame:
    """Click rate per search term over the product-term log's non-null terms.

    The product-term log stands in for a term-level search log: summing it
    over products gives each term's impressions and clicks.
    """
    return build_signal(TERM_CTR, content_term_log.where(F.col(TERM).isNotNull()))


def user_term_ctr(train_sessions: DataFrame) -> DataFrame:
    """Click rate per (user, term), from training sessions as a stand-in log.

    Each training row with a user and a term is one impression whose clicks
    are its ``clicked`` label.
    """
    stand_in = train_sessions.where(
        F.col(USER).isNotNull() & F.col(TERM).isNotNull()
    ).select(USER, TERM, F.lit(1).alias("impression"), "clicked")
    return build_signal(USER_TERM_CTR, stand_in)
