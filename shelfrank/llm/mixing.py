"""Mix document sources to target weights, in blocks of a fixed number of words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.words import tidy
from shelfrank.session import materialize, ship_package

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of name, repeating; null comes last.
WEIGHTS = (3, 1, 2)
#: Words that the mix takes for each word there is, and at most for each word of one source.
SHARE, MOST = Fraction(3, 2), 2
BLOCK_WORDS = 128
#: Blocks of an output shard.
SHARD_BLOCKS = 65_536
#: Documents that are cut at a time.
CUT_ROWS = 200
#: Rows whose offsets are summed in one task.
RUN_ROWS = 20_000


def targets(sizes: list[int]) -> list[Fraction]:
    """Words to take from each source, given the sources' sizes in order.

    ``SHARE`` of all words is dealt out by weight. No source gives more than
    ``MOST`` times its size; what it can't give is dealt to the others.
    """
    weights = [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))]
    fixed: dict[int, Fraction] = {}
    while True:
        left = SHARE * sum(sizes) - sum(fixed.values())
        open_ = [i for i in range(len(sizes)) if i not in fixed]
        share = {i: left * weights[i] / sum(weights[j] for j in open_) for i in open_}
        above = [i for i in open_ if share[i] > MOST * sizes[i]]
        if not above:
            return [(fixed | share)[i] for i in range(len(sizes))]
        fixed |= {i: Fraction(MOST * sizes[i]) for i in above}


def draw_shards(quotas: np.ndarray, shard_blocks: int, seed: int) -> Iterator[np.ndarray]:
    """Blocks of each source in every output shard.

    Each shard is a multinomial draw by what the sources still owe; the last
    takes the rest, so that the shards add up to the quotas.
    """
    draw = np.random.default_rng(seed)
    left = quotas.copy()
    while left.sum() > shard_blocks:
        counts = np.zeros_like(left)
        while missing := shard_blocks - counts.sum():
            room = left - counts
            counts += np.minimum(draw.multinomial(missing, room / room.sum()), room)
        left -= counts
        yield counts
    if left.any():
        yield left


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of 0..size-1 for each key: a Feistel network that is walked until it lands inside."""
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, size = index.astype(np.uint64), size.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        low, high = out[todo] & mask[todo], out[todo] >> half[todo]
        for turn in range(1, 5):
            mixed = (low + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15) ^ key[todo]
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            low, high = high ^ (mixed >> np.uint64(32)) & mask[todo], low
        out[todo] = high << half[todo] | low
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def _slots(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, slot, blocks = (batch[c].to_numpy() for c in ("source_index", "slot", "blocks"))
            key = ((slot // blocks) * 1_000_003 + source * 7919 + seed).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            block = permute(slot % blocks, blocks, key)
            yield pa.RecordBatch.from_arrays(
                [batch["shard"], batch["source_index"], pa.array(block)], names=["shard", "source_index", "block"]
            )

    return run


def _plan(docs: DataFrame, block_words: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Every document with its place in its source, and how often the mix uses each block."""
    spark = docs.sparkSession
    ship_package(spark)
    sized = materialize(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        )
    )
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r.source is None, r.source))
    sizes = [r["size"] for r in found]
    goals = targets(sizes) if sum(sizes) else [Fraction(0)] * len(sizes)
    blocks = np.array([-(-s // block_words) for s in sizes], np.int64)
    quotas = np.array([round(g * int(b) / s) if s else 0 for g, b, s in zip(goals, blocks, sizes)], np.int64)

    sources = spark.createDataFrame(
        [(r.source, i, s, float(g)) for i, (r, s, g) in enumerate(zip(found, sizes, goals))],
        "source string, source_index bigint, source_size bigint, target double",
    )
    runs = max(1, sum(r.rows for r in found) // RUN_ROWS) * 8
    in_run = sized.withColumn("run", F.pmod(F.xxhash64("doc_id", "size"), F.lit(runs)))
    before = (
        in_run.groupBy("source", "run")
        .agg(F.sum("size").alias("words"))
        .select(
            F.col("source").alias("of"),
            F.col("run").alias("at"),
            (F.sum("words").over(Window.partitionBy("source").orderBy("run")) - F.col("words")).alias("before"),
        )
    )
    inside = Window.partitionBy("source", "run").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        in_run.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
        .join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("at")))
        .withColumn("start", F.col("before") + F.col("inside"))
        .join(F.broadcast(sources.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "size", "source_index", "source_size", "target", "start")
    )

    drawn, next_slot = [], np.zeros_like(quotas)
    for shard, counts in enumerate(draw_shards(quotas, SHARD_BLOCKS, seed)):
        drawn += [(shard, i, int(next_slot[i]), int(n), int(blocks[i])) for i, n in enumerate(counts) if n]
        next_slot += counts
    slots = (
        spark.createDataFrame(drawn, "shard bigint, source_index bigint, first bigint, n bigint, blocks bigint")
        .repartition(max(1, len(drawn) // 8), "shard", "source_index")
        .select("shard", "source_index", "blocks", F.explode(F.expr("sequence(first, first + n - 1)")).alias("slot"))
        .mapInArrow(_slots(seed), "shard bigint, source_index bigint, block bigint")
    )
    return placed, slots


def _pieces(placed: DataFrame, uses: DataFrame, block_words: int) -> DataFrame:
    """Documents that hold words, cut at block borders, with the uses of each block.

    The hint keeps Spark from broadcasting the blocks: it takes them for as few
    as the shards that they are drawn from.
    """
    first, last = F.col("start"), F.col("start") + F.col("size") - 1
    cut = placed.where("size > 0").select(
        "*",
        F.explode(F.sequence(F.floor(first / block_words), F.floor(last / block_words))).alias("block"),
    )
    begin = F.greatest(F.col("block") * block_words, first)
    end = F.least((F.col("block") + 1) * block_words, last + 1)
    return cut.select("*", (begin - first).alias("begin"), (end - first).alias("end")).join(
        uses.hint("merge"), ["source_index", "block"], "left"
    )


def mix_sizes(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Reads ``doc_id``, ``source`` and ``text``. Returns one row per row:
    ``doc_id``, ``size`` in words (null text: 0), ``source_size``, ``target``
    (words wanted of its source) and ``taken``, repeats counted. A null source
    is a source of its own. Documents without words give none; neither do
    sources without words, and an empty table gives an empty result.

    The words of a source form one sequence, cut into blocks. A slot of the mix
    finds its block by a pseudorandom permutation of the source's blocks, so a
    source is used up before any block of it repeats.
    """
    placed, slots = _plan(docs, block_words, seed)
    placed = materialize(placed)
    uses = slots.groupBy("source_index", "block").agg(F.count("*").alias("uses"))
    keys = ["doc_id", "size", "source_size", "target"]
    taken = F.coalesce(F.sum((F.col("end") - F.col("begin")) * F.col("uses")), F.lit(0)).cast("bigint")
    pieces = _pieces(placed, uses, block_words).groupBy("source_index", "start", *keys).agg(taken.alias("taken"))
    return pieces.select(*keys, "taken").union(
        placed.where("size = 0").select(*keys, F.lit(0).cast("bigint").alias("taken"))
    )


def _cut(columns: list[str]):
    words = re.compile(WORD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, CUT_ROWS) for b in batches for i in range(0, len(b), CUT_ROWS)):
            rows, texts = [], []
            # The document's own columns stay in a struct, so that none can have the name of the others.
            docs = pa.RecordBatch.from_struct_array(batch["row"])
            for i, (text, size, pieces) in enumerate(
                zip(docs["text"].to_pylist(), batch["words"].to_pylist(), batch["pieces"].to_pylist())
            ):
                pieces.sort(key=lambda p: p["begin"])
                spans: list[tuple[int, int]] = []
                for turn in range(1, max(p["uses"] for p in pieces) + 1):
                    for p in (p for p in pieces if p["uses"] >= turn):
                        if spans and spans[-1][1] == p["begin"] and p["begin"]:
                            spans[-1] = (spans[-1][0], p["end"])
                        else:
                            spans.append((p["begin"], p["end"]))
                at = None
                for begin, end in spans:
                    if (begin, end) != (0, size):
                        at = at or [m.span() for m in words.finditer(text)]
                        texts.append(text[at[begin][0] : at[end - 1][1]])
                    else:
                        texts.append(text)
                    rows.append(i)
            out = docs.take(pa.array(rows, pa.int64()))
            for name, values in (("text", texts), ("n_chars", [len(t) for t in texts])):
                if name in columns:
                    at = columns.index(name)
                    kind = out.schema.field(at).type
                    out = out.set_column(at, name, pa.array(values, pa.int64() if name == "n_chars" else pa.string()).cast(kind))
            yield out

    return run


def mix_texts(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """The mix itself: rows like those of ``docs``, with the text that was taken.

    Neighbouring blocks of a document that are taken together stay one text, so
    a document taken whole comes out unchanged, and one taken twice comes out
    twice. ``n_chars``, if there is such a column, is counted anew. Documents
    without words are not part of the mix. Rows that repeat a ``doc_id`` and
    size share one cut.
    """
    placed, slots = _plan(docs, block_words, seed)
    uses = slots.groupBy("source_index", "block").agg(F.count("*").alias("uses"))
    cuts = (
        _pieces(placed, uses, block_words)
        .where("uses > 0")
        .groupBy("doc_id", "size", "source_index", "start")
        .agg(F.collect_list(F.struct("begin", "end", "uses")).alias("pieces"))
        .groupBy("doc_id", "size")
        .agg(F.min_by("pieces", "start").alias("pieces"))
        .select(F.col("doc_id").alias("cut_id"), F.col("size").alias("words"), "pieces")
    )
    count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("id"), count.alias("n"))
    joined = whole.join(cuts.hint("merge"), F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("n") == F.col("words")))
    return joined.select("row", "words", "pieces").mapInArrow(tidy(_cut(docs.columns)), docs.schema)


def mixed_sizes(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of each of all ``documents``."""
    return mix_sizes(spark.read.parquet(f"{root}/documents.parquet"))
