"""Near-duplicate documents: MinHash candidates, confirmed on full shingle sets.

Documents are linked when the Jaccard similarity of their sets of word runs
reaches a threshold, and grouped into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.components import connected_components
from shelfrank.llm.words import mix, row_word_hashes, shingle_set, tidy
from shelfrank.session import discard, materialize, ship_package

#: Two sets of similarity s share a band with probability 1 - (1 - s**4)**32: all but 5 in 100 million pairs at 0.8.
BANDS, ROWS = 32, 4
#: Minima kept for the estimate, one byte each. Its standard error at 0.8 is 0.018.
MINIMA = 512
#: Pairs are confirmed on full sets if their estimate is within this much of the threshold, which loses fewer than the bands do.
MARGIN = 0.1
#: Bytes of texts or signatures that a Python worker holds at once; a longer row makes a batch of its own.
BATCH_BYTES = 8 << 20
#: Members of one bucket that are compared at once, and the runs of words they hold at most if there are several.
BLOCK, BLOCK_SHINGLES = 1_000, 500_000

_draw = np.random.Generator(np.random.PCG64(20240229))
_A = _draw.integers(0, 1 << 31, MINIMA, np.uint32) * np.uint32(2) + np.uint32(1)
_B = _draw.integers(0, 1 << 32, MINIMA, np.uint32)
#: Runs of words that are hashed at a time, so that the numbers fit in the processor's cache.
HASHED = 128


def minhash(shingles: np.ndarray) -> np.ndarray:
    """Minima of a non-empty set under ``MINIMA`` universal hash functions, a * x + b modulo 2**32."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    lowest = np.full(MINIMA, np.iinfo(np.uint32).max)
    for i in range(0, len(x), HASHED):
        hashed = x[i : i + HASHED] * _A
        hashed += _B
        np.minimum(lowest, hashed.min(axis=0), out=lowest)
    return lowest.astype(np.uint64)


def _band_keys(minima: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in minima[: BANDS * ROWS].reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C55) + column)
    return keys.view(np.int64)


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, signatures, bands = [], [], [], []
            for words in row_word_hashes(batch["text"]):
                shingles = shingle_set(words, width)
                counts.append(len(shingles))
                if not len(shingles):
                    digests.append(None)
                    signatures.append(None)
                    bands.append(None)
                    continue
                minima = minhash(shingles)
                total = np.bitwise_xor.reduce(mix(shingles + np.uint64(1)))
                digests.append(np.array([shingles.sum(), total, len(shingles)], np.uint64).tobytes())
                signatures.append(mix(minima).astype(np.uint8).tobytes())
                bands.append(_band_keys(minima))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(counts, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(signatures, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "digest", "signature", "bands"],
            )

    return run


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """Per document: set size, a digest of the full set, the estimate's minima and band keys."""
    schema = "doc_id bigint, n_shingles bigint, digest binary, signature binary, bands array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(tidy(_sketch(width)), schema)


def _joining_links(width: int, similarity: float):
    """For each block of a bucket, links that join its groups: one less than the groups that they join."""
    wanted, least = round(MINIMA * (similarity - MARGIN)), Fraction(str(similarity))

    def join_groups(band: int, members: dict[str, list]) -> list[tuple[int, int]]:
        groups, sizes, left, right = (np.array(members[c]) for c in ("component", "n", "left", "right"))
        rows = np.frombuffer(b"".join(members["signature"]), np.uint8).reshape(len(groups), MINIMA)
        bands = np.array(members["bands"])
        here = np.flatnonzero(bands[0] == band)[0]
        shingles: dict[int, np.ndarray] = {}

        def full_set(i: int) -> np.ndarray:
            if i not in shingles:
                shingles[i] = shingle_set(next(row_word_hashes(pa.array([members["text"][i]], pa.string()))), width)
            return shingles[i]

        links = []
        for i in np.flatnonzero(left):
            near = np.flatnonzero(
                right
                & (groups != groups[i])
                & (np.minimum(sizes, sizes[i]) >= similarity * np.maximum(sizes, sizes[i]) - 1e-9)
            )
            # A pair that shares an earlier band is compared there.
            near = near[~(bands[near, :here] == bands[i, :here]).any(axis=1)]
            alike = (rows[near] == rows[i]).sum(axis=1)
            for j in near[np.argsort(-alike, kind="stable")][: (alike >= wanted).sum()]:
                if groups[i] == groups[j]:
                    continue
                a, b = full_set(i), full_set(j)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                if shared * least.denominator >= (len(a) + len(b) - shared) * least.numerator:
                    links.append((members["id"][i], members["id"][j]))
                    groups[groups == groups[j]] = groups[i]
        return links

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                members = batch["members"][i].values
                columns = {f.name: members.field(f.name).to_pylist() for f in members.type}
                links = join_groups(batch["band"][i].as_py(), columns)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], ["a", "b"]
                )

    return run


def _confirm(width: int, similarity: float):
    least = Fraction(str(similarity))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(row_word_hashes(batch["text_a"]), row_word_hashes(batch["text_b"])):
                x, y = shingle_set(a, width), shingle_set(b, width)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(shared * least.denominator >= (len(x) + len(y) - shared) * least.numerator)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _linked(pairs: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """The pairs whose full sets are similar."""
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(tidy(_confirm(width, similarity)), "a bigint, b bigint")


def _in_small_batches(df: DataFrame) -> DataFrame:
    """``materialize``, with Arrow batches of ``BATCH_BYTES`` between Spark and Python."""
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    before = conf.get(name)
    conf.set(name, BATCH_BYTES)
    try:
        return materialize(df)
    finally:
        conf.set(name, before)


def near_duplicate_groups(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of ``width``-word runs are similar.

    Returns one row per row of ``docs`` (columns ``doc_id`` and ``text`` are
    read, others ignored): ``doc_id``, ``n_shingles``, ``component_id`` (the
    least ``doc_id`` reachable over links) and ``kept`` (whether that is the
    document itself). Null and empty texts, and texts of white space, have an
    empty set and no links. A text of fewer words is one run. A null
    ``doc_id`` has no links, a null component and is kept. Rows that repeat a
    ``doc_id`` belong to one document.

    Equal sets are joined by a digest of the set, so a group of copies counts
    as one document from then on. Documents sharing a band are first compared
    with the least and the greatest of the bucket, which joins most of a group
    through two stars. Buckets that still hold several groups are cut into
    blocks. Each block is compared with itself; what is apart after that, with the
    bucket's other blocks. Signatures select the pairs whose full sets are
    compared, and only links that join two groups leave a block.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sketches = _in_small_batches(sketch_documents(docs, width))
    sets = sketches.where("digest is not null and doc_id is not null")
    copies = sets.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    originals = sets.join(copies, [sets.digest == copies.digest, sets.doc_id == copies.first_id], "left_semi")
    originals = originals.dropDuplicates(["doc_id"])
    members = materialize(
        originals.select(F.explode("bands").alias("band"), "doc_id")
        .join(
            originals.select(F.explode("bands").alias("band"), "doc_id", "n_shingles")
            .groupBy("band")
            .agg(
                F.min("doc_id").alias("low"),
                F.max("doc_id").alias("high"),
                F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"),
            )
            .where("low != high"),
            "band",
        )
        .select("band", "doc_id", "low", "high", "blocks")
    )
    texts = materialize(
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .join(members.select("doc_id").distinct(), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
    )
    signatures = originals.select("doc_id", "n_shingles", "signature", "bands")

    ends = members.select("doc_id", F.explode(F.array("low", "high")).alias("hub")).where("doc_id != hub")
    stars = ends.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()
    links = _in_small_batches(_linked(stars, texts, width, similarity))
    components = connected_components(links)
    for across in (False, True):
        found = _links_in_blocks(members, components, signatures, texts, across)
        more = _in_small_batches(found.mapInArrow(tidy(_joining_links(width, similarity)), "a bigint, b bigint"))
        if not more.isEmpty():
            components = connected_components(components.union(more))
        discard(more)
    discard(members, texts, links)

    component = F.coalesce("component", "first_id", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles", "digest")
        .join(copies, "digest", "left")
        .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _links_in_blocks(
    members: DataFrame, components: DataFrame, signatures: DataFrame, texts: DataFrame, across: bool
) -> DataFrame:
    """The blocks of all buckets that hold several groups, each with itself or, if ``across``, with the others."""
    placed = members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    if across:
        placed = placed.where("blocks > 1")
    apart = (
        placed.groupBy("band")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high")
        .select("band")
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("own")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)) if across else F.col("own")
    return (
        placed.join(apart, "band", "left_semi")
        .select("band", "doc_id", "component", "blocks", own)
        .withColumn("other", others)
        .where("own != other" if across else "own = other")
        .join(signatures, "doc_id")
        .join(texts, "doc_id")
        .groupBy("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(
            F.collect_list(
                F.struct(
                    F.col("doc_id").alias("id"),
                    "component",
                    F.col("n_shingles").alias("n"),
                    "signature",
                    "bands",
                    "text",
                    (F.col("own") <= F.col("other")).alias("left"),
                    (F.col("own") >= F.col("other")).alias("right"),
                )
            ).alias("members")
        )
        .select("band", "members")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on runs of four words at similarity 0.8."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), width=4, similarity=0.8)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group.

    Runs of five words at similarity 0.8. Rows are told apart by their place, so
    a null or repeated ``doc_id`` doesn't matter. Rows without words are all kept.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("row")))
    groups = near_duplicate_groups(rows.select("doc_id", "row.text"))
    return rows.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select("row.*")
