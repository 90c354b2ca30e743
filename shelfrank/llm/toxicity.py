"""Toxicity scores learnt from confirmed toxic documents and unlabelled text.

Non-negative positive-unlabelled learning: no document is taken to be clean.
The risk on clean text is the risk on unlabelled text less the toxic part that
the class prior says is in it, and may not fall below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.words import free_memory, text_chunks, tidy
from shelfrank.session import ship_package

#: Bytes of a feature. Words are matched by their parts, since languages bend and join them.
GRAM = 5
#: Most rows that are learnt from, chosen by a hash of their id.
TOXIC_ROWS, UNLABELLED_ROWS = 4_000, 12_000
#: Most features, and how many standard errors apart the two kinds of text must be on one.
FEATURES, LEAST_Z = 1_000, 5.0
#: Classifiers, each with its own part of the unlabelled rows; their mean is the score.
CLASSIFIERS = 3
STEPS, RATE, DECAY = 400, 0.05, 1e-4


class Model(NamedTuple):
    grams: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def _row_grams(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The distinct runs of ``GRAM`` bytes of each text, white space being one blank.

    With ``wanted`` (sorted), only those, as positions in it.
    """
    if wanted is not None:
        maybe = np.zeros(1 << 20, bool)
        maybe[(wanted * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)] = True
    for data, bounds in text_chunks(texts):
        data = np.where((data == 32) | (data > 13) | (data < 9), data, 32)
        padded = np.concatenate([data, np.full(GRAM, 32, np.uint8)]).astype(np.uint64)
        grams = np.zeros(len(data) + 1, np.uint64)
        for i in range(GRAM):
            grams = grams << np.uint64(8) | padded[i : i + len(data) + 1]
        if wanted is None:
            for a, b in zip(bounds[:-1], bounds[1:]):
                yield np.unique(grams[a : max(a, b - GRAM + 1)])
            continue
        hits = np.flatnonzero(maybe[(grams[:-1] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)])
        at = np.searchsorted(wanted, grams[hits])
        exact = wanted[np.minimum(at, len(wanted) - 1)] == grams[hits]
        hits, at = hits[exact], at[exact]
        for a, b in zip(bounds[:-1], bounds[1:]):
            low, high = np.searchsorted(hits, [a, max(a, b - GRAM + 1)])
            yield np.unique(at[low:high])


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and unlabelled documents of a few rows that hold each feature."""
    for batch in (b.slice(i, 2_000) for b in batches for i in range(0, len(b), 2_000)):
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        rows = list(_row_grams(batch["text"]))
        grams, at = np.unique(np.concatenate(rows), return_inverse=True)
        of_toxic = np.repeat(toxic, [len(r) for r in rows])
        in_toxic = np.bincount(at, of_toxic, len(grams)).astype(np.int64)
        in_other = np.bincount(at, ~of_toxic, len(grams)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(grams.astype(np.int64)), pa.array(in_toxic), pa.array(in_other)],
            names=["gram", "in_toxic", "in_other"],
        )


def fit_classifier(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier by the non-negative risk estimate.

    Rows hold 0/1 features. Gradient steps (Adam) lower the risk; where the
    estimated risk on clean text is below zero, a step raises that part instead.
    """
    weights = np.zeros(toxic.shape[1] + 1, np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    x_p, x_u = (np.hstack([x, np.ones((len(x), 1))]).astype(np.float32) for x in (toxic, unlabelled))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        p_p, p_u = (1 / (1 + np.exp(-np.clip(x @ weights, -15, 15))) for x in (x_p, x_u))
        as_clean = prior * np.log1p(-p_p).mean() - np.log1p(-p_u).mean()
        clean = x_u.T @ p_u / len(x_u) - prior * (x_p.T @ p_p) / len(x_p)
        slope = -clean if as_clean < 0 else clean + prior * (x_p.T @ (p_p - 1)) / len(x_p)
        slope[:-1] += DECAY * weights[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit(docs: DataFrame, labels: DataFrame, learn: Column) -> Model | None:
    """Learn from the documents for which ``learn`` holds; None without a toxic label among them.

    ``labels`` has ``doc_id`` and ``toxic``; only documents marked 1 count as
    labelled. The share of ones in it is the class prior.
    """
    spark = docs.sparkSession
    ship_package(spark)
    marks = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), "toxic").where(learn)
    prior = marks.agg(F.avg("toxic")).first()[0]
    if not prior:
        return None
    prior = min(float(prior), 0.5)
    order = F.xxhash64("doc_id")
    ids = docs.select(F.col("doc_id").cast("bigint").alias("doc_id")).where(learn)
    toxic = marks.where("toxic = 1").select("doc_id").distinct().orderBy(order).limit(TOXIC_ROWS)
    other = ids.orderBy(order).limit(UNLABELLED_ROWS)
    chosen = toxic.withColumn("toxic", F.lit(True)).union(other.select("doc_id", F.lit(False)))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.select("toxic", "text")

    n_toxic, n_other = rows.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not n_toxic or not n_other:
        return None
    apart = F.col("p") / n_toxic - F.col("u") / n_other
    pooled = (F.col("p") + F.col("u") + 1) / (n_toxic + n_other + 1)
    error = F.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_other))
    best = (
        rows.mapInArrow(tidy(_gram_counts), "gram bigint, in_toxic bigint, in_other bigint")
        .groupBy("gram")
        .agg(F.sum("in_toxic").alias("p"), F.sum("in_other").alias("u"))
        .select("gram", (apart / error).alias("z"))
        .where(F.col("z") >= LEAST_Z)
        .orderBy(F.desc("z"), "gram")
        .limit(FEATURES)
        .collect()
    )
    if not best:
        return None
    grams = np.sort(np.array([r.gram for r in best], np.uint64))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = pa.array([r.tolist() for r in _row_grams(batch["text"], grams)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["toxic"], at], names=["toxic", "at"])

    sample = rows.mapInArrow(found, "toxic boolean, at array<int>").toArrow()
    marked = sample["toxic"].to_numpy()
    table = np.zeros((len(marked), len(grams)), np.float32)
    for row, at in zip(table, sample["at"].to_pylist()):
        row[at] = 1
    toxic_rows, clean = table[marked], table[~marked]
    del sample, table
    fits = [fit_classifier(toxic_rows, clean[i::CLASSIFIERS], prior) for i in range(min(CLASSIFIERS, len(clean)))]
    del toxic_rows, clean
    free_memory()
    return Model(grams, np.stack([w for w, _ in fits]), np.array([b for _, b in fits]))


def _scores(texts: pa.Array, model: Model) -> list[float]:
    return [
        float(np.mean(1 / (1 + np.exp(-np.clip(model.weights[:, at].sum(axis=1) + model.biases, -30, 30)))))
        for at in _row_grams(texts, model.grams)
    ]


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``text``-based ``score`` from 0 to 1 and ``predicted`` (1 from 0.5) for each row of ``docs``.

    Null and empty texts get the score of a text without any known feature.
    Without a model every score is 0.
    """
    ids = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    if model is None:
        return ids.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(_scores(batch["text"], model), pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], names=["doc_id", "score"])

    scored = ids.mapInArrow(run, "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id in decimal digits; a null id does."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(True))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all ``documents``; a fifth of them is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = in_fold("doc_id", 5, 0)
    scored = score(docs, fit(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more; learns from four fifths of ``docs`` and ``labels``.

    Each row is judged by its own text, whatever its ``doc_id``. Null and empty texts stay.
    """
    model = fit(docs, labels, ~in_fold("doc_id", 5, 0))
    if model is None:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([score < 0.5 for score in _scores(batch["text"], model)], pa.bool_()))

    return docs.mapInArrow(tidy(run), docs.schema)
