"""N-gram language model with interpolated modified Kneser-Ney smoothing.

Spark counts words, and then runs of words by ranges of their hashes. Each
range becomes a few NumPy files, sorted keys and their counts, in a folder that
all workers see. Scoring tasks map those files into memory and search
them, so a model may be larger than a worker's memory and costs nothing to load.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.toxicity import in_fold
from shelfrank.llm.words import mix, text_chunks, tidy, word_hashes
from shelfrank.session import new_work_path, ship_package

#: Hash of the end of a text, which counts as a token.
END = np.uint64(0x8F14E45FCEEA167A)
#: Numbers of the places before a text's first word, and of words that training has not seen.
START, UNKNOWN = np.uint64(2**64 - 1), np.uint64(2**64 - 2)
#: Tokens that a counting task gathers before it hands its counts on.
GATHERED = 1_000_000
#: Training tokens for each range of hashes.
RANGE_TOKENS = 1_500_000

COUNTS = "part int, n int, words binary, counts binary"
TOTALS = "length int, runs bigint, total bigint, ones bigint, twos bigint, threes bigint, fours bigint"


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token hashes of a run of texts, each closed by ``END``, and the texts' boundaries in them."""
    for data, bounds in text_chunks(texts):
        hashes, at = word_hashes(data, bounds)
        yield np.insert(hashes, at[1:], END), at + np.arange(len(at))


def _runs(words: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """A row for each token: the words before it, as far as its text goes back, and itself."""
    columns = [words]
    for _ in range(length - 1):
        before = np.empty_like(words)
        before[1:] = columns[-1][:-1]
        before[bounds[:-1]] = START
        columns.append(before)
    return np.stack(columns[::-1], axis=1)


def _keys(runs: np.ndarray) -> np.ndarray:
    """64-bit hashes of rows of words."""
    keys = mix(runs[:, 0])
    for column in runs.T[1:]:
        keys = mix(keys * np.uint64(3) + column)
    return keys


def _sum_up(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, their runs, and the sums of their rows of counts."""
    keys = _keys(runs)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], runs[order[first]], np.add.reduceat(counts[order], first, axis=0) if len(keys) else counts


def _pack(x: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, compressed: first bytes together, then second bytes and so on."""
    planes = np.ascontiguousarray(x.T).reshape(-1, 1).view(np.uint8).T
    return pa.compress(np.ascontiguousarray(planes), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int, width: int, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, n * width * 8, codec="zstd"), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(width, n).T


def _borders(parts: int) -> np.ndarray:
    return np.array([-(-(i << 64) // parts) for i in range(1, parts)], np.uint64)


def _by_range(runs: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row for each range of keys: its distinct runs of words, which compress best in order, and their counts."""
    keys, runs, counts = _sum_up(runs, counts)
    cuts = [0, *np.searchsorted(keys, _borders(parts)), len(keys)]
    rows = []
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if a < b:
            order = a + np.argsort(runs[a:b, 0])
            rows.append((i, b - a, _pack(runs[order]), _pack(counts[order])))
    columns = zip(*rows) if rows else [()] * 4
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names=["part", "n", "words", "counts"])


def _count(folder: str, parts: int, length: int):
    """Count runs of ``length`` words; a length of 0 counts the hashes of single words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _Table(folder, parts, 0, 1) if length else None
        held, size = [], 0
        for batch in batches:
            for tokens, bounds in _tokens(batch["text"]):
                held.append(_runs(numbers.find(tokens)[0], bounds, length) if numbers else tokens.reshape(-1, 1))
                size += len(tokens)
                if size >= GATHERED:
                    yield _by_range(np.concatenate(held), np.ones((size, 1), np.int64), parts)
                    held, size = [], 0
        if held:
            yield _by_range(np.concatenate(held), np.ones((size, 1), np.int64), parts)

    return tidy(run)


def _shorter(runs: np.ndarray, counts: np.ndarray, parts: int) -> pa.Table:
    """What distinct runs tell about the runs that are one word shorter.

    Columns of counts: tokens after a run; distinct words after it seen once,
    twice and more often; distinct words before it.
    """
    seen = counts > 0
    runs, n = runs[seen], counts[seen]
    none = np.zeros_like(n)
    after = np.stack([n, n == 1, n == 2, n > 2, none], axis=1).astype(np.int64)
    before = np.stack([none, none, none, none, none + 1], axis=1)
    return pa.Table.from_batches([_by_range(runs[:, :-1], after, parts), _by_range(runs[:, 1:], before, parts)])


def _write(folder: str, parts: int, length: int, width: int):
    """Combine the counts of one range, write its files, and pass on the counts of shorter runs.

    Most runs share their counts with others: a file holds each row of counts
    once, and another one the place of each run's row in it.
    """

    def run(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_pylist()
        runs = [_unpack(w.as_py(), n, max(length, 1), np.uint64) for w, n in zip(table["words"], sizes)]
        counts = [_unpack(c.as_py(), n, width, np.int64) for c, n in zip(table["counts"], sizes)]
        keys, runs, counts = _sum_up(np.concatenate(runs), np.concatenate(counts))
        _, first, codes = np.unique(_keys(counts.view(np.uint64)), return_index=True, return_inverse=True)
        codes = codes.astype(np.min_scalar_type(len(first)))
        for kind, values in (("keys", keys), ("codes", codes), ("counts", counts[first])):
            path = f"{folder}/{length}-{kind}-{table['part'][0].as_py():06d}.npy"
            with open(draft := f"{path}.{uuid.uuid4().hex}", "wb") as file:
                np.save(file, values)
            os.replace(draft, path)
        if length > 1:
            return _shorter(runs, counts[:, -1], parts)
        return table.slice(0, 0)

    return run


def _totals(folder: str, lengths: range):
    """Of each file of counts: runs, their sum, and runs seen once to four times, by the last count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch["id"].to_pylist():
                for length in lengths:
                    path = f"{folder}/{length}-counts-{part:06d}.npy"
                    if os.path.exists(path):
                        last, n = np.load(path)[:, -1], np.bincount(np.load(path.replace("-counts-", "-codes-")))
                        seen = [int(n[last == i].sum()) for i in (1, 2, 3, 4)]
                        row = [length, int(n[last > 0].sum()), int(n @ last), *seen]
                        kinds = [pa.int32(), *[pa.int64()] * 6]
                        names = [c.split()[0] for c in TOTALS.split(", ")]
                        yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], names=names)

    return run


def discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many keys have counts 1 to 4.

    Where a count of counts is zero, as in small texts, the usual half of the
    count's step is taken instead.
    """
    y = ones / (ones + 2 * twos) if ones else 0.5
    out = [0.0, 0.5, 0.75, 0.9]
    for i, (n, following) in enumerate(((ones, twos), (twos, threes), (threes, fours)), 1):
        if n and following:
            out[i] = min(max(i - (i + 1) * y * following / n, 0.05), i - 0.05)
    return np.array(out)


class Model(NamedTuple):
    """Where the files lie, and the totals that no file holds.

    ``cuts`` has the discounts of runs of one word, of two words and so on;
    ``pair_types`` counts distinct pairs, and ``backoff`` is what single words
    leave to unknown ones.
    """

    folder: str
    parts: int
    tokens: int
    words: int
    cuts: list[np.ndarray]
    pair_types: int
    backoff: float


def train(docs: DataFrame, folder: str | None = None, order: int = 3) -> Model:
    """Count the runs of up to ``order`` words of all texts in ``docs`` and write the model.

    ``order`` is 2 or more. ``folder`` must be a path that all workers can open
    and map, on a shared disk; by default it is made under
    ``spark.checkpoint.dir``. Null and empty texts count as texts of no words.
    """
    if order < 2:
        raise ValueError("the smoothing needs runs of two words or more")
    spark = docs.sparkSession
    ship_package(spark)
    place = urlparse(folder or new_work_path(spark, "language-model"))
    if place.scheme not in ("", "file"):
        raise ValueError(f"workers can't map files of {place.scheme}://; pass a folder on a shared disk")
    os.makedirs(place.path, exist_ok=True)
    texts = docs.select("text")
    n_tokens = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) / 6 + 1)).first()[0] or 0
    parts = int(n_tokens // RANGE_TOKENS) + 1

    for lengths in ([0], range(order, 0, -1)):
        rows = texts.mapInArrow(_count(place.path, parts, lengths[0]), COUNTS)
        for length in lengths:
            width = 1 if length in (0, order) else 5
            rows = rows.groupBy("part").applyInArrow(_write(place.path, parts, length, width), COUNTS)
        rows.write.format("noop").mode("overwrite").save()

    files = spark.range(0, parts, 1, min(parts, 1000)).mapInArrow(_totals(place.path, range(order + 1)), TOTALS)
    sums = {r[0]: r[1:] for r in files.groupBy("length").agg(*(F.sum(c) for c in files.columns[1:])).collect()}
    runs, totals, *seen = zip(*(sums.get(length, (0,) * 6) for length in range(order + 1)))
    cuts = [discounts(*(n[length] for n in seen)) for length in range(1, order + 1)]
    ones, twos = seen[0][1], seen[1][1]
    spare = cuts[0][1] * ones + cuts[0][2] * twos + cuts[0][3] * (runs[1] - ones - twos)
    return Model(place.path, parts, totals[0], runs[0], cuts, totals[1], spare / totals[1] if totals[1] else 1.0)


class _Table:
    """The mapped files for runs of one length."""

    def __init__(self, folder: str, parts: int, length: int, width: int) -> None:
        self.path = f"{folder}/{length}-%s-%06d.npy"
        self.borders = _borders(parts)
        self.width = width
        self.open: dict[int, list[np.ndarray] | None] = {}

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A number for each run, the same in every task, and its row of counts; zeros for an unknown run."""
        wanted, back = np.unique(_keys(runs.reshape(len(runs), -1)), return_inverse=True)
        numbers = np.full(len(wanted), UNKNOWN)
        found = np.zeros((len(wanted), self.width), np.int64)
        cuts = [0, *np.searchsorted(wanted, self.borders), len(wanted)]
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if a == b:
                continue
            if i not in self.open:
                here = os.path.exists(self.path % ("keys", i))
                kinds = ("keys", "codes", "counts")
                self.open[i] = [np.load(self.path % (k, i), mmap_mode="r") for k in kinds] if here else None
            if self.open[i]:
                stored, codes, counts = self.open[i]
                at = np.minimum(np.searchsorted(stored, wanted[a:b]), len(stored) - 1)
                same = stored[at] == wanted[a:b]
                found[a:b][same] = counts[codes[at[same]]]
                numbers[a:b][same] = at[same].astype(np.uint64) + np.uint64(i << 32)
        return numbers[back], found[back]


def _score(model: Model):
    order = len(model.cuts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, *tables = (
            _Table(model.folder, model.parts, length, 1 if length in (0, order) else 5) for length in range(order + 1)
        )
        at_start = [table.find(np.full((1, i), START))[1] for i, table in enumerate(tables[:-1], 1)]
        for batch in batches:
            out = []
            for tokens, bounds in _tokens(batch["text"]):
                numbers, seen = words.find(tokens)
                seen = seen[:, 0]
                base = np.log10((seen + 1) / (model.tokens + model.words + 1))
                runs = _runs(numbers, bounds, order)
                rows = tables[0].find(numbers)[1]
                types = rows[:, 4]
                chance = (types - model.cuts[0][np.minimum(types, 3)]) / max(model.pair_types, 1)
                chance += model.backoff / (model.words + 1)
                for length, cut in enumerate(model.cuts[1:], 2):
                    before = np.empty_like(rows)
                    before[1:] = rows[:-1]
                    before[bounds[:-1]] = at_start[length - 2]
                    rows = tables[length - 1].find(runs[:, -length:])[1]
                    n, total = rows[:, -1], np.maximum(before[:, 0], 1)
                    smoothed = (n - cut[np.minimum(n, 3)] + before[:, 1:4] @ cut[1:] * chance) / total
                    chance = np.where(before[:, 0] > 0, smoothed, chance)
                score = np.log10(chance)
                out.append([np.add.reduceat(x, bounds[:-1]) for x in (np.ones(len(tokens)), seen > 0, base, score)])
            n, known, base, score = (np.concatenate(x) for x in zip(*out)) if out else [np.empty(0)] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n.astype(int)), pa.array(known.astype(int)), pa.array(base), pa.array(score)],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

    return tidy(run)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The log10 probability of each text.

    Returns for each row ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``base_score`` (by word frequency
    with one added) and ``score`` (by the model). A text's perplexity is
    ``10 ** (-score / n_tokens)``. Null and empty texts consist of their end.
    A model of no texts gives every token the same probability.
    """
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_score(model), schema)


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all ``documents`` with a word pair model of six sevenths of them.

    Pairs, since counting runs of three words takes more than five times the
    size of the table on disk.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out: Column = in_fold("doc_id", 7, 2)
    model = train(docs.where(~held_out), order=2)
    return score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
