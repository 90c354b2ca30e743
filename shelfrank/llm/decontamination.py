"""Find passages of a benchmark in training documents, to take them out.

Documents are indexed shard by shard, and every run of a few words of a benchmark
item is looked up in each index. Where runs overlap, their spans are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.fm_index import FMIndex
from shelfrank.llm.words import hash_words, text_chunks, word_bounds
from shelfrank.session import discard, materialize, ship_package

#: Words of benchmark items that are sent to the tasks at once.
PHRASE_WORDS = 500_000
#: Words after which a shard gets its index.
SHARD_WORDS = 1 << 20

#: Words are made of digits, letters and all characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_FOUND = "n_words bigint, items array<string>, spans array<struct<first:bigint,last:bigint,start:bigint,stop:bigint>>"


@dataclass
class Phrases:
    """Runs of words that are looked up together.

    ``words`` are the sorted hashes of all words in them; a word's number is its
    place there, from 1. ``runs`` holds a line of such numbers for each distinct
    run by width, and ``owners`` the numbers of the items that contain it.
    """

    words: np.ndarray
    items: list[str | None]
    runs: dict[int, np.ndarray]
    owners: dict[int, tuple[np.ndarray, np.ndarray]]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words, 0 for those that no run has."""
        at = np.searchsorted(self.words, hashes)
        at[at == len(self.words)] = 0
        return np.where(self.words[at] == hashes, at + 1, 0)


def phrases_of(items: list[tuple[str | None, np.ndarray]], width: int) -> Phrases:
    """All runs of ``width`` words of each item; an item of fewer words is one run."""
    words = np.unique(np.concatenate([np.empty(0, np.uint64), *(hashes for _, hashes in items)]))
    lines: dict[int, list[np.ndarray]] = {}
    owners: dict[int, list[int]] = {}
    for item, (_, hashes) in enumerate(items):
        wide = min(width, len(hashes))
        found = np.lib.stride_tricks.sliding_window_view(np.searchsorted(words, hashes) + 1, wide)
        lines.setdefault(wide, []).append(found)
        owners.setdefault(wide, []).extend([item] * len(found))
    runs, owned = {}, {}
    for wide, found in lines.items():
        runs[wide], line = np.unique(np.concatenate(found), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([line.reshape(-1), np.array(owners[wide])]), axis=1)
        owned[wide] = np.searchsorted(pairs[0], np.arange(len(runs[wide]) + 1)), pairs[1]
    return Phrases(words, [name for name, _ in items], runs, owned)


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``count`` whole numbers from each of ``first`` on, and which of them each belongs to."""
    of = np.repeat(np.arange(len(first)), count)
    return first[of] + np.arange(len(of)) - (np.cumsum(count) - count)[of], of


@dataclass
class _Shard:
    """Passages made of benchmark words: symbols, and for each its row, place among the row's words and characters."""

    parts: list[np.ndarray]
    size: int = 0

    def add(self, data: np.ndarray, bounds: np.ndarray, first_row: int, phrases: Phrases) -> np.ndarray:
        """Take in one run of rows; returns their numbers of words.

        A word that no item has ends every match, so only passages between such
        words, if they are long enough for a run, enter the index.
        """
        starts, ends = word_bounds(data, bounds, _BETWEEN)
        at = np.searchsorted(starts, bounds)
        if not len(starts) or not phrases.runs:
            return np.diff(at)
        numbers = phrases.numbers(hash_words(data, starts, ends))
        row = np.repeat(np.arange(len(at) - 1), np.diff(at))
        known = numbers > 0
        joined = known[1:] & known[:-1] & (row[1:] == row[:-1])
        begin = np.flatnonzero(known & ~np.concatenate([[False], joined]))
        length = np.flatnonzero(known & ~np.concatenate([joined, [False]])) + 1 - begin
        long = length >= min(phrases.runs)
        begin, length = begin[long], length[long]
        if len(begin):
            word, passage = _spread(begin, length + 1)
            last = word == (begin + length)[passage]
            word[last] -= 1
            characters = np.zeros(len(data) + 1, np.int64)
            np.cumsum((data & 0xC0) != 0x80, out=characters[1:])
            of_row = row[word]
            before = characters[bounds[of_row]]
            self.parts.append(
                np.stack(
                    [
                        np.where(last, 0, numbers[word]),
                        of_row + first_row,
                        word - at[of_row],
                        characters[starts[word]] - before,
                        characters[ends[word]] - before,
                    ]
                )
            )
            self.size += len(word)
        return np.diff(at)

    def find(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Spans (row, first word, last word, start, stop) that runs cover, and pairs of row and item."""
        symbols, row, word, start, stop = np.concatenate(self.parts, axis=1)
        index = FMIndex(symbols, len(phrases.words))
        change = np.zeros(len(symbols) + 1, np.int64)
        pairs = []
        for width, runs in phrases.runs.items():
            low, high = index.search(runs)
            suffixes, run = _spread(low, high - low)
            places = index.locate(suffixes)
            change += np.bincount(places, minlength=len(change)) - np.bincount(places + width, minlength=len(change))
            at, owners = phrases.owners[width]
            seen, run = np.unique(np.stack([row[places], run]), axis=1)
            item, of = _spread(at[run], at[run + 1] - at[run])
            pairs.append(np.stack([seen[of], owners[item]]))
        covered = np.flatnonzero(np.cumsum(change[:-1]) > 0)
        edge = np.flatnonzero(np.diff(covered, prepend=-2) > 1)
        first, last = covered[edge], covered[np.append(edge[1:], len(covered)) - 1] if len(edge) else covered
        return np.stack([row[first], word[first], word[last], start[first], stop[last]]), np.unique(
            np.concatenate(pairs, axis=1), axis=1
        )


def merge_spans(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Spans in order, with those that overlap or touch made one."""
    merged: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda s: (s["first"], s["last"])):
        if merged and span["first"] <= merged[-1]["last"] + 1:
            if span["last"] > merged[-1]["last"]:
                merged[-1] |= {"last": span["last"], "stop": span["stop"]}
        else:
            merged.append(dict(span))
    return merged


def _look_up(phrases: Phrases, shard_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, spans = batch["items"].to_pylist(), batch["spans"].to_pylist()
            counts, shard, row = [], _Shard([]), 0

            def note(shard: _Shard) -> None:
                found, pairs = shard.find(phrases)
                for at, *values in found.T.tolist():
                    spans[at].append(dict(zip(("first", "last", "start", "stop"), values)))
                for at, item in pairs.T.tolist():
                    if phrases.items[item] is not None:
                        items[at].append(phrases.items[item])

            for data, bounds in text_chunks(batch["text"]):
                counts.append(shard.add(data, bounds, row, phrases))
                row += len(bounds) - 1
                if shard.size >= shard_words:
                    note(shard)
                    shard = _Shard([])
            if shard.size:
                note(shard)
            columns = {
                "n_words": pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                "items": pa.array([sorted(set(found)) for found in items], batch["items"].type),
                "spans": pa.array([merge_spans(found) for found in spans], batch["spans"].type),
            }
            yield pa.RecordBatch.from_pydict({c: columns.get(c, batch[c]) for c in batch.schema.names})

    return run


def _blocks(benchmark: DataFrame, width: int) -> Iterator[Phrases]:
    """The benchmark's runs of words, some hundred thousand words at a time; there may be none in the only block."""
    items: list[tuple[str | None, np.ndarray]] = []
    blocks = 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        for data, bounds in text_chunks(pa.array([row.text], pa.string())):
            hashes = hash_words(data, *word_bounds(data, bounds, _BETWEEN))
            if len(hashes):
                items.append((row.item_id, hashes))
        if sum(len(hashes) for _, hashes in items) >= PHRASE_WORDS:
            yield phrases_of(items, width)
            items, blocks = [], blocks + 1
    if items or not blocks:
        yield phrases_of(items, width)


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Where documents repeat ``width`` consecutive words of a benchmark item.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``. Words are runs of digits, letters and characters beyond ASCII;
    A-Z count as a-z. An item of fewer words must occur whole. Returns for each row
    of ``docs``: ``doc_id``, ``n_words``, ``items`` (the distinct ids of the items
    found, sorted as text) and ``spans``, the passages that items cover: numbers of
    their ``first`` and ``last`` word, and the characters from ``start`` to before
    ``stop``, all from 0. Null and empty texts have no words. An item without an
    id is looked for, but not listed. Repeated rows are treated alike.

    A benchmark too large to send at once costs one more pass over the documents
    for each further part.
    """
    ship_package(docs.sparkSession)
    found = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<string>").alias("items"),
        F.array().cast("array<struct<first:bigint,last:bigint,start:bigint,stop:bigint>>").alias("spans"),
    )
    written: list[DataFrame] = []
    for pass_, phrases in enumerate(_blocks(benchmark, width)):
        if pass_:
            found = materialize(found)
            discard(*written)
            written = [found]
        found = found.mapInArrow(_look_up(phrases, SHARD_WORDS), f"doc_id bigint, text string, {_FOUND}")
    return found.drop("text")


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the characters of ``spans``, as :func:`find_passages` returns them."""

    def between(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["stop"]).cast("int")
        stop = F.coalesce(F.get(spans, i)["start"].cast("int"), F.length(text))
        return F.substring(text, start + 1, stop - start)

    return F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), between), "")


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """How far each of all ``documents`` repeats items of ``benchmark``, in runs of ten words."""
    found = find_passages(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    )
    words = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span["last"] - span["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        words.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
