"""Byte-level BPE encoding and decoding of document texts.

The encoder keeps one queue for all pieces of a run of texts. A bucket per
merge rank holds the positions in a linked list of tokens where that merge
applies, and a three-level bitmap of 64-bit words tells the lowest rank with a
bucket. An entry whose pair has changed since is skipped when it is met. So a
merge costs the same in a piece of a million bytes as in one of five.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.words import tidy
from shelfrank.session import ship_package

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces that a worker remembers before it starts afresh (about 150 bytes each).
REMEMBERED = 500_000
#: Characters that are split and encoded at once.
_RUN_CHARS = 1 << 21
#: Rows that are handed on at once.
_ROWS = 1_000
_BYTES = [bytes((b,)) for b in range(256)]


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Parse a rank file: a base64 token and its id on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class RankQueue:
    """Positions by merge rank; the lowest rank is found from three words."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.top = 0
        self.middle = [0] * 64
        self.bottom = [0] * 4096

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket.append(position)
            return
        self.fill(rank, [position])

    def fill(self, rank: int, positions: list[int]) -> None:
        """Make the bucket of a rank that has none."""
        self.buckets[rank] = positions
        self.bottom[rank >> 6] |= 1 << (rank & 63)
        self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def pop_lowest(self) -> tuple[int, list[int]]:
        """The lowest rank and its positions, which leave the queue."""
        i = (self.top & -self.top).bit_length() - 1
        word = self.middle[i]
        i = i << 6 | (word & -word).bit_length() - 1
        word = self.bottom[i]
        rank = i << 6 | (word & -word).bit_length() - 1
        self.bottom[i] = word = word & (word - 1)
        if not word:
            self.middle[i >> 6] &= ~(1 << (i & 63))
            if not self.middle[i >> 6]:
                self.top &= ~(1 << (i >> 6))
        return rank, self.buckets.pop(rank)


class Encoder:
    """Encodes and decodes texts with one vocabulary of at most 262,144 ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.byte_pairs = np.array([[ranks.get(a + b, -1) for b in _BYTES] for a in _BYTES])
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, four bytes each: always the lowest rank first, from left to right."""
        ranks, packed, queue = self.ranks.get, self.packed, RankQueue()
        push = queue.push
        data = b"".join(pieces)
        token = list(map(_BYTES.__getitem__, data))
        starts = np.cumsum([0, *map(len, pieces)])
        ends = starts[1:][np.diff(starts) > 0]
        places = np.arange(len(data))
        follows, before = places + 1, places - 1
        follows[ends - 1] = -1
        before[ends[:-1]] = -1
        codes = np.frombuffer(data, np.uint8)
        first = np.full(len(data), -1)
        first[:-1] = self.byte_pairs[codes[:-1], codes[1:]]
        first[ends - 1] = -1
        order = np.argsort(first, kind="stable")
        order = order[np.searchsorted(first[order], 0) :]
        for positions in np.split(order, np.flatnonzero(np.diff(first[order])) + 1) if len(order) else ():
            queue.fill(int(first[positions[0]]), positions.tolist())
        pair, starts, follows, before = first.tolist(), starts.tolist(), follows.tolist(), before.tolist()
        while queue.top:
            rank, positions = queue.pop_lowest()
            positions.sort()
            for k, i in enumerate(positions):
                if pair[i] != rank:
                    continue
                gone = follows[i]
                token[i] += token[gone]
                pair[gone] = -1
                right = follows[i] = follows[gone]
                lower = False
                new = None
                if right >= 0:
                    before[right] = i
                    new = ranks(token[i] + token[right])
                if new is None:
                    pair[i] = -1
                else:
                    pair[i] = new
                    push(new, i)
                    lower = new < rank
                left = before[i]
                if left >= 0:
                    new = ranks(token[left] + token[i])
                    if new is None:
                        pair[left] = -1
                    else:
                        pair[left] = new
                        push(new, left)
                        lower = lower or new < rank
                if lower:
                    for rest in positions[k + 1 :]:
                        push(rank, rest)
                    break
        out = []
        for start, piece in zip(starts, pieces):
            ids = []
            i = start if piece else -1
            while i >= 0:
                ids.append(packed[token[i]])
                i = follows[i]
            out.append(b"".join(ids))
        return out

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        run: list[list[str]] = []
        chars = 0
        for text in texts:
            run.append(self.split(text) if text else [])
            chars += len(text or "")
            if chars >= _RUN_CHARS:
                yield from self._encode_run(run)
                run, chars = [], 0
        yield from self._encode_run(run)

    def _encode_run(self, run: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*run).difference(self.known))
        self.known.update(zip(new, self.merge([piece.encode() for piece in new])))
        for pieces in run:
            yield b"".join(map(self.known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), _ROWS):
            yield batch.slice(i, _ROWS)


_encoders: dict[int, Encoder] = {}


def _encoder(ranks) -> Encoder:
    """One encoder for each worker and broadcast vocabulary."""
    if ranks.value[0] not in _encoders:
        _encoders.clear()
        _encoders[ranks.value[0]] = Encoder(read_ranks(ranks.value[1]))
    return _encoders[ranks.value[0]]


def _broadcast(spark: SparkSession, rank_file: str):
    """Send the vocabulary, a file of about a megabyte, to all workers."""
    ship_package(spark)
    with open(rank_file, "rb") as file:
        lines = file.read()
    return spark.sparkContext.broadcast((hash(lines), lines))


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with its text column replaced by ``token_ids`` and ``n_tokens``.

    ``token_ids`` (binary) holds the ids as little-endian unsigned 32-bit
    integers, as token files for training do. Each match of the split pattern
    is encoded separately; there are no special tokens. Null and empty texts
    have no ids. Other columns and repeated rows pass through; columns that
    already bear the new names are replaced. With ``decoded``, a column of that
    name holds the bytes that the ids decode to.
    """
    ranks = _broadcast(docs.sparkSession, rank_file)
    rest = [c for c in docs.columns if c not in (text, "token_ids", "n_tokens", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in _slices(batches):
            ids = pa.array(encoder.encode(batch[text].to_pylist()), pa.binary())
            counts = pc.divide(pc.binary_length(ids), 4).cast(pa.int64())
            new = {"token_ids": ids, "n_tokens": counts}
            if decoded:
                new["decoded"] = pa.array((encoder.decode(x.as_py()) for x in ids), pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), *new.values()], names=[*rest, *new])

    narrow = docs.select(*rest, text)
    new = [F.lit(b"").alias("token_ids"), F.lit(0).cast("bigint").alias("n_tokens"), F.lit(b"").alias("decoded")]
    return narrow.mapInArrow(tidy(run), narrow.select(*rest, *new[: 3 if decoded else 2]).schema)


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with a ``decoded`` column: the bytes that ``token_ids`` stand for."""
    ranks = _broadcast(encoded.sparkSession, rank_file)
    rest = [c for c in encoded.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in _slices(batches):
            texts = pa.array((encoder.decode(x.as_py() or b"") for x in batch["token_ids"]), pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), texts], names=[*rest, "decoded"])

    narrow = encoded.select(*rest)
    return narrow.mapInArrow(run, narrow.withColumn("decoded", F.lit(b"")).schema)


def default_rank_file() -> str:
    """The English byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_round_trip(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Encode every text of ``documents``, decode the ids, and give digests of both."""
    rank_file = rank_file or default_rank_file()
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, rank_file, decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
