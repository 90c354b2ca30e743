"""Benchmark passages in documents, compared with a search through every window."""

import random
import re

import numpy as np
import pytest

from shelfrank.llm import decontamination, fm_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def low(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_force(docs, benchmark, width):
    out = []
    for doc_id, text in docs:
        places = [m.span() for m in WORD.finditer(low(text))]
        words = [low(text)[a:b] for a, b in places]
        hit, items = set(), set()
        for item_id, passage in benchmark:
            item = WORD.findall(low(passage))
            wide = min(width, len(item))
            windows = {tuple(item[i : i + wide]) for i in range(len(item) - wide + 1)} if item else set()
            for i in range(len(words) - wide + 1):
                if tuple(words[i : i + wide]) in windows:
                    hit |= set(range(i, i + wide))
                    items |= {str(item_id)} if item_id is not None else set()
        edges = [i for i in sorted(hit) if i - 1 not in hit], [i for i in sorted(hit) if i + 1 not in hit]
        spans = [(a, b, places[a][0], places[b][1]) for a, b in zip(*edges)]
        out.append((doc_id, len(words), sorted(items), spans))
    return sorted(out, key=repr)


@pytest.mark.parametrize("phrase_words, shard_words", [(500_000, 1 << 20), (30, 50)])
def test_matches_brute_force(spark, monkeypatch, phrase_words, shard_words):
    """Few words, so that passages repeat, overlap and stop short of a whole window."""
    monkeypatch.setattr(decontamination, "PHRASE_WORDS", phrase_words)
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard_words)
    draw = random.Random(4)
    vocabulary = ["a", "B", "été", "d1", "x"]

    def text(n, words=vocabulary):
        return "".join(draw.choice(words) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    benchmark = [(i, text(draw.choice([3, 5, 9, 14]))) for i in range(8)]
    benchmark += [(20, "Zwei Wörter"), (21, ""), (22, None), (None, "q r s t u v"), (1, benchmark[1][1])]
    docs = [(i, text(draw.choice([0, 2, 30, 200]), vocabulary + ["y"] * draw.choice([1, 9]))) for i in range(60)]
    docs += [(90, None), (91, " q r,S t U. zwei wörter"), (None, docs[3][1]), (5, "a"), (5, "a")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id int, text string, n_words int, spans string")
    items = spark.createDataFrame(benchmark, "item_id bigint, text string")
    found = decontamination.find_passages(table.repartition(3), items, 5).collect()
    got = [(r.doc_id, r.n_words, r["items"], [tuple(s) for s in r.spans]) for r in found]
    assert sorted(got, key=repr) == brute_force(docs, benchmark, 5)


def test_empty_tables_and_removal(spark):
    docs = spark.createDataFrame([(1, "Keep é this. One two three four! And this")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "one two three, four")], "item_id bigint, text string")
    found = decontamination.find_passages(docs, items, 3).join(docs, "doc_id")
    clean = found.select(decontamination.without_spans(found.text, found.spans)).first()[0]
    assert clean == "Keep é this. ! And this"
    assert decontamination.find_passages(docs.limit(0), items).count() == 0
    untouched = decontamination.find_passages(docs, items.limit(0)).join(docs, "doc_id")
    assert untouched.select("n_words", decontamination.without_spans(untouched.text, untouched.spans)).collect() == [(9, docs.first().text)]


def test_index_finds_every_place():
    draw = np.random.default_rng(0)
    symbols = np.append(draw.integers(0, 4, 3_000), 0)
    symbols[500:900] = symbols[900:1300] = 2
    index = fm_index.FMIndex(symbols, 5)
    phrases = np.array([[a, b, c] for a in range(1, 6) for b in range(1, 6) for c in range(1, 6)])
    for phrase, low_, high in zip(phrases, *index.search(phrases)):
        want = [i for i in range(len(symbols) - 2) if (symbols[i : i + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(low_, high)).tolist()) == want
