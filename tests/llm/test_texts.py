"""Operators on documents against plain Python versions, on small rows with odd ones among them."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from shelfrank.llm import bpe, exact_dedup, language_model, mixing, near_dedup, token_counts, toxicity, words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string, component_id int"


def rows(n=300, seed=5):
    """Made-up texts: random words, copies, near copies, and null, empty, blank and very long texts."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeéß ,A", k=draw.randint(1, 7))) for _ in range(200)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 90))) for _ in range(n // 2)]
    for _ in range(n // 4):
        near = draw.choice(texts).split(" ")
        near[draw.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    texts += draw.choices(texts, k=n // 8) + [None, "", " \n\t", "A", "a", "word " * 30_000, "x" * 50_000]
    return [(i, t, "en", draw.choice(["a", "b", None]), None, "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return (text or "").encode().lower().split()


def test_word_hashes_follow_the_words():
    texts = [t for _, t, *_ in rows()] * 9
    found = list(words.row_word_hashes(pa.array(texts, pa.string())))
    hash_of = {}
    assert len(found) == len(texts)
    for text, hashes in zip(texts, found):
        assert len(hashes) == len(split(text))
        for word, h in zip(split(text), hashes.tolist()):
            assert hash_of.setdefault(word, h) == h
    assert len(set(hash_of.values())) == len(hash_of)


@pytest.mark.parametrize("block", [1_000, 3])
def test_near_duplicates_match_all_pairs(docs, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    sets = {}
    for i, text, *_ in rows():
        w = split(text)
        sets[i] = {tuple(w[j : j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    got = near_dedup.near_duplicate_groups(docs, width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), find(i), find(i) == i) for i in sets
    }
    assert len(got) == len(sets)


def test_estimate_loses_no_more_pairs_than_the_bands():
    n, similarity = near_dedup.MINIMA, 0.8
    wanted = round(n * (similarity - near_dedup.MARGIN))
    lost = sum(math.comb(n, i) * similarity**i * (1 - similarity) ** (n - i) for i in range(wanted))
    assert lost <= (1 - similarity**near_dedup.ROWS) ** near_dedup.BANDS


def test_links_grow_with_the_group(spark, monkeypatch):
    """Copies that drift apart, so that the first and the last of a bucket join only some of them."""
    monkeypatch.setattr(near_dedup, "BLOCK", 50)
    found, old = [], near_dedup.connected_components
    monkeypatch.setattr(near_dedup, "connected_components", lambda edges: found.append(edges.count()) or old(edges))
    for n in (100, 300):
        draw = random.Random(n)
        words_ = [f"w{i}" for i in range(100)]
        texts = []
        for _ in range(n):
            words_[draw.randrange(100)] = f"new{draw.random()}"
            texts.append(" ".join(words_))
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        found.clear()
        assert {r.component_id for r in near_dedup.near_duplicate_groups(docs).collect()} == {0}
        assert max(found) < 3 * near_dedup.BANDS * n


def test_large_group_of_near_copies_is_one_component(spark):
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:k] + [f"new{k}"] + base[k + 1 :]) for k in range(60)] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.component_id for r in near_dedup.near_duplicate_groups(docs).collect()} == {0}


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for i, text, *_ in rows():
        groups[text or ""].append(i)
    want = {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    got = exact_dedup.exact_duplicate_groups(docs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {i: rows()[i][1] for i, w in want.items() if w[2]}


def test_exact_duplicates_survive_equal_digests(docs):
    weak = exact_dedup.exact_duplicate_groups(docs, lambda text: F.length(text).cast("string"))
    columns = ["doc_id", "keep_id", "group_size", "kept"]
    assert sorted(weak.select(*columns).collect()) == sorted(
        exact_dedup.exact_duplicate_groups(docs).select(*columns).collect()
    )


def test_encoding_matches_the_tokenizer_library(docs):
    with open(bpe.default_rank_file(), "rb") as file:
        ranks = bpe.read_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode_documents(docs, bpe.default_rank_file())
    assert encoded.columns == [c for c in docs.columns if c != "text"] + ["token_ids", "n_tokens"]
    texts = {i: t or "" for i, t, *_ in rows()}
    for r in bpe.decode_documents(encoded, bpe.default_rank_file()).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(r.token_ids) // 4 and r.decoded.decode() == texts[r.doc_id]


def test_length_table_answers_every_limit(spark, empty):
    lengths = [0, 0, 3, 3, 3, 1023, 1024, 1025, 5000, None]
    table = token_counts.length_table(spark.createDataFrame([(n,) for n in lengths], "n_tokens int")).cache()
    lengths = [n or 0 for n in lengths]
    for r in table.collect():
        longer = [n for n in lengths if n > r.length]
        assert (r.docs, r.docs_over, r.tokens_over) == (lengths.count(r.length), len(longer), sum(longer))
        assert r.tokens_kept == sum(min(n, r.length) for n in lengths) == sum(lengths) - r.tokens_cut
        assert r.docs_share == pytest.approx(1 - len(longer) / len(lengths))
    for limit in (2, 3, 1000, 4999, 9999):
        r = token_counts.kept_at(table, limit).first()
        assert r.tokens_kept == sum(min(n, limit) for n in lengths) == sum(lengths) - r.tokens_cut
    assert token_counts.length_table(empty.selectExpr("0 as n_tokens")).count() == 0


def test_mix_takes_what_the_weights_ask(docs, empty):
    got = mixing.mix_sizes(docs, block_words=16).collect()
    sizes = {i: len(split(t)) for i, t, *_ in rows()}
    assert {r.doc_id: r["size"] for r in got} == sizes and len(got) == len(sizes)
    assert all(r.taken <= 2 * r["size"] for r in got)
    taken = Counter()
    for r in got:
        taken[r.source_size, r.target] += r.taken
    assert sum(t for _, t in taken) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(n - target) <= 16 for (_, target), n in taken.items())
    assert sorted(mixing.mix_sizes(docs, block_words=16).collect()) == sorted(got)
    texts = mixing.mix_texts(docs, block_words=16)
    assert texts.columns == docs.columns
    words_of = Counter()
    for r in texts.collect():
        words_of[r.doc_id] += len(split(r.text))
    assert words_of == Counter({r.doc_id: r.taken for r in got if r.taken})
    assert mixing.mix_sizes(empty).count() == mixing.mix_texts(empty).count() == 0


def test_targets_are_reshared_until_none_is_above():
    assert [float(t) for t in mixing.targets([100, 100, 10])] == [200.0, 95.0, 20.0]
    assert all(t <= 2 * s for t, s in zip(mixing.targets([5, 90, 3, 40]), [5, 90, 3, 40]))


def test_permutation_hits_every_index_once():
    for n in (1, 2, 7, 64, 1000):
        out = mixing.permute(np.arange(n), np.full(n, n), np.full(n, 99, np.uint64))
        assert sorted(out.tolist()) == list(range(n))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_matches_plain_counts(docs, empty, order):
    model = language_model.train(docs.where(F.col("doc_id") % 7 != 2), order=order)
    tokens = {i: [*split(t), None] for i, t, *_ in rows()}
    known = [t for i, t in tokens.items() if i % 7 != 2]
    count = Counter(w for t in known for w in t)
    n = sum(count.values())
    assert (model.tokens, model.words) == (n, len(count))

    def runs(text, length):
        padded = ["start"] * (length - 1) + text
        return [tuple(padded[i : i + length]) for i in range(len(text))]

    seen = {order: Counter(r for t in known for r in runs(t, order))}
    for length in range(order - 1, 0, -1):
        seen[length] = Counter(r[1:] for r in seen[length + 1])
    cuts = {k: language_model.discounts(*(sum(c == i for c in s.values()) for i in (1, 2, 3, 4))) for k, s in seen.items()}
    after = defaultdict(list)
    for s in seen.values():
        for r, c in s.items():
            after[r[:-1]].append(c)

    def p(r):
        low = p(r[1:]) if len(r) > 1 else 1 / (len(count) + 1)
        if r[:-1] not in after:
            return low
        c, others, cut = seen[len(r)][r], after[r[:-1]], cuts[len(r)]
        return (c - cut[min(c, 3)] + sum(cut[min(x, 3)] for x in others) * low) / sum(others)

    start = ("start",) * (order - 1)
    assert sum(p((*start, w)) for w in [*count, "new"]) == pytest.approx(1)
    for r in language_model.score(docs, model).collect():
        text = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(text), sum(w in count for w in text))
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + len(count) + 1)) for w in text))
        assert r.score == pytest.approx(sum(math.log10(p(x)) for x in runs(text, order)))
    assert language_model.score(docs, language_model.train(empty, order=order)).where("isnan(score)").count() == 0


def test_language_model_counts_beyond_32_bits(tmp_path):
    words = np.array([[7, 8], [7, 9]], np.uint64)
    part = language_model._by_range(words, np.array([[6_000_000_000], [1]]), 1)
    shorter = language_model._write(str(tmp_path), 1, 2, 1)(pa.Table.from_batches([part, part]))
    pairs = language_model._Table(str(tmp_path), 1, 2, 1)
    assert pairs.find(words)[1].tolist() == [[12_000_000_000], [2]]
    language_model._write(str(tmp_path), 1, 1, 5)(shorter)
    single = language_model._Table(str(tmp_path), 1, 1, 5)
    assert single.find(np.array([7, 8], np.uint64))[1].tolist() == [[12_000_000_002, 0, 1, 1, 0], [0, 0, 0, 0, 1]]


def test_toxicity_on_held_out_documents(spark, empty):
    """Made-up texts; one of three made-up insults stands in for toxic language."""
    draw = random.Random(3)
    plain = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(400)]
    texts, labels = [], []
    for i in range(900):
        body, bad = draw.choices(plain, k=40), i % 5 == 0
        if bad:
            body[draw.randrange(40)] = draw.choice(["zorkish", "quxhead", "vlimpy"])
        texts.append((i, " ".join(body)))
        labels.append((i, int(bad)))
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id bigint, text string")
    marks = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = toxicity.fit(docs, marks, ~toxicity.in_fold("doc_id", 5, 0))
    got = {r.doc_id: r.predicted for r in toxicity.score(docs, model).collect()}
    held_out = [i for i in range(900) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert sum(got[i] == int(i % 5 == 0) for i in held_out) >= 0.97 * len(held_out)
    assert got[900] == got[901] == 0
    assert toxicity.fit(docs, marks.where("toxic = 0"), F.lit(True)) is None
    assert toxicity.score(docs, None).where("score = 0 and predicted = 0").count() == 902
    assert toxicity.score(empty, model).count() == 0


def test_empty_table(empty):
    for result in (
        near_dedup.near_duplicate_groups(empty),
        exact_dedup.exact_duplicate_groups(empty),
        exact_dedup.drop_exact_duplicates(empty),
        bpe.encode_documents(empty, bpe.default_rank_file()),
    ):
        assert result.count() == 0


def test_pipeline_judges_rows_not_ids(spark, tmp_path):
    """Made-up documents whose ids are null or shared, with columns named like those that the stages use."""
    draw = random.Random(2)
    plain = [" ".join(f"{draw.choice('bcdfg')}{draw.randrange(60)}" for _ in range(40)) for _ in range(300)]
    toxic = [f"{t} you vile stupid fool {i}" for i, t in enumerate(plain[:100])]
    rows = [(i, t) for i, t in enumerate(plain)] + [(1_000 + i, t) for i, t in enumerate(toxic)]
    odd = [(None, toxic[0] + " x"), (5, toxic[1] + " y"), (None, "a clean text of its own"), (1_003, "this one is clean too"), (7, None), (8, "")]
    names = "doc_id bigint, text string, lang string, source string, n_chars bigint, words int, pieces int, `no text` int"
    table = spark.createDataFrame([(*r, "en", "s", 1, 1, 1, 1) for r in rows + odd], names)
    labels = spark.createDataFrame([(r[0], int(r[0] >= 1_000)) for r in rows], "doc_id bigint, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    import corpus_pipeline

    docs = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == table.columns
        texts = {r.text for r in docs.collect()}
        assert "a clean text of its own" in texts and "this one is clean too" in texts, name
        assert not any("vile" in (t or "") for t in texts)
        if name != "source mix":
            assert texts >= set(plain)
        assert stage(spark, table.limit(0), str(tmp_path)).count() == 0


def test_pipeline_runs_on_the_smallest_tables(spark):
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = corpus_pipeline.run(spark, root)
    assert out.where("n_tokens = 0").count() < out.count()
