"""Page texts, vector search and reply threads."""

import random

import numpy as np
from pyspark.sql import functions as F

from shelfrank.llm import html_text, reply_threads, vector_search

#: A made-up page with the parts that pages have around their text.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>Title {0} &eacute;</h1>
<p>Some   <b>plain</b> words,
in two lines.<p>More words &amp; a mark.<div id="comments"><p>I like it.</p></div></article>
<aside>Aside</aside><footer>&copy; 2020</footer></body></html>"""


def test_main_text(spark):
    pages = [(i, f"u{i}", PAGE.format(i), "x") for i in range(40)] + [(40, None, None, "x"), (41, "u", "", "x"), (None, "u", "<p", "x")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string, text string")
    got = {r.page_id: r for r in html_text.extract_text(table).collect()}
    for i in range(40):
        assert got[i].text == f"Title {i} é\nSome plain words, in two lines.\nMore words & a mark."
        assert got[i].n_chars == len(got[i].text)
    assert got[40].text == got[41].text == "" and len(got) == 43
    assert html_text.extract_text(table.limit(0)).count() == 0


def test_head_without_end():
    for start in ("<body>", ""):
        page = f"<html><head><meta charset=utf-8><title>T</title><style>p {{}}</style>{start}<article><p>Some words.</article>"
        assert html_text.main_texts([page], html_text.Model([], [])) == ["Some words."]


def test_names_around_the_article_say_nothing_about_it():
    """Pages with one layout teach the trees; others name the page or a part around the article."""
    model = html_text.learn([PAGE.format(i) for i in range(40)])
    want = "Title 7 é\nSome plain words, in two lines.\nMore words & a mark."
    plain = PAGE.format(7)
    wrapped = plain.replace("<article>", '<div class="comments-open"><article>').replace("</article>", "</article></div>")
    own = plain.replace("<article>", '<article class="post comments-open">')
    for page in (plain, plain.replace("<body>", '<body class="no-sidebar">'), wrapped, own):
        assert html_text.main_texts([page], model) == [want]


def test_layouts_that_were_not_learnt_from():
    """Made-up pages of one layout teach the trees; others mark up the same text in their own ways."""
    body = "".join(f"<p>Sentence {i}, which is long enough to be read, and ends here. Another one follows it.</p>" for i in range(5))
    page = "<html><body><nav><a href=/a>One</a></nav><div class=ad>Buy this.</div><article><h1>Title</h1>%s</article><footer>(c)</footer></body></html>"
    model = html_text.learn([page % (body * (1 + i % 3)) for i in range(60)])
    want = html_text.main_texts([page % body], model)[0]
    assert want.count("\n") == 5 and want.startswith("Title\nSentence 0")
    comments = "<div><b>Ann</b><p>I like it.</p></div><div><b>Bob</b><p>So do I, thank you.</p></div>"
    others = {
        "a word among unrelated ones": page % body.replace("<p>Sentence 2", '<section class="market-share"><p>Sentence 2').replace("<p>Sentence 3", "</section><p>Sentence 3"),
        "a div as article": (page % body).replace("<article>", '<div class="entry-content has-cookie-recipe">').replace("</article>", "</div>"),
        "comments within": (page % body).replace("</article>", f'<section class="discussion">{comments}</section></article>'),
        "comments after": (page % body).replace("</article>", f'</article><ol class="comment-list">{comments}</ol>'),
    }
    got = {name: html_text.main_texts([html], model)[0] for name, html in others.items()}
    assert got == dict.fromkeys(others, want)


def test_names_are_features_of_their_own():
    page = html_text.parse('<div class="lead x"><p>One</p></div><p>Two</p>')
    assert html_text.node_features(page, ["lead", "y"])[:, -2:].tolist() == [[0, 0], [1, 0], [1, 0], [0, 0]]


def test_kept_nodes_have_kept_parents():
    parents = [-1, 0, 1, 1, 0]
    assert html_text.keep_nodes(parents, np.array([1.0, -1, 3, -2, -1])) == [True, True, True, False, False]
    assert html_text.keep_nodes(parents, np.array([1.0, -5, 3, -2, -1])) == [True, False, False, False, False]


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, draw.normal(size=20).round(1).tolist(), i) for i in range(400)]
    vectors += [(i + 400, vectors[i][1], 0) for i in range(50)]
    odd = [(900, None, 0), (950, [], 0), (1000, [None] * 20, 0), (1050, [float("nan")] * 20, 0), (None, [1.0] * 20, 0)]
    table = spark.createDataFrame(vectors + odd + vectors[:3], "vec_id bigint, embedding array<float>, rank int")
    whole = np.floor(256 * np.array([v for _, v, _ in vectors], np.float32).astype(float)).astype(int)
    want = set()
    for q in range(0, 450, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(450) if i != q), key=lambda i: (-scores[i], i))[:5]
        want |= {(q, n, i, int(scores[i]), str(scores[i])) for n, i in enumerate(best, 1)}
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0)
    got = found.collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert found.count() == len(want) and {r.vec_id for r in found.select("vec_id").collect()} == {i for _, _, i, *_ in want}
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_long_vectors_are_ranked_exactly(spark, monkeypatch):
    """Lengths from 1 to the largest floats, with scores that differ by less than a double shows."""
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 100)
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(300, 40)) * 10.0 ** draw.integers(0, 38, size=(300, 1))
    vectors[100:200] = np.round(draw.normal(size=(100, 40)) * 5_000)
    vectors[200:260] = vectors[100]
    vectors[200:230, 0] += draw.integers(-3, 4, size=30)
    vectors = vectors.astype(np.float32)
    whole = [[int(np.floor(256 * x)) for x in v] for v in vectors.astype(float)]
    want = set()
    for q in range(0, 300, 10):
        scores = [sum(a * b for a, b in zip(v, whole[q])) for v in whole]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        want |= {(q, n, i, scores[i] if abs(scores[i]) < 2**63 else None, str(scores[i])) for n, i in enumerate(best, 1)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    assert {tuple(r) for r in vector_search.nearest_vectors(table, F.col("vec_id") % 10 == 0).collect()} == want


def test_reply_threads(spark):
    """Made-up mail: a question, a reply to it, a reply to that with both quoted, and others."""
    first = "How do I  sort rows?\n\nThanks"
    second = "Use orderBy.\n\nAnn wrote:\n> How do I sort rows?\n>\n> Thanks"
    third = "That works.\n> Use orderBy.\n>\n> > How do I sort rows?"
    lost = "I agree.\n> a text that nobody sent\n>\n>> use ORDERBY."
    mail = [
        (1, "t", 10, "user", first),
        (2, "t", 20, "assistant", second),
        (3, "t", 30, "user", third),
        (4, "t", 40, "user", lost),
        (5, "other", 50, "user", third),
        (6, None, None, None, None),
        (None, "t", 60, "user", "no id"),
    ]
    table = spark.createDataFrame(mail + mail[:1], "message_id bigint, topic string, sent bigint, role string, body string")
    got = {r.message_id: r for r in reply_threads.reply_threads(table).collect()}
    assert {i: (r.conversation_id, r.parent_id, r.depth) for i, r in got.items()} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 2, 2), 5: (5, None, 0), 6: (6, None, 0)
    }
    assert got[2].text == "Use orderBy." and got[3].text == "That works." and got[6].text == ""
    assert reply_threads.reply_threads(table.limit(0)).count() == 0


def test_repeated_passages_belong_to_their_latest_writer(spark):
    """Made-up mail in which few short texts repeat, compared with a search through all earlier messages."""
    draw = random.Random(3)
    said = [(i, draw.choice("ab"), i // 2, draw.choice(["Yes.", "Thanks.", "No."])) for i in range(300)]
    quoted = [draw.choice(["Yes.", "Thanks.", "Never said.", None]) for _ in said]
    mail = [(i, t, sent, "user", f"{text}\n> {q}" if q else text) for (i, t, sent, text), q in zip(said, quoted)]
    want = {i: max((j for j, u, _, x in said[:i] if (u, x) == (t, q)), default=None) for (i, t, _, _), q in zip(said, quoted)}
    table = spark.createDataFrame(mail, "message_id bigint, topic string, sent bigint, role string, body string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    for joined_ranges in ("true", "false"):
        spark.conf.set(setting, joined_ranges)
        try:
            assert {r.message_id: r.parent_id for r in reply_threads.reply_threads(table).collect()} == want
        finally:
            spark.conf.set(setting, "true")


def test_long_chain_of_replies(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices("abcdefgh", k=12)) for _ in range(70)]
    mail = [(i, "t", i, "user", f"{t}\n> {texts[i - 1]}" if i else t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(mail, "message_id bigint, topic string, sent bigint, role string, body string")
    assert {(r.message_id, r.depth, r.conversation_id) for r in reply_threads.reply_threads(table).collect()} == {
        (i, i, 0) for i in range(70)
    }
