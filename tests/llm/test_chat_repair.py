"""Repaired conversations against a search that carries whole edit strings."""

import hashlib
import random
import re
from functools import cache

import pytest

from shelfrank.llm import chat_repair

LEGAL = {"su", "ua", "au"}


def expected(rows):
    """Report and repaired lines of one conversation; ``rows`` are in order."""
    turns = [t for t, _, _ in rows if t is not None]
    seen, faults = set(), []
    for _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
    initials = [role[:1] for _, role, _ in rows]

    def follows(state, initial):
        return {"": "su", "s": "u", "u": "a", "a": "u"}[state].find(initial) >= 0 and initial != ""

    @cache
    def best(i, state, inserts):
        """Least (cost, letters, lines) of the turns from ``i`` on."""
        options = [(0, "", ())] if i == len(rows) and state in ("", "a") else []

        def add(cost, letter, line, rest):
            options.append((cost + rest[0], letter + rest[1], line + rest[2]))

        turned = "a" if state == "u" else "u"
        name = {"a": "assistant", "u": "user"}[turned]
        if inserts < 4:
            add(2, "I", (name + ":",), best(i, turned, inserts + 1))
        if i < len(rows):
            _, role, text = rows[i]
            add(3, "D", (), best(i + 1, state, 0))
            if faults[i] not in ("blank", "duplicate"):
                extra = int(faults[i] == "truncated")
                if follows(state, initials[i]):
                    add(extra, "K", (f"{role}:{text}",), best(i + 1, initials[i], 0))
                add(2 + extra, "R", (f"{name}:{text}",), best(i + 1, turned, 0))
        return min(options) if options else (10**9, "~", ())

    for i in reversed(range(len(rows))):
        best(i, "", 0)
    cost, audit, lines = best(0, "", 0)
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, "\n".join(lines)


@pytest.mark.parametrize("bits", [12, 2])
def test_matches_search(spark, monkeypatch, bits):
    """Made-up chats of few texts, so that turns repeat; blocks of four turns must give the same edits."""
    monkeypatch.setattr(chat_repair, "BLOCK_BITS", bits)
    draw = random.Random(8)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Hi.", "Yes!", "no", "Why?  ", " \n", None, "", "ok", "Fine.\n", "Well.", "So?", "x."]
    table = []
    for conv_id in [*range(150), None]:
        for turn in range(draw.choice([1, 2, 5, 9, 30])):
            table.append((conv_id, draw.choice([turn] * 9 + [None]), draw.choice(roles), draw.choice(texts), "x"))
    table += [(500, i, draw.choice(roles[:5]), f"{draw.choice(texts)}{i}.", "x") for i in range(400)] + table[:3]
    rows = spark.createDataFrame(table, "conv_id bigint, turn bigint, role string, text string, place string").repartition(5)
    repaired = chat_repair.repair_conversations(rows)
    report = {r.conv_id: tuple(r)[1:] for r in repaired.report.collect()}
    digests = {r.conv_id: r.sha256 for r in chat_repair.conversation_digests(repaired.turns).collect()}
    chats = {}
    for conv_id, turn, role, text, _ in table:
        chats.setdefault(conv_id, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert set(report) == set(chats)
    for conv_id, chat in chats.items():
        *want, text = expected(sorted(chat, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])))
        assert report[conv_id] == tuple(want), conv_id
        assert digests.get(conv_id, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    repaired = chat_repair.repair_conversations(rows)
    assert repaired.report.count() == repaired.turns.count() == chat_repair.conversation_digests(repaired.turns).count() == 0
