"""Repair the turn structure of conversations with the fewest edits.

A repaired conversation is empty, or an optional system turn followed by user and
assistant turns in pairs. Every turn is kept, given another role or deleted, and
empty turns may be inserted. The cheapest edits come from a dynamic program over
the turns: costs run backward, are stored only at checkpoints, and are computed
again from there while the edits are read off forward. A long conversation is cut
into blocks whose costs are found in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import inf, isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.session import materialize, ship_package

SPACE = r"\x20\x09-\x0D"
#: Turns of one block are those whose places differ in this many low bits only.
BLOCK_BITS = 12
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# What was written so far: nothing, a system turn, or up to a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn that is inserted or gets another role.
_NEXT = (USER, USER, ASSISTANT, USER)
#: Costs of ending in each state: missing turns of the last pair are inserted.
_END = (0, 2 * INSERT, INSERT, 0)
_END_EDITS = ("", "Ii", "i", "")

Costs = tuple[float, ...]


def _row_edits(turn: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in order of their letters, with their costs and the states they lead to.

    ``turn`` is ``3 * kind + fault``: kinds are 0 for an unknown role and the
    states' numbers, faults are none, one that demands deletion, and truncation.
    Edits that make an assistant's turn are in lower case.
    """
    kind, fault = divmod(turn, 3)
    edits = [("D", DELETE, state)]
    if fault != 1:
        extra = TRUNCATED if fault == 2 else 0
        if (kind == SYSTEM and state == NOTHING) or (kind in (USER, ASSISTANT) and kind == _NEXT[state]):
            edits.append(("K", extra, kind))
        edits.append(("r" if _NEXT[state] == ASSISTANT else "R", REROLE + extra, _NEXT[state]))
    return edits


@cache
def _before(turn: int, after: Costs) -> Costs:
    """Least costs from each state on before a turn, given those after it."""
    costs = [min(cost + after[to] for _, cost, to in _row_edits(turn, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@cache
def _choose(turn: int, after: Costs, state: int) -> tuple[str, int]:
    """The cheapest edits from one turn to the next that come first by their letters, and the state they lead to."""
    before = _before(turn, after)
    done = ""
    while True:
        edits = [(letter, cost + after[to], to) for letter, cost, to in _row_edits(turn, state)]
        inserted = "i" if _NEXT[state] == ASSISTANT else "I"
        edits.insert(1, (inserted, INSERT + before[_NEXT[state]], _NEXT[state]))
        letter, _, to = next(edit for edit in edits if edit[1] == before[state])
        done, state = done + letter, to
        if letter != inserted:
            return done, state


def _levelled(costs: Costs) -> tuple[float, Costs]:
    least = min(costs)
    return least, tuple(c - least for c in costs)


def block_costs(turns: list[int]) -> list[Costs]:
    """For each state after a block, the least costs from every state before it to there."""
    out = []
    for end in range(4):
        total, costs = 0, tuple(0 if state == end else inf for state in range(4))
        for turn in reversed(turns):
            least, costs = _levelled(_before(turn, costs))
            total += least
        out.append(tuple(total + c for c in costs))
    return out


def walk(turns: list[int], after: Costs) -> list[tuple[str, int]]:
    """From each state before a block, the edits of all its turns and the state after it."""
    n, step = len(turns), isqrt(len(turns)) + 1
    checkpoints, costs = {}, _levelled(after)[1]
    for i in reversed(range(n)):
        if i % step == step - 1 or i == n - 1:
            checkpoints[i] = costs
        costs = _levelled(_before(turns[i], costs))[1]
    edits: list[list[str]] = [[] for _ in range(4)]
    states = list(range(4))
    for first in range(0, n, step):
        part = turns[first : first + step]
        costs = [checkpoints[first + len(part) - 1]]
        for turn in reversed(part[1:]):
            costs.append(_levelled(_before(turn, costs[-1]))[1])
        for turn, after_turn in zip(part, reversed(costs)):
            for start in range(4):
                done, states[start] = _choose(turn, after_turn, states[start])
                edits[start].append(done)
    return [("".join(done), state) for done, state in zip(edits, states)]


def _each(batches: Iterator[pa.RecordBatch], make, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A batch with the rows that ``make`` gives for each row."""
    for batch in batches:
        rows = [made for row in batch.to_pylist() for made in make(row)]
        yield pa.RecordBatch.from_pylist(rows, schema)


_COSTS = pa.schema({"at": pa.int64(), "conv_id": pa.int64(), "costs": pa.list_(pa.int64()), "illegal": pa.int64(), "ends": pa.list_(pa.int64())})
_AFTER = pa.schema({"at": pa.int64(), "after": pa.list_(pa.int64()), "cost": pa.int64(), "illegal": pa.int64()})
_WALKS = pa.schema({"at": pa.int64(), "conv_id": pa.int64(), "edits": pa.list_(pa.string()), "states": pa.list_(pa.int64())})
_CHOSEN = pa.schema({"at": pa.int64(), "state": pa.int64(), "tail": pa.string()})


def _is_illegal(first: int, second: int) -> int:
    return int((first, second) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)))


def _cost_rows(row: dict) -> list[dict]:
    kinds = [turn // 3 for turn in row["turns"]]
    costs = [None if c == inf else int(c) for line in block_costs(row["turns"]) for c in line]
    illegal = sum(map(_is_illegal, kinds, kinds[1:]))
    return [{"at": row["at"], "conv_id": row["conv_id"], "costs": costs, "illegal": illegal, "ends": [kinds[0], kinds[-1]]}]


def _after_rows(row: dict) -> list[dict]:
    """The costs after each block of a conversation, from the last to the first; the first has the conversation's total."""
    out, after, following = [], _END, None
    for block in reversed(row["blocks"]):
        illegal = block["illegal"] + (_is_illegal(block["ends"][1], following) if following is not None else 0)
        following = block["ends"][0]
        out.append({"at": block["at"], "after": list(after), "cost": 0, "illegal": illegal})
        costs = [inf if c is None else c for c in block["costs"]]
        after = tuple(int(min(costs[4 * end + state] + after[end] for end in range(4))) for state in range(4))
    out[-1]["cost"] = after[NOTHING]
    return out


def _walk_rows(row: dict) -> list[dict]:
    walks = walk(row["turns"], tuple(row["after"]))
    return [{"at": row["at"], "conv_id": row["conv_id"], "edits": [e for e, _ in walks], "states": [s for _, s in walks]}]


def _chosen_rows(row: dict) -> list[dict]:
    out, state = [], NOTHING
    for block in row["blocks"]:
        out.append({"at": block["at"], "state": state, "tail": ""})
        state = block["states"][state]
    out[-1]["tail"] = _END_EDITS[state]
    return out


def _mapped(rows: DataFrame, make, schema: pa.Schema, spark_schema: str) -> DataFrame:
    return rows.mapInArrow(lambda batches: _each(batches, make, schema), spark_schema)


def _blocks_of(rows: DataFrame, *columns: str) -> DataFrame:
    """Per conversation the given columns of its blocks, in order."""
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", *columns))).alias("blocks"))


class Repaired(NamedTuple):
    """``turns`` of the repaired conversations, and a ``report`` on each conversation."""

    turns: DataFrame
    report: DataFrame


def _turn_number(role: Column, deleted: Column, truncated: Column) -> Column:
    initial = F.substring(role, 1, 1)
    kind = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    return kind * 3 + F.when(deleted, 1).when(truncated, 2).otherwise(0)


def repair_conversations(rows: DataFrame) -> Repaired:
    """Find the cheapest edits that give every conversation a proper order of turns.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts
    count as one space, and a null ``conv_id`` is a conversation of its own.
    Turns are ordered by ``turn``, nulls first, then by role and text. A turn's
    first fault counts: *blank* (only white space), *duplicate* (role and text
    were there before), *truncated* (doesn't end with ``.``, ``!`` or ``?``).

    A turn is kept (free; a role counts by its first letter), becomes the user's or the assistant's
    (2) or is deleted (3), which blank ones and duplicates must be; a truncated
    one that stays costs 1. An empty turn of user or assistant is inserted for 2.
    Of equally cheap edits those count whose letters come first.

    The report has ``conv_id``, ``gaps`` in the turn numbers, the number of
    ``blank``, ``duplicate`` and ``truncated`` turns, of ``illegal`` pairs of
    neighbours, the ``cost`` and, as ``audit``, the letters of all edits. The
    repaired turns have ``conv_id``, ``turn`` (null if inserted), ``role``,
    ``text``, ``edit``, and ``place`` and ``step`` to order them by. An empty table gives empty results.
    """
    ship_package(rows.sparkSession)
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text"), F.asc("source")]
    placed = materialize(
        rows.select(
            F.col("conv_id").cast("bigint"),
            F.col("turn").cast("bigint"),
            *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
            F.monotonically_increasing_id().alias("source"),
        )
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .drop("source")
        .withColumn("place", F.monotonically_increasing_id())
    )
    first = placed.groupBy("conv_id", "role", "text").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    blank = ~F.col("text").rlike(f"[^{SPACE}]")
    duplicate = ~blank & F.col("first").isNull()
    truncated = ~blank & ~duplicate & ~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")
    judged = materialize(
        placed.join(first, "place", "left").select(
            "conv_id",
            "turn",
            "place",
            blank.alias("blank"),
            duplicate.alias("duplicate"),
            truncated.alias("truncated"),
            _turn_number(F.col("role"), blank | duplicate, truncated).alias("number"),
        )
    )
    blocks = materialize(
        judged.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "number"))).alias("turns"))
        .select("conv_id", F.col("turns")[0]["place"].alias("at"), F.col("turns")["number"].alias("turns"))
    )
    costs = _mapped(blocks, _cost_rows, _COSTS, "at bigint, conv_id bigint, costs array<bigint>, illegal bigint, ends array<bigint>")
    after = materialize(
        _mapped(_blocks_of(costs, "costs", "illegal", "ends"), _after_rows, _AFTER, "at bigint, after array<bigint>, cost bigint, illegal bigint")
    )
    walks = materialize(
        _mapped(blocks.join(after, "at"), _walk_rows, _WALKS, "at bigint, conv_id bigint, edits array<string>, states array<bigint>")
    )
    chosen = _mapped(_blocks_of(walks, "states"), _chosen_rows, _CHOSEN, "at bigint, state bigint, tail string")
    edits = materialize(
        walks.join(chosen, "at")
        .join(after.select("at", "cost", "illegal"), "at")
        .select("conv_id", "at", "cost", "illegal", F.concat(F.get("edits", F.col("state")), "tail").alias("edits"))
    )
    return Repaired(_apply(edits, placed), _report(judged, edits))


def _report(judged: DataFrame, edits: DataFrame) -> DataFrame:
    faults = ["blank", "duplicate", "truncated"]
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = judged.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *[F.count_if(c).alias(c) for c in faults])
    pieces = F.array_sort(F.collect_list(F.struct("at", "edits")))["edits"]
    totals = edits.groupBy(F.col("conv_id").alias("of")).agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.upper(F.array_join(pieces, "")).alias("audit")
    )
    return counts.join(totals, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")


def _apply(edits: DataFrame, placed: DataFrame) -> DataFrame:
    """The turns that the edits leave or make."""
    pieces = F.regexp_extract_all("edits", F.lit("[Ii]*[DKRr]|[Ii]+$"), F.lit(0))
    by_turn = edits.select("conv_id", "at", F.posexplode(pieces).alias("i", "piece")).select(
        "conv_id",
        (F.col("at") + F.col("i")).alias("place"),
        "piece",
        # Turns inserted at the end belong to no turn, so they mustn't find the next conversation's.
        F.when(F.col("piece").rlike("[DKRr]$"), F.col("at") + F.col("i")).alias("own"),
    )
    texts = placed.select(F.col("place").alias("own"), "turn", "role", "text")
    edit = F.col("edit")
    inserted = edit.isin("I", "i")
    return (
        by_turn.join(texts, "own", "left")
        .select("*", F.posexplode(F.split("piece", "")).alias("step", "edit"))
        .where((edit != "") & (edit != "D"))
        .select(
            "conv_id",
            F.when(~inserted, F.col("turn")).alias("turn"),
            F.when(edit == "K", F.col("role")).when(edit.isin("I", "R"), "user").otherwise("assistant").alias("role"),
            F.when(inserted, "").otherwise(F.col("text")).alias("text"),
            F.upper(edit).alias("edit"),
            "place",
            "step",
        )
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines, joined by line feeds.

    The digest must see a conversation in order, so one task reads it, a batch at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if digest is None or conv_id != open_:
                    if digest is not None:
                        done.append((open_, digest.hexdigest()))
                    open_, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield _digests(done)
        if digest is not None:
            yield _digests([(open_, digest.hexdigest())])

    order = ["conv_id", "place", "step"]
    lines = turns.select(*order, F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, "conv_id bigint, sha256 string")


def _digests(done: list[tuple[int | None, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([i for i, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"]
    )
