"""Repair the turn structure of conversations at least cost.

A repaired conversation is empty, or an optional system message followed by pairs of a
user's message and an assistant's. Messages are kept, given another role or deleted, and
empty ones inserted. Of the cheapest repairs, that whose audit (the initials of its
edits, in order) comes first is taken.

After any message a repair is in one of four states, so four costs say all about the
messages before it, and four more about those after it. Where the two meet in the middle
of a conversation they give the state that the best repair has there, and each half is
then solved alone. Long conversations are cut into stretches of messages, which are
summed up in parallel, given their states at both ends, and repaired in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.text_columns import written

RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
# Messages in a stretch, as a power of two.
STRETCH_BITS = 14
WHITE_SPACE = " \t\n\x0b\x0c\r"

# States: nothing yet, after the system message, after a user's, after an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = range(4)
_NEVER = 1 << 60
# What a state costs at the end of a conversation, for the messages still to insert.
_ENDS = (0, 2 * INSERT, INSERT, 0)
_END_EDITS = ("", "ua", "a", "")

# Edits: K keep, D delete, U and A give the role user or assistant, u and a insert one.
_INITIALS = str.maketrans("UAua", "RRII")

# For each state before and after some messages: the least cost, and the place of the
# least audit of that cost among those that start from the same state.
Table = tuple[tuple[tuple[int, int], ...], ...]


def _after(state: int, role: str) -> int | None:
    """State after a message of a role (its initial), or None if it can't stand there."""
    if role == "s":
        return _SYSTEM if state == _START else None
    if role == "u":
        return _USER if state != _USER else None
    return _ASSISTANT if role == "a" and state == _USER else None


def _message_edits(role: str, fault: str) -> list[dict[int, tuple[int, str]]]:
    """For each state before a message, the least cost and edits to each state after it."""
    found = []
    for first in _STATES:
        best: dict[int, tuple[int, str]] = {}
        state, inserted = first, ""
        for _ in range(3):  # more insertions only come back to the same states
            options = [(state, DELETE, "D")]
            if fault != "d":
                keep = CUT_OFF if fault == "t" else 0
                options += [(_after(state, role), keep, "K"), (_after(state, "u"), keep + RELABEL, "U"), (_after(state, "a"), keep + RELABEL, "A")]
            for last, cost, edit in options:
                if last is not None:
                    option = (cost + INSERT * len(inserted), inserted + edit)
                    best[last] = min(best.get(last, (_NEVER, "")), option, key=lambda o: (o[0], o[1].translate(_INITIALS)))
            inserted += "a" if state == _USER else "u"
            state = _ASSISTANT if state == _USER else _USER
        found.append(best)
    return found


def _ranked(costs: list[int], audits: list) -> tuple[tuple[int, int], ...]:
    order = sorted(set(audits))
    return tuple((c, order.index(a)) for c, a in zip(costs, audits, strict=True))


# A message is a letter: a to d for the roles system, user, assistant and others, e to h
# for such messages that are cut off, i to l for those that must go.
_EDITS = {chr(97 + 4 * k + r): _message_edits(role, fault) for k, fault in enumerate("-td") for r, role in enumerate("sua-")}
_TABLES: dict[str, Table] = {
    letter: tuple(_ranked([e.get(s, (_NEVER, ""))[0] for s in _STATES], [e.get(s, (_NEVER, ""))[1].translate(_INITIALS) for s in _STATES]) for e in edits)
    for letter, edits in _EDITS.items()
}


@lru_cache(1 << 14)
def _forward(costs: tuple[tuple[int, int], ...], table: Table) -> tuple[int, tuple[tuple[int, int], ...]]:
    """Costs and audit places of the four states after further messages: their least cost, and the rest above it."""
    best = [min((costs[q][0] + table[q][s][0], costs[q][1], table[q][s][1]) for q in _STATES) for s in _STATES]
    least = min(b[0] for b in best)
    return least, _ranked([min(b[0] - least, _NEVER) for b in best], [b[1:] for b in best])


@lru_cache(1 << 14)
def _backward(costs: tuple[int, ...], table: Table) -> tuple[int, ...]:
    """Costs of the four states before further messages, above the least of them."""
    best = [min(table[q][s][0] + costs[s] for s in _STATES) for q in _STATES]
    least = min(best)
    return tuple(min(b - least, _NEVER) for b in best)


def _only(state: int) -> tuple[int, ...]:
    return tuple(0 if s == state else _NEVER for s in _STATES)


def _sweep(tables: list[Table], first: int) -> tuple[int, tuple[tuple[int, int], ...]]:
    total, costs = 0, tuple((c, 0) for c in _only(first))
    for table in tables:
        least, costs = _forward(costs, table)
        total += least
    return total, costs


def crossings(tables: list[Table], first: int, ends: tuple[int, ...]) -> list[int]:
    """States of the best repair after each table, from state ``first``, where ``ends`` are the costs of the last states."""
    middle = len(tables) // 2
    _, costs = _sweep(tables[: middle or 1], first)
    after = ends
    for table in reversed(tables[middle or 1 :]):
        after = _backward(after, table)
    state = min(_STATES, key=lambda s: (costs[s][0] + after[s], costs[s][1]))
    if len(tables) == 1:
        return [state]
    return crossings(tables[:middle], first, _only(state)) + crossings(tables[middle:], state, ends)


def edits_between(messages: str, first: int, last: int, final: bool) -> str:
    """The edits of a stretch that starts and ends in given states, with those that end the conversation if it is the final one."""
    found, state = [], first
    for message, after in zip(messages, crossings([_TABLES[m] for m in messages], first, _only(last)), strict=True):
        found.append(_EDITS[message][state][after][1])
        state = after
    return "".join(found) + (_END_EDITS[last] if final else "")


def _column(function: Callable, result: str, arrow: pa.DataType) -> Callable[..., Column]:
    """A column function from a Python function of one row's values."""

    def stream(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            yield pa.array([function(*row) for row in zip(*(c.to_pylist() for c in columns), strict=True)], arrow)

    stream.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    return F.arrow_udf(stream, result)


def _summary(messages: str, first: int) -> list[int]:
    """A row of a stretch's table, as costs and places by turns."""
    total, costs = _sweep([_TABLES[m] for m in messages], first)
    return [x for cost, place in costs for x in (min(total + cost, _NEVER), place)]


def _plan(summaries: list[list[list[int]]], _: int) -> dict:
    """Least cost of a conversation, and its states after each stretch."""
    tables = [tuple(tuple(zip(row[::2], row[1::2], strict=True)) for row in table) for table in summaries]
    total, costs = _sweep(tables, _START)
    return {"cost": total + min(costs[s][0] + _ENDS[s] for s in _STATES), "states": crossings(tables, _START, _ENDS)}


class Repair(NamedTuple):
    reports: DataFrame
    messages: DataFrame


def ordered(messages: DataFrame) -> DataFrame:
    """Messages in the order of their conversations: conv_id, place, turn, role, text and what is wrong with each.

    ``place`` grows along a conversation, without gaps in one part of the table. Messages
    of one turn are in the order of role and text; a null turn comes first. Null roles and
    texts count as one space. The rows are dealt by conversation, turn, role and start of
    text, and equal ones at random, so no task has to take a whole conversation.
    """
    text = F.col("text")
    shown = F.rtrim(text, F.lit(WHITE_SPACE))
    filled = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    order = ["conv_id", F.asc_nulls_first("turn"), "role"]
    dealt = filled.repartitionByRange(*order, F.substring("text", 1, 64), F.rand(0)).sortWithinPartitions(*order, "text")
    return written(
        dealt.select(
            "conv_id",
            F.monotonically_increasing_id().alias("place"),
            "turn",
            "role",
            "text",
            F.md5(F.concat_ws(":", F.length("role"), "role", "text")).alias("digest"),
            (shown == "").alias("blank"),
            (~F.right(shown, F.lit(1)).isin(".", "!", "?")).alias("cut_off"),
        ),
        "messages",
    )


def repair(messages: DataFrame) -> Repair:
    """Repair conversations given as messages (conv_id, turn, role, text); other columns are ignored.

    ``reports`` has a row a conversation: gaps (turns missing between the first and the
    last), blank, duplicate and truncated (messages by their first fault), illegal
    (neighbours whose roles can't follow each other), cost and audit. ``messages`` has the
    repaired messages: conv_id, place, part (order among those of a place), edit, role,
    text. A null conv_id is a conversation like others.
    """
    rows = ordered(messages)
    # The first of equal messages, found by place: a message repeated very often stays spread.
    firsts = rows.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut_off"), "truncated").otherwise("")
    initial = F.left("role", F.lit(1))
    kind = F.when(F.col("fault") == "", 0).when(F.col("fault") == "truncated", 4).otherwise(8)
    number = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    marked = written(
        rows.select("conv_id", "place", "turn", "role", "blank", "cut_off")
        .join(firsts, "place", "left")
        .withColumn("fault", fault)
        .select("conv_id", "place", "turn", "fault", F.char(97 + kind + number).alias("letter")),
        "marked",
    )
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
    )

    summarise = _column(_summary, "array<bigint>", pa.list_(pa.int64()))
    plan = _column(_plan, "cost bigint, states array<int>", pa.struct([("cost", pa.int64()), ("states", pa.list_(pa.int32()))]))
    edits_of = _column(edits_between, "string", pa.string())
    stretches = (
        marked.groupBy("conv_id", F.shiftright("place", STRETCH_BITS).alias("stretch"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "letter"))).alias("found"))
        .select("conv_id", F.col("found")[0]["place"].alias("place"), F.array_join("found.letter", "").alias("letters"))
        .withColumn("summary", F.array(*[summarise("letters", F.lit(s)) for s in _STATES]))
    )
    # From here on a conversation has a letter a message, as its audit has.
    planned = (
        stretches.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", "letters", "summary"))).alias("found"))
        .withColumn("plan", plan("found.summary", F.lit(0)))
    )
    roles = F.translate(F.array_join("found.letters", ""), "abcdefghijkl", "sua-sua-sua-")
    illegal = F.length(roles) - 1 - F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    parts = planned.select("conv_id", F.col("plan.cost").alias("cost"), illegal.cast("long").alias("illegal"), "plan.states", F.posexplode("found").alias("n", "found"))
    edited = written(
        parts.repartition(F.col("found.place")).select(
            "conv_id",
            "cost",
            "illegal",
            F.col("found.place").alias("place"),
            edits_of(
                "found.letters", F.when(F.col("n") == 0, _START).otherwise(F.col("states")[F.col("n") - 1]), F.col("states")[F.col("n")], F.col("n") == F.size("states") - 1
            ).alias("edits"),
        ),
        "edits",
    )
    audits = edited.groupBy("conv_id").agg(
        F.first("illegal").alias("illegal"), F.first("cost").alias("cost"), F.sort_array(F.collect_list(F.struct("place", "edits"))).alias("found")
    )
    audits = audits.select(F.col("conv_id").alias("of"), "illegal", "cost", F.translate(F.array_join("found.edits", ""), "UAua", "RRII").alias("audit"))
    reports = counts.join(audits, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")

    # The edits of a message: insertions before it, its own, and those that end the conversation.
    each = edited.select("place", F.posexplode(F.regexp_extract_all("edits", F.lit("[ua]*[KDUA](?:[ua]+$)?"), F.lit(0))).alias("n", "edits"))
    letters = F.posexplode(F.regexp_extract_all("edits", F.lit("."), F.lit(0))).alias("part", "edit")
    by_edit = each.select((F.col("place") + F.col("n")).alias("place"), letters).where("edit != 'D'")
    repaired = rows.select("conv_id", "place", "role", "text").join(by_edit, "place")
    user, assistant = F.col("edit").isin("U", "u"), F.col("edit").isin("A", "a")
    return Repair(
        reports,
        repaired.select(
            "conv_id",
            "place",
            "part",
            F.translate("edit", "UAua", "RRII").alias("edit"),
            F.when(user, "user").when(assistant, "assistant").otherwise(F.col("role")).alias("role"),
            F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text"),
        ),
    )


def digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation (conv_id, sha256): its messages as ``role:text``, joined by newlines.

    Messages pass one by one through the hash, so a long conversation is never held in memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            ids, found = [], []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
                if running is not None and conv_id == current:
                    running.update(b"\n")
                else:
                    if running is not None:
                        ids.append(current)
                        found.append(running.hexdigest())
                    current, running = conv_id, hashlib.sha256()
                running.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch["conv_id"].type), pa.array(found, pa.string())], ["conv_id", "sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch["conv_id"].type), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

    lines = messages.select("conv_id", "place", "part", F.concat_ws(":", "role", "text").alias("line"))
    placed = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "line")
    return placed.mapInArrow(digest, f"conv_id {dict(messages.dtypes)['conv_id']}, sha256 string")
