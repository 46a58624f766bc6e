"""Repaired conversations compared with a search that keeps the best whole repair for each state."""

import hashlib
import random

import pytest

from vigil.llm import conversations
from vigil.llm.conversations import WHITE_SPACE, digests, repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
GIVEN = {"u": "user", "a": "assistant"}


def best_repair(rows):
    """Counts of faults, cost, audit and repaired text of one conversation (turn, role, text)."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
    seen, counts, best = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, {0: (0, "", ())}

    def offer(found, state, option):
        if state is not None and (state not in found or option[:2] < found[state][:2]):
            found[state] = option

    def with_insertions():
        for _ in range(4):
            for state, (cost, audit, lines) in list(best.items()):
                for initial, role in GIVEN.items():
                    offer(best, NEXT.get((state, initial)), (cost + 3, audit + "I", (*lines, f"{role}:")))

    for _, role, text in rows:
        shown = text.strip(WHITE_SPACE)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        with_insertions()
        found = {}
        for state, (cost, audit, lines) in best.items():
            offer(found, state, (cost + 4, audit + "D", lines))
            if fault not in ("blank", "duplicate"):
                kept = cost + 3 * (fault == "truncated")
                offer(found, NEXT.get((state, role[:1])), (kept, audit + "K", (*lines, f"{role}:{text}")))
                for initial, name in GIVEN.items():
                    offer(found, NEXT.get((state, initial)), (kept + 3, audit + "R", (*lines, f"{name}:{text}")))
        best = found
    with_insertions()
    cost, audit, lines = min((best[s] for s in (0, 3) if s in best), key=lambda b: b[:2])
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *counts.values(), illegal, cost, audit), "\n".join(lines)


# Chat turns made up for the test.
ROLES = ["system", "user", "user", "assistant", "assistant", "tool", None]
TEXTS = ["Hello.", "What is it?", "It is late", "Yes!", "  ", "", None, "No.\n", "Fine.\x85", "Go on.\nAnd", "e\x0b"]


@pytest.mark.parametrize("bits", [14, 1])
def test_repairs_are_the_cheapest_with_the_first_audit(spark, monkeypatch, bits):
    """Also when a conversation is cut into stretches of two messages."""
    monkeypatch.setattr(conversations, "STRETCH_BITS", bits)
    rng = random.Random(bits)
    of = {c: [(rng.choice([None, *range(9)]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randrange(1, 14))] for c in range(300)}
    of[None] = [(1, "user", "Hi."), (1, "user", "Hi."), (2, "assistant", "Hi.")]
    of[900] = [(i, ("user", "assistant")[i % 2], f"{i}.") for i in range(400) if i % 7]
    found = repair(spark.createDataFrame([(c, *m, "mine") for c, rows in of.items() for m in rows], SCHEMA))
    fields = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    reports = {r["conv_id"]: tuple(r[f] for f in fields) for r in found.reports.collect()}
    hashes = {r["conv_id"]: r["sha256"] for r in digests(found.messages).collect()}
    for conv_id, rows in of.items():
        report, text = best_repair(rows)
        assert reports[conv_id] == report, rows
        assert hashes.get(conv_id, hashlib.sha256().hexdigest()) == hashlib.sha256(text.encode()).hexdigest(), rows


def test_nothing_to_repair(spark):
    found = repair(spark.createDataFrame([], SCHEMA))
    assert (found.reports.count(), found.messages.count(), digests(found.messages).count()) == (0, 0, 0)
