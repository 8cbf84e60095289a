"""Cheapest repairs of made-up conversations, against trying all edits."""

import hashlib
import random
from functools import lru_cache

import numpy as np
import pytest

from fleetlens.llm import conversation_repair as repair

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def best_edits(turns):
    """(cost, letters) for turns given as (initial, must go, truncated)."""

    @lru_cache(None)
    def rest(i, last, inserted):
        found = []
        if i == len(turns) and last in ("", "a"):
            found.append((0, ""))
        steps = []
        if i < len(turns):
            initial, gone, truncated = turns[i]
            steps.append((3, "D", i + 1, last))
            if not gone:
                steps.append((truncated, "K", i + 1, NEXT.get((last, initial))))
                steps += [(2 + truncated, "R", i + 1, NEXT.get((last, role))) for role in "ua"]
        if inserted < 3:
            steps += [(2, "I", i, NEXT.get((last, role))) for role in "ua"]
        for cost, edit, to, state in steps:
            if state is not None:
                more = rest(to, state, inserted + 1 if edit == "I" else 0)
                if more:
                    found.append((cost + more[0], edit + more[1]))
        return min(found, default=None)

    return rest(0, "", 0)


@pytest.mark.parametrize("block_turns", [1, 2, 4])
def test_cheapest_edits(block_turns):
    rng = random.Random(block_turns)
    for _ in range(1500):
        turns = tuple((rng.choice("suax"), rng.random() < 0.2, int(rng.random() < 0.3)) for _ in range(rng.randint(0, 11)))
        symbols = np.array([0 if gone else 1 + 2 * "suax".index(initial) + truncated for initial, gone, truncated in turns], np.int64)
        cost, edits = repair.cheapest_edits(symbols, block_turns)
        assert (cost, "".join(e for e, _, _ in edits)) == best_edits(turns), turns


def _report(rows):
    """Brute-force report of one conversation's rows (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    seen, turns, faults = set(), [], []
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
        turns.append((role[:1] or "x", faults[-1] in ("blank", "duplicate"), int(faults[-1] == "truncated")))
    cost, audit = best_edits(tuple(turns))
    lines, left, last = [], iter(rows), ""
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit == "D":
            continue
        last = role[:1] if edit == "K" else "a" if last == "u" else "u"
        lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{text}")
    numbers = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def test_report_of_conversations(spark):
    # Made-up turns with gaps, repeated and missing numbers, roles and texts.
    rng = random.Random(6)
    texts = ["Fine.", "Yes!\n", "cut off", "", " \t", None, "Why?", "é. ", "a "]
    made = {i: [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "tool", None, ""]), rng.choice(texts)) for _ in range(rng.randint(1, 14))]
            for i in range(150)}
    made[None] = [(None, "user", "Hello."), (None, "assistant", "Hello.")]
    made[200] = [(k, ("user", "assistant")[k % 2], f"{k}.") for k in range(25_000)]
    rows = [(i, t, r, x, 0) for i, turns in made.items() for t, r, x in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int")
    empty = spark.createDataFrame([(900,), (3,)], "conv_id long")
    found = {r.conv_id: tuple(r[c] for c in COLUMNS) for r in repair.repair_report(turns, empty).collect()}
    long = found.pop(200)
    assert long[:6] == (0, 0, 0, 0, 0, 0) and long[6] == "K" * 25_000
    assert found.pop(900) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    made.pop(200)
    assert found == {i: _report(turns) for i, turns in made.items()}


def test_no_conversations(spark):
    assert repair.repair_report(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
