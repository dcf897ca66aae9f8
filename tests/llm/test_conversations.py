"""Repairs against a plain shortest search, on conversations made up for the test."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

from accrual.llm.conversations import repaired, thread_digests

SCHEMA = "conv_id bigint, turn bigint, role string, text string, thread string"
LEGAL = re.compile("(s?(ua)+)?")


def _cheapest(turns):
    """Cost, edits and turns by trying edits in the order of cost and then of their letters."""
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, at, kept = heapq.heappop(queue)
        roles = "".join(r[:1] or "?" for r, _ in kept)
        if at == len(turns) and LEGAL.fullmatch(roles):
            return cost, audit, kept
        if not any(LEGAL.fullmatch(roles + more) for more in ("", "a", "ua")):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, (*kept, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, kept))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, (*kept, (new, text))))


def _faults(rows):
    seen, out = set(), []
    for _, _, role, text, _ in rows:
        role, text = (" " if v is None else v for v in (role, text))
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_repairs_are_the_cheapest(spark):
    draw = random.Random(12)
    rows = []
    for conv in [None, *range(120)]:
        for turn in range(draw.randrange(8)):
            rows.append((conv, draw.choice([None, turn, turn, turn, turn + 3]), draw.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""]),
                         draw.choice([None, "", " \n", "Yes.", f"Fine {turn}!", f"So {turn}", "What? \t", "é."]), "x"))
    audits, turns = repaired(spark.createDataFrame(rows, SCHEMA))
    digests = {r.thread.conv_id: r.sha256 for r in thread_digests(turns).collect()}
    got = {r.thread.conv_id: r for r in audits.collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        own = sorted((x for x in rows if x[0] == conv), key=lambda x: (
            x[1] is not None, x[1] or 0, *((" " if v is None else v) for v in x[2:4])))
        faults = _faults(own)
        cost, audit, kept = _cheapest(faults)
        assert (r.cost, r.audit) == (cost, audit)
        text = "\n".join(f"{role}:{text}" for role, text in kept)
        assert digests.get(conv, sha256().hexdigest()) == sha256(text.encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [sum(f[2] == n for f in faults) for n in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(faults, faults[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        numbers = {x[1] for x in own} - {None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_long_and_empty_conversations(spark):
    long = [(1, i, ("user", "assistant")[i % 2], f"Line {i}.", "x") for i in range(20_001)]
    audits, turns = repaired(spark.createDataFrame(long, SCHEMA))
    assert (audits.first().cost, audits.first().audit) == (2, "K" * 20_000 + "D") and turns.count() == 20_000
    audits, turns = repaired(spark.createDataFrame([], SCHEMA))
    assert audits.count() == turns.count() == thread_digests(turns).count() == 0
