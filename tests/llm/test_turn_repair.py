"""Repairs against a search over all ways to repair a conversation."""

import hashlib
import heapq
import random
import re

from quantloom.llm.turn_repair import repair_summary, repair_turns

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, letters and turns of the cheapest repair with the least letters."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, at, last, out = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, letters, out
        if (at, last) in done:
            continue
        done.add((at, last))
        step = lambda more, letter, to, row=(): heapq.heappush(
            heap, (cost + more, letters + letter, at + (letter != "I"), to, out + row))
        for role in set(FOLLOWS[last]) & set("ua"):
            step(5, "I", role, ((NAMES[role], ""),))
        if at < len(turns):
            role, text, fault = turns[at]
            step(2, "D", last)
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role[:1] and role[:1] in FOLLOWS[last]:
                    step(extra, "K", role[:1], ((role, text),))
                for to in set(FOLLOWS[last]) & set("ua"):
                    step(extra + 1, "R", to, ((NAMES[to], text),))


def expected(rows):
    rows = sorted(((n, " " if r is None else r, " " if t is None else t) for n, r, t in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        dense = re.sub(r"[\x20\x09-\x0D]+", "", text)
        fault = "blank" if not dense else "duplicate" if (role, text) in seen else "truncated" if dense[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [n for n, _, _ in rows if n is not None]
    cost, letters, out = cheapest(turns)
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{f: sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            "cost": cost, "audit": letters,
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()}


def test_repairs_are_the_cheapest(spark):
    # Made-up turns with every fault, numbers missing and repeated, and one long conversation.
    rng = random.Random(4)
    texts = ["Yes.", "No!\n", "Why? ", "cut off", "", None, " \t", "so\nlong.", "ends."]
    conversations = {c: [(rng.choice([None, t, t, t, t + 1]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
                          rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.") for t in range(rng.randrange(1, 14))]
                     for c in [None, *range(150)]}
    conversations[1000] = [(t, rng.choice(["user", "assistant"]), rng.choice([f"{t}.", f"{t}", "again."])) for t in range(900)]
    conversations[1001] = [(3, "user", "x" * 200_000 + ".")] * 5
    rows = [(c, *r) for c, turns in conversations.items() for r in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'mine' as place")
    out = repair_summary(repair_turns(turns)).collect()
    assert len(out) == len(conversations)
    for r in out:
        got = r.asDict()
        assert got == {"conv_id": (c := got["conv_id"]), **expected(conversations[c])}, c
    assert repair_summary(repair_turns(turns.limit(0))).count() == 0
