"""Repaired conversations against a search over all lists of edits. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import numpy as np

from gradlens.llm import conversation_repair

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """(cost, audit, repaired turns) over every list of edits; ``turns`` holds role, text and fault."""
    @cache
    def best(i, state, put_in):
        found = [(0, "", ())] if i == len(turns) and state in ("", "a") else []

        def edit(cost, letter, rest, turn=()):
            if rest:
                found.append((cost + rest[0], letter + rest[1], turn + rest[2]))

        follows = NEXT[state]
        if put_in < 3:
            edit(2, "I", best(i, follows, put_in + 1), ((NAMES[follows], ""),))
        if i < len(turns):
            role, text, fault = turns[i]
            edit(3, "D", best(i + 1, state, 0))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role[:1] == follows or (state == "" and role[:1] == "s"):
                    edit(extra, "K", best(i + 1, role[0], 0), ((role, text),))
                edit(2 + extra, "R", best(i + 1, follows, 0), ((NAMES[follows], text),))
        return min(found, key=lambda f: f[:2], default=None)
    return best(0, "", 0)


def expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        turns.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"))
        seen.add((role, text))
    numbers = [t for t, _, _ in rows if t is not None]
    cost, audit, repaired = cheapest(tuple(turns))
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[sum(f == kind for _, _, f in turns) for kind in ("blank", "duplicate", "truncated")],
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in repaired).encode()).hexdigest())


def test_repairs_equal_the_search_over_all_edits(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "And then", "ok. ", "", " \n", None, "日本。", "So it goes.", "\x0bEnd.\t"]
    talks = {}
    for key in [None, *range(60)]:
        roles = rng.choices(["user", "assistant", "system", "tool", None, ""], [6, 6, 2, 1, 1, 1], k=rng.randint(1, 14))
        talks[key] = [(rng.choice([i, i, i, None]), r, rng.choice(texts)) for i, r in enumerate(roles)]
    talks[60] = [(i, "user" if i % 2 else "assistant", f"{i}.") for i in range(121)]  # every turn has the other's role or a gap
    talks[61] = [(0, "user", "long " * 20_000 + ".")] * 2
    rows = [(key, *turn, "x") for key, turns in talks.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, _conv string")
    for bits in (12, 1):
        got = {r["_conv"]: tuple(r)[1:] for r in conversation_repair.repair_conversations(table, chunk_bits=bits).collect()}
        assert got == {key: expected(turns) for key, turns in talks.items()}
    assert conversation_repair.repair_conversations(table.limit(0)).count() == 0


def test_guessed_costs_converge_to_the_true_ones():
    """Far enough from the end, only a constant is left of what the search started from."""
    codes = np.array([[1, 2, 1, 2, 2, 1, 1, 2]])
    ends = [conversation_repair.costs_backwards(codes, np.array([v]))[0][0] for v in (conversation_repair.AT_END, conversation_repair.GUESS)]
    assert len({tuple(v - v.min()) for v in ends}) == 1
