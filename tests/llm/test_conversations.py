"""Conversation repair against a search through all edits. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import numpy as np
import pytest

from campusledger.llm import conversations

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost and least letters over all edits, with at most three insertions in a row; turns are (initial, fault)."""

    @lru_cache(None)
    def rest(at, last, inserted):
        found = [(0, "")] if at == len(turns) and last in ("", "a") else []
        if inserted < 3:
            found.append(add(2, "I", rest(at, FOLLOWS[last], inserted + 1)))
        if at < len(turns):
            initial, fault = turns[at]
            found.append(add(3, "D", rest(at + 1, last, 0)))
            if fault not in ("blank", "duplicate"):
                broken = fault == "truncated"
                if initial == FOLLOWS[last] or (initial == "s" and last == ""):
                    found.append(add(broken, "K", rest(at + 1, initial, 0)))
                found.append(add(2 + broken, "R", rest(at + 1, FOLLOWS[last], 0)))
        return min(found, default=(10**9, ""))

    def add(cost, letter, found):
        return cost + found[0], letter + found[1]

    return rest(0, "", 0)


def expected(turns):
    turns = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns))
    seen, found, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, _, role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""
        seen.add((role, text))
        found.append((role[:1], fault))
        if fault:
            counts[fault] += 1
    cost, audit = cheapest(tuple(found))
    numbers = [n for known, n, _, _ in turns if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(found, found[1:]))
    lines, rows, last = [], iter(turns), ""
    for letter in audit:
        _, _, role, text = (None, None, "", "") if letter == "I" else next(rows)
        if letter != "D":
            role = role if letter == "K" else {"u": "user", "a": "assistant"}[FOLLOWS[last]]
            last = role[0]
            lines.append(f"{role}:{text}")
    return (gaps, *counts.values(), illegal, cost, audit), lines


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Stop. ", "Wait. ", "same."]
    talks = {
        k: [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", None, "", "tool"]), rng.choice(texts))
            for _ in range(rng.randrange(1, 12))]
        for k in range(150)
    }
    talks[None] = [(0, "user", "Hello?"), (1, "assistant", "Yes.")]
    # one conversation holds most turns
    talks[999] = [(k, "system" if k == 0 else ("assistant", "user")[k % 2], f"{k // 3}.") for k in range(9000)]
    return talks


def test_repairs_match_a_search_through_all_edits(spark, talks):
    rows = [(k, t, r, x, 1) for k, turns in talks.items() for t, r, x in turns]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, place int").repartition(7)
    repair = conversations.Repair(turns)
    audits = {r[0]: tuple(r)[1:] for r in repair.audits().collect()}
    texts: dict = {}
    for row in sorted(repair.repaired().collect(), key=lambda r: r.place):
        texts.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    hashes = {r.conv_id: r.sha256 for r in repair.fingerprints().collect()}
    assert audits.keys() == talks.keys()
    for key, turns in talks.items():
        if key == 999:
            continue  # too deep for the search; see below
        audit, lines = expected(turns)
        assert (key, audits[key]) == (key, audit)
        assert texts.get(key, []) == lines
        assert hashes.get(key) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
    roles = [line.split(":")[0] for line in texts[999]]
    assert len(audits[999][-1]) >= 9000 and roles[0] == "system"
    assert roles[1:] == ["user", "assistant"] * (len(roles) // 2)


def test_long_conversations_match_the_search_in_pieces():
    """Blocks worked out a few at a time give what they give together."""
    rng = np.random.default_rng(3)
    turns = [rng.integers(0, 9, size).astype(np.uint8) for size in (0, 1, 5, 400, 4001)]
    tables = conversations.RepairTables()
    together = tables.repair(turns)
    alone = [tables.repair([t])[0] for t in turns]
    assert together == alone
    kinds = [("", "blank"), *((r, "") for r in "suax"), *((r, "truncated") for r in "suax")]
    for turn, found in zip(turns[:4], together):
        cost, audit = cheapest(tuple(kinds[k] for k in turn[:200]))
        assert tables.repair([turn[:200]])[0] == (cost, audit.encode())


def test_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    repair = conversations.Repair(empty)
    assert (repair.audits().count(), repair.repaired().count(), repair.fingerprints().count()) == (0, 0, 0)
