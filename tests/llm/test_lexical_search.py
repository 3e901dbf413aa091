"""Ranked search against a plain ranking of all documents. All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from campusledger.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}

DOCS = [
    (1, "River stone, river bridge."), (2, "river"), (3, "RIVER river river"), (4, None), (5, ""), (6, "... !"),
    (7, "river"), (7, "river"), (8, "Żółć ŻÓŁĆ żółć_river 漢字"), (9, "stone " * 20_000 + "lamp"), (None, "lamp"), (10, "x1 é1"),
] + [(100 + k, " ".join(["bridge", "stone", "lamp"][: 1 + k % 3] * (1 + k % 5))) for k in range(40)]
ITEMS = [("a", "river stone"), ("b", "Żółć"), ("c", None), ("d", "nothing here"), ("e", "lamp lamp bridge"), ("e", "x1"), (None, "é1 river")]


def ranking(docs, items, top):
    counts = [(key, Counter(TERM.findall((text or "").translate(SMALL)))) for key, text in docs]
    counts = [(key, c) for key, c in counts if c]
    n, words = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(TERM.findall((text or "").translate(SMALL)))
    rows = []
    for item, terms in wanted.items():
        scores = []
        for key, c in counts:
            m = 10 + 90 * sum(c.values()) * n // words
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in terms}
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            if score and key is not None:
                scores.append((-score, key))
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("block", [lexical_search.BLOCK_BYTES, 12])
def test_ranks_match_a_plain_ranking(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    docs = spark.createDataFrame([(k, t, "y") for k, t in DOCS], "doc_id bigint, text string, score string").repartition(4)
    items = spark.createDataFrame([(k, t, 1) for k, t in ITEMS], "item_id string, text string, rank int")
    found = lexical_search.rank_documents(docs, items, top=5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == ranking(DOCS, ITEMS, 5)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
