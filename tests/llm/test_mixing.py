"""Mixing sources: targets, rates and copies. All documents are made up for the tests."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from campusledger.llm import mixing


def test_targets_pass_on_what_small_sources_leave(spark):
    sources = spark.createDataFrame([("b", 100), ("a", 1000), (None, 10), ("é", 0), ("c", 1000)], "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sources, (3, 1, 2), share=1.5, most=2).collect()}
    # a, b, c, é, null weigh 3, 1, 2, 3, 1; é and null stop at 0 and 20, then b at 200
    left = 1.5 * 2110 - 20 - 200
    assert got == pytest.approx({"a": left * 3 / 5, "b": 200, "c": left * 2 / 5, "é": 0, None: 20})


def test_tilts_solve_the_balance(spark):
    rows = [("a", size, 1 + size % 4) for size in range(1, 60)] + [("b", 7, 3), ("c", 5, 1), ("c", 50_000, 1)]
    total = defaultdict(int)
    for source, size, docs in rows:
        total[source] += size * docs
    goals = [("a", total["a"], total["a"] * 0.2), ("b", 21, 30.0), ("c", total["c"], 2.0 * total["c"])]
    sizes = spark.createDataFrame(rows, "source string, size bigint, docs bigint")
    targets = spark.createDataFrame(goals, "source string, source_size bigint, target double")
    tilts = {r.source: r.tilt for r in mixing.balanced_tilts(sizes, targets, 2).collect()}
    for source, _, target in goals:
        filled = sum(n * s * math.exp(min(math.log(2), tilts[source] * s)) for name, s, n in rows if name == source)
        assert filled == pytest.approx(target, rel=1e-6)


def documents(spark):
    texts = [("hot", "w " * (k % 97)) for k in range(1500)] + [("same", "a b c")] * 400 + [(None, "x y z")] * 3
    texts += [("long", "word\n" * 30_000), ("long", "word"), ("none", None), ("none", ""), ("none", " \t")]
    rows = [(k, source, text, "kept") for k, (source, text) in enumerate(texts)] + [(None, "same", "a b c", "kept")]
    return spark.createDataFrame(rows, "doc_id bigint, source string, text string, size string").repartition(6)


def test_sources_come_near_their_targets(spark):
    docs = documents(spark)
    mixed = mixing.mix_sources(docs)
    rows = mixed.collect()
    sizes = {r.doc_id: len([w for w in (r.text or "").replace(" ", "_").split()]) for r in docs.collect()}
    assert len(rows) == docs.count() and all(sizes[r.doc_id] == r["size"] for r in rows)
    assert all(0 <= r.copies <= 2 and r.taken == r.copies * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert {r.source_size for r in mine} == {sum(r["size"] for r in mine)}
        gap = mine[0].target - sum(r.taken for r in mine)
        room = [r["size"] for r in mine if r["size"] and r.copies != (2 if gap > 0 else 0)]
        assert abs(gap) <= mine[0].target / 1000 or all(size > abs(gap) for size in room)
    again = mixing.mix_sources(docs.repartition(3))
    assert mixed.exceptAll(again).count() == 0 and again.exceptAll(mixed).count() == 0


def test_documents_are_repeated(spark):
    docs = documents(spark).where("doc_id is not null")
    mixed = mixing.mix_sources(docs)
    corpus = mixing.repeat_documents(docs, mixed)
    assert corpus.columns == docs.columns
    assert corpus.count() == mixed.agg(F.sum("copies")).first()[0]


def test_empty_table_gives_no_rows(spark):
    assert mixing.mix_sources(documents(spark).limit(0)).count() == 0
