"""The corpus pipeline, stage by stage, over a small corpus made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "river stone market window yellow garden silver planet winter bridge copper letter island candle forest".split()


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(9)) * (rng.random() < 0.2) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """120 good texts, 60 poor ones, then copies: exact, with other white space, and with one word changed."""
    path, good = str(tmp_path_factory.mktemp("corpus")), [prose(k) for k in range(120)]
    texts = good + [" ".join(w.upper() + "!!#" for w in prose(k).split()) for k in range(200, 260)]
    texts += [good[0], good[1].replace(" ", "  "), good[2] + " ending", good[3] + " ending"]
    # columns named like those that the operators add
    rows = [(k, text, f"score {k}", f"kept {k}", "own") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string, kept string, _digits string")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = spark.createDataFrame([(k, int(k < 120)) for k in range(180)], "doc_id bigint, quality int")
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_drops_what_it_should_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = [{*range(120), *range(180, 184)}, {*range(120), 182, 183}, {*range(120)}]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, left):
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes
        rows = kept.collect()
        assert sorted(r.doc_id for r in rows) == sorted(expected)
        assert all((r.score, r.kept, r["_digits"]) == (f"score {r.doc_id}", f"kept {r.doc_id}", "own") for r in rows)
        docs = spark.createDataFrame(rows, docs.schema)


def test_the_whole_run_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).select("doc_id", "start", "length", "doc_tokens").collect()
    tokens = {}
    for piece in pieces:
        tokens[piece.doc_id] = tokens.get(piece.doc_id, 0) + piece.length
    assert tokens == {p.doc_id: p.doc_tokens for p in pieces} and tokens.keys() == set(range(120))
