"""Ranked lexical search turned round: the documents stream past an index of the search items.

A search engine indexes its documents and looks up queries. Here the items to look
for are few and known, so they are indexed, and every document's term counts pass
through that index once. Each task keeps the best documents per item on bounded
heaps, and the heaps of all tasks are merged. Items come in blocks of a bounded
size, and each block passes over the documents anew.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heappushpop
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusledger.session import ship_package, stored

#: Bytes of items' texts that are indexed, and sent to all tasks, at a time.
BLOCK_BYTES = 16_000_000

#: Scores that a task holds at a time.
_SCORES = 2_000_000

# A term is a run of ASCII letters and digits and of all characters beyond ASCII. In
# UTF-8 the latter are bytes from 128 on; capitals A-Z become small.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order and with repeats."""
    return (text or b"").translate(_FOLD).split()


class ItemIndex:
    """For each term the items that hold it: ``items[starts[t]:starts[t + 1]]``."""

    def __init__(self, texts: dict[object, list[bytes | None]]):
        self.names = list(texts)
        holders: dict[bytes, list[int]] = {}
        for item, parts in enumerate(texts.values()):
            for term in sorted({t for part in parts for t in terms(part)}):
                holders.setdefault(term, []).append(item)
        self.numbers = {term: number for number, term in enumerate(holders)}
        self.starts = np.cumsum([0, *map(len, holders.values())])
        self.items = np.array([i for held in holders.values() for i in held], np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    number = index.numbers.get
    for batch in batches:
        lengths, found = [], []
        for text in batch["text"]:
            words = terms(text.as_py())
            counts = Counter(map(number, words))
            counts.pop(None, None)
            lengths.append(len(words))
            found.append(counts)
        held = [pa.array([list(part(c)) for c in found], pa.list_(pa.int32())) for part in (Counter.keys, Counter.values)]
        yield pa.record_batch([batch["key"], pa.array(lengths, pa.int64()), *held], ["key", "length", "terms", "times"])


def _count_holders(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    holders = np.zeros(size, np.int64)
    for batch in batches:
        holders += np.bincount(batch["terms"].flatten(), minlength=size)
    held = np.flatnonzero(holders)
    yield pa.record_batch([pa.array(held), pa.array(holders[held])], ["term", "docs"])


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...``, ``counts[0]`` of them, then those from ``starts[1]``, and so on."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def _best_documents(
    batches: Iterator[pa.RecordBatch], index: ItemIndex, weights: np.ndarray, docs: int, words: int, top: int
) -> Iterator[pa.RecordBatch]:
    heaps: list[list[tuple[int, int]]] = [[] for _ in index.names]
    bar = np.ones(len(heaps), np.int64)  # the least score that can still enter a heap
    fits, step = np.diff(index.starts), max(1, _SCORES // max(1, len(heaps)))
    for batch in batches:
        for part in (batch.slice(at, step) for at in range(0, len(batch), step)):
            keys = part["key"].to_numpy(zero_copy_only=False)
            held = part["terms"].value_lengths().to_numpy(zero_copy_only=False)
            term, times = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            damping = 10 + 90 * part["length"].to_numpy() * docs // words
            gain = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(damping, held)))
            doc = np.repeat(np.arange(len(part)), held)
            scores = np.zeros(len(part) * len(heaps))  # whole numbers far below 2 ** 53, so exact
            for at in range(0, len(term), _SCORES // 8):
                some = slice(at, at + _SCORES // 8)
                item = index.items[_spread(index.starts[term[some]], fits[term[some]])]
                cell = np.repeat(doc[some], fits[term[some]]) * len(heaps) + item
                scores += np.bincount(cell, np.repeat(gain[some], fits[term[some]]), len(scores))
            scores = scores.reshape(len(part), len(heaps)).astype(np.int64)
            for row, item in zip(*np.nonzero(scores >= bar)):
                entry = (int(scores[row, item]), -int(keys[row]))
                if len(heaps[item]) < top:
                    heappush(heaps[item], entry)
                else:
                    heappushpop(heaps[item], entry)
                    bar[item] = heaps[item][0][0]
    rows = [(item, -key, score) for item, heap in enumerate(heaps) for score, key in heap]
    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3, ["item", "doc", "score"])


def _item_blocks(items: DataFrame, item: str) -> Iterator[dict[object, list[bytes | None]]]:
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = ceil(size / BLOCK_BYTES)
    for block in range(blocks):
        texts: dict[object, list[bytes | None]] = {}
        mine = items.where(F.pmod(F.xxhash64(item), F.lit(blocks)) == block)
        for row in mine.select(item, F.col("text").cast("binary")).toLocalIterator():
            texts.setdefault(row[0], []).append(row[1])
        yield texts


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """The ``top`` documents for each item: the item's id, ``rank`` from 1, the document's key and its ``score``.

    Both tables have a ``text``; other columns are not read. A term weighs more the
    fewer documents hold it, and counts for less the longer a document is and the
    more often it repeats there. Equal scores rank by ascending key, an integer.
    Items without a term, or without a term that a document holds, return nothing.
    Rows of items with equal ids are one item with the terms of all. Documents
    without text are never found; those without a key count in the statistics only.
    """
    spark = docs.sparkSession
    ship_package(spark)
    names, ranked = items.schema[item].dataType.simpleString(), None
    texts = docs.select(F.col(key).cast("bigint").alias("key"), F.col("text").cast("binary").alias("text"))
    for block in _item_blocks(items.select(item, "text"), item):
        index = ItemIndex(block)
        counted = texts.mapInArrow(lambda b, i=index: _count_terms(b, i), "key bigint, length bigint, terms array<int>, times array<int>")
        counted = stored(counted.where("length > 0"), "terms")
        total, words = counted.agg(F.count("*"), F.sum("length")).first()
        weights = np.zeros(len(index.numbers), np.int64)
        size = len(weights)
        holders = counted.select("terms").mapInArrow(lambda b, n=size: _count_holders(b, n), "term bigint, docs bigint")
        for term, held in holders.groupBy("term").agg(F.sum("docs")).toLocalIterator():
            weights[term] = floor(1000 * log((2 * total + 2) / (2 * held + 1)))
        best = counted.where("key is not null and size(terms) > 0").mapInArrow(
            lambda b, i=index, w=weights, n=total, m=words: _best_documents(b, i, w, n, m, top), "item bigint, doc bigint, score bigint"
        )
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
        best = best.withColumn("rank", place).where(F.col("rank") <= top)
        ids = spark.createDataFrame(list(enumerate(index.names)), f"item bigint, id {names}")
        best = best.join(ids, "item").select(F.col("id").alias(item), F.col("rank").cast("int"), F.col("doc").alias(key), "score")
        ranked = best if ranked is None else ranked.unionByName(best)
    if ranked is None:
        return spark.createDataFrame([], f"{item} {names}, rank int, {key} bigint, score bigint")
    return ranked
