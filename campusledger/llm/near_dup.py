"""Near duplicates: an inverted join on the coordinates of MinHash signatures, confirmed on whole shingle sets."""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusledger.llm.components import components
from campusledger.session import ship_package, stored

#: Coordinates of a signature, and how many of them two documents must share at most to be compared. Of documents that
#: are similar by 0.85 about two pairs in a million share fewer.
COORDINATES, MOST_MATCHES = 64, 40

#: Share of pairs just similar enough that may have fewer equal coordinates than :func:`matches_for` asks for.
MISSED = 0.0005

#: Cells over which a set's shingles are spread. Where one set has an odd number in a cell and another an even one,
#: the two differ by a shingle at least.
CELLS = 512

#: Ids that are sent to all executors at most; beyond it they are joined by a shuffle.
_FEW_IDS = 1_000_000

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_WINDOW = 1 << 20
_random = np.random.default_rng(20)
_BY_PLACE = _random.integers(0, 1 << 63, 1024, np.uint64) * np.uint64(2) + np.uint64(1)
_FLIP, _FACTOR = _random.integers(0, 1 << 31, (2, COORDINATES, 1), np.uint32) * np.uint32(2) + np.uint32(1)


def matches_for(percent: int) -> int:
    """How many coordinates two documents must share to be compared, if ``percent`` % of their shingles link them."""
    equal, missed = percent / 100, 0.0
    for fewer in range(MOST_MATCHES):
        missed += comb(COORDINATES, fewer) * equal**fewer * (1 - equal) ** (COORDINATES - fewer)
        if missed > MISSED:
            return max(1, fewer)
    return MOST_MATCHES


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of each word, A-Z in lower case. Words lie between ASCII white space."""
    starts, hashes, at = [], [], 0
    while at < len(data):
        cut = _SPACE.search(data, min(at + _WINDOW, len(data)))
        end = cut.end() if cut else len(data)
        x = np.frombuffer(data, np.uint8, end - at, at)
        solid = (x != 32) & ((x < 9) | (x > 13))
        begins = np.flatnonzero(solid & ~np.concatenate([[False], solid[:-1]]))
        if len(begins):
            starts.append(at + begins)
            x, solid, begins = x[begins[0] :], solid[begins[0] :], begins - begins[0]
            lower = (x + np.uint8(32) * ((x >= 65) & (x <= 90))).astype(np.uint64) + np.uint64(1)
            place = np.arange(len(x)) - np.repeat(begins, np.diff(begins, append=len(x)))
            value = lower * _BY_PLACE[place & 1023] * (place >> 10 << 1 | 1).astype(np.uint64) * solid
            hashes.append(np.add.reduceat(value, begins))
        at = end
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), _mixed(np.concatenate(hashes))


def shingle_sets(texts: list[str | None], size: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``size`` words; a shorter text is one run."""
    data = [(x or "").encode() for x in texts]
    starts, words = _words(b" ".join(data))
    edges = np.searchsorted(starts, np.cumsum([0] + [len(x) + 1 for x in data]))
    factor = np.uint64(0x9E3779B97F4A7C15)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs = runs * factor + words[k : k + len(runs)]
    runs = _mixed(runs)
    for a, b in zip(edges, edges[1:]):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        else:
            short = np.full(min(1, b - a), b - a, np.uint64)
            for word in words[a:b]:
                short = short * factor + word
            yield _mixed(short)


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each coordinate the shingle that comes first in its own random order, with the coordinate mixed in."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    first = np.zeros(COORDINATES, np.int64)
    least = np.full(COORDINATES, np.iinfo(np.uint32).max)
    for k in range(0, len(low), 8192):
        order = (low[k : k + 8192] ^ _FLIP) * _FACTOR
        at = order.argmin(axis=1)
        value = order[np.arange(COORDINATES), at]
        first = np.where(value < least, at + k, first)
        least = np.minimum(least, value)
    return _mixed(shingles[first] + np.arange(COORDINATES, dtype=np.uint64))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose whole sets share at least ``percent`` % of their union."""
    a, b = (sets.select(F.col("rep").alias(x), F.col("shingles").alias(f"in_{x}")) for x in "ab")
    both = F.size(F.array_intersect("in_a", "in_b"))
    union = F.size("in_a") + F.size("in_b") - both
    return pairs.join(a, "a").join(b, "b").where(both.cast("bigint") * 100 >= union.cast("bigint") * percent).select("a", "b")


def mark_near_copies(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of five-word shingles share at least
    ``percent`` % of their union. ``component_id`` is the smallest id that links
    reach, itself included, and ``kept`` marks that document. A text of one to
    four words is one shingle; null texts and texts without words have none and
    link with nothing. Other columns are not read.

    1. Equal sets are found by a hash of the set, and one of them goes on.
    2. Every coordinate-value pair of a signature is a posting. Pairs that only
       one document has cannot match, so documents with fewer than ``matches`` shared
       ones drop out. Two documents with ``matches`` equal coordinates meet in the
       rarest COORDINATES - ``matches`` + 1 pairs of each, and only those are posted;
       what very many documents have in common is skipped. Shingles that only one
       document has bound what it can share, and rule out most edited copies.
    3. Each posting list is first compared with one of its documents only, another
       one in each list. That joins large groups of copies with as many comparisons
       as postings. Then members of one list that are still apart are compared with
       each other, but for those that differ in too many cells to be similar.
    4. Pairs with enough equal coordinates are confirmed on the whole sets.
    """
    ship_package(docs.sparkSession)
    matches = matches_for(percent)
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                ids, texts = batch.slice(k, 500).columns
                sizes, keys, signatures = [], [], []
                for shingles in shingle_sets(texts.to_pylist()):
                    sizes.append(len(shingles))
                    keys.append(int(_mixed(shingles).sum().view(np.int64)) if len(shingles) else None)
                    signatures.append(signature(shingles).view(np.int64) if len(shingles) else None)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(signatures, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "signature"],
                )

    sketches = stored(docs.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, set_key bigint, signature array<bigint>"), "sketches")
    same = ["n_shingles", "set_key"]
    groups = sketches.where("set_key is not null").groupBy(*same).agg(F.min("doc_id").alias("rep"))
    reps = sketches.join(groups.select("rep"), F.col("doc_id") == F.col("rep"), "left_semi").select(
        F.col("doc_id").alias("rep"), "signature"
    )
    postings = reps.select("rep", F.explode("signature").alias("pair"))
    shared = postings.join(postings.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1"), "pair")
    pairs = F.sort_array(F.collect_list(F.struct("n", "pair")))["pair"]
    members = stored(
        shared.groupBy("rep").agg(pairs.alias("pairs")).where(F.size("pairs") >= matches), "members"
    )  # at most COORDINATES pairs a row
    ids = members.select(F.col("rep").alias("doc_id")).distinct()
    if ids.count() <= _FEW_IDS:
        ids = F.broadcast(ids)

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 100):
                ids, texts = batch.slice(k, 100).columns
                sets = [x.view(np.int64) for x in shingle_sets(texts.to_pylist())]
                odd = [np.packbits(np.bincount(x & (CELLS - 1), minlength=CELLS) & 1).view(np.int64) for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sets, pa.list_(pa.int64())), pa.array(odd, pa.list_(pa.int64()))], ["rep", "shingles", "odd"]
                )

    sets = stored(docs.join(ids, "doc_id", "left_semi").mapInArrow(full, "rep bigint, shingles array<bigint>, odd array<bigint>"), "shingles")

    # shingles that no other member has
    alone = sets.select("rep", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("rep").alias("rep"))
    own = alone.where("n = 1").groupBy("rep").agg(F.count("*").alias("own"))
    known = sets.select("rep", "odd", F.size("shingles").cast("bigint").alias("size")).join(own, "rep", "left")
    known = known.select("rep", "odd", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))
    posted = stored(
        members.join(known.where(F.col("common") * 100 >= F.col("size") * percent), "rep").select(
            "rep", "odd", "size", "common", F.explode(F.slice("pairs", 1, F.size("pairs") - matches + 1)).alias("pair")
        ),
        "posted",
    )

    def matching(pairs: DataFrame) -> DataFrame:
        a, b = (members.select(F.col("rep").alias(x), F.col("pairs").alias(f"pairs_{x}")) for x in "ab")
        return pairs.join(a, "a").join(b, "b").where(F.size(F.array_intersect("pairs_a", "pairs_b")) >= matches).select("a", "b")

    hubs = posted.groupBy("pair").agg(F.min_by("rep", F.xxhash64("rep", "pair")).alias("hub"))
    stars = posted.join(hubs, "pair").where("rep != hub").select(F.greatest("rep", "hub").alias("a"), F.least("rep", "hub").alias("b"))
    stars = stars.distinct()
    links = stored(_similar(matching(stars), sets, percent), "links")

    reached = components(links).withColumnRenamed("id", "rep")
    grouped = posted.join(reached, "rep", "left").withColumn("part", F.coalesce("component_id", "rep"))
    split = grouped.groupBy("pair").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x < y")
    grouped = stored(grouped.join(split, "pair", "left_semi").select("pair", "rep", "part", "odd", "size", "common"), "apart")
    a, b = (
        grouped.select("pair", F.col("rep").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("part", "odd", "size", "common"))) for x in "ab"
    )
    total = F.col("size_a") + F.col("size_b")
    differ = sum(F.bit_count(F.get(F.col("odd_a"), F.lit(i)).bitwiseXOR(F.get(F.col("odd_b"), F.lit(i)))) for i in range(CELLS // 64))
    both = F.least("common_a", "common_b")  # more they cannot share
    possible = (both * (100 + percent) >= total * percent) & (differ * (100 + percent) <= total * (100 - percent))
    apart = a.join(b, "pair").where((F.col("part_a") < F.col("part_b")) & possible).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    apart = apart.distinct().join(stars, ["a", "b"], "left_anti")  # those were compared before
    links = links.unionByName(_similar(matching(apart), sets, percent))

    reached = components(links).withColumnRenamed("id", "rep")
    groups = groups.join(reached, "rep", "left").select(*same, F.coalesce("component_id", "rep").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(groups, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
