"""Exact similarity join of vectors: pivots divide the space into cells, whose blocks are joined pair by pair."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusledger.llm.components import components
from campusledger.session import ship_package, stored

#: Vectors of a block, about, and the most pivots: all tasks hold them.
BLOCK, MOST_PIVOTS = 4096, 1024
_TILE = 256  # rows that are compared with a whole block at once
_FLOAT_ERROR = 1e-5  # cosines from single precision are this exact at least


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked places one label, the smallest; each label is a place that has it itself."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
        while (label[label] != label).any():
            label = label[label]


def unit_vectors(values: pa.Array) -> np.ndarray:
    """Vectors of one length, none of them zero, scaled to length 1 in double precision."""
    x = values.flatten().to_numpy(zero_copy_only=False).astype("<f8").reshape(len(values), -1)
    x /= np.abs(x).max(axis=1, keepdims=True, initial=0)  # so that no square overflows or vanishes
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def compare_blocks(
    x: np.ndarray, y: np.ndarray, x_copies: np.ndarray, y_copies: np.ndarray, cosine: float, same: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Links of all vectors of ``x``, then of ``y``, and for each the place of the first that it is joined to.

    ``copies`` says how many vectors each one stands for. ``same`` says that both
    sides are one block; then only the first half of the results counts.
    """
    links, label = np.zeros(len(x) + len(y), np.int64), np.arange(len(x) + len(y))
    y_single = y.astype(np.float32).T
    for k in range(0, len(x), _TILE):
        close = x[k : k + _TILE].astype(np.float32) @ y_single
        i, j = np.divmod(np.flatnonzero(close >= cosine - _FLOAT_ERROR), len(y))
        unsure = np.flatnonzero(close[i, j] < cosine + _FLOAT_ERROR)
        sure = np.ones(len(i), bool)
        a, b = x[k + i[unsure]], y[j[unsure]]
        sure[unsure] = (np.einsum("ij,ij->i", a, b) >= cosine) | (a == b).all(axis=1)
        i, j = k + i[sure], j[sure]
        if same:
            i, j = i[i != j], j[i != j]
        links[: len(x)] += np.bincount(i, y_copies[j], len(x)).astype(np.int64)
        links[len(x) :] += np.bincount(j, x_copies[i], len(y)).astype(np.int64)
        label = _merge(label, i, j if same else len(x) + j)
    return links, label


def link_vectors(vectors: DataFrame, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to every row's id.

    Two vectors are linked if their cosine, in double precision, is at least
    ``cosine`` (above 0). ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id that links reach, itself included, and
    ``kept`` marks that row. Vectors that are null, empty or zero, or hold null or
    non-finite components, link with nothing, nor do vectors of different length.
    Ids are unique.

    Equal vectors are compared once. A vector's cell is that of its nearest pivot,
    and each cell is stored as blocks of bounded size. A partner lies at most the
    search radius away, so by the triangle inequality two cells can only be linked
    through vectors at most that far beyond their common border; those are compared.
    Tasks read the blocks where they are stored, so the space needed grows with the
    vectors alone, and return counts and joining links, never all pairs.
    """
    if not 0 < cosine <= 1:
        raise ValueError("cosine must lie above 0 and at most at 1")
    spark = vectors.sparkSession
    ship_package(spark)
    kind = vectors.select(F.col(vector_column)).schema[0].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    vectors = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), F.col(vector_column).cast(kind).alias("vector"))
    usable = F.forall("vector", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))) & F.exists("vector", lambda v: v != 0)
    # two hashes stand for the vector where only equality matters
    key = F.when(usable, F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit("vector"), "vector").alias("b")))
    vectors = vectors.select("vec_id", key.alias("key"), "vector")
    reps = stored(
        vectors.where("key is not null").groupBy("key", "vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")),
        "vectors",
    )
    pivots: dict[int, list] = {}
    n = min(MOST_PIVOTS, math.ceil(reps.count() / BLOCK))
    for row in reps.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(n).collect():
        pivots.setdefault(len(row.vector), []).append(unit_vectors(pa.array([row.vector]))[0])
    pivots = {length: np.array(p) for length, p in pivots.items()}
    radius = math.sqrt(2 - 2 * cosine) + 1e-9

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(size):
                rows = batch.take(pa.array(np.flatnonzero(size == length)))
                cell = np.zeros(len(rows), int)
                if length in pivots:
                    cell = (unit_vectors(rows["vector"]) @ pivots[length].T).argmax(axis=1)
                same = [pa.array(np.full(len(rows), length), pa.int32()), pa.array(cell, pa.int32())]
                yield pa.RecordBatch.from_arrays([*same, *rows.columns], ["length", "cell", *rows.schema.names])

    cell = ["length", "cell"]
    placed = reps.select("rep", "copies", "vector").mapInArrow(cells, f"length int, cell int, rep bigint, copies bigint, vector {kind}")
    sizes = placed.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("rep"), "blocks").cast("int")
    blocks = stored(
        placed.join(F.broadcast(sizes), cell)  # a row for each pivot and length
        .groupBy(*cell, block.alias("block"))
        .agg(F.collect_list(F.struct("rep", "copies", "vector")).alias("rows")),
        "blocks",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = ("length", "other_length", "cell", "other_cell", "same")
            for k, (length, other_length, a, b, same) in enumerate(zip(*(batch[c].to_pylist() for c in places))):
                if length != other_length:
                    continue
                sides = [batch[c][k].values for c in ("rows", "other_rows")]
                x, y = (unit_vectors(side.field("vector")) for side in sides)
                (x_ids, x_copies), (y_ids, y_copies) = ([side.field(c).to_numpy() for c in ("rep", "copies")] for side in sides)
                if a != b:
                    apart = pivots[length][a] - pivots[length][b]
                    reach = np.sqrt(apart @ apart) * radius + 1e-9  # the border is where vectors are as near to either pivot
                    near_x, near_y = x @ apart <= reach, y @ apart >= -reach
                    x, x_ids, x_copies, y, y_ids, y_copies = x[near_x], x_ids[near_x], x_copies[near_x], y[near_y], y_ids[near_y], y_copies[near_y]
                if not len(x) or not len(y):
                    continue
                links, label = compare_blocks(x, y, x_copies, y_copies, cosine, same)
                ids = np.concatenate([x_ids, y_ids])
                if same:
                    links[len(x) :] = 0
                found = np.flatnonzero((links > 0) | (ids != ids[label]))
                yield pa.RecordBatch.from_arrays([pa.array(c[found]) for c in (ids, links, ids[label])], ["rep", "links", "near"])

    place = ("length", "cell", "block")
    others = blocks.select(*(F.col(c).alias(f"other_{c}") for c in (*place, "rows")))
    here, there = F.struct(*place), F.struct(*(f"other_{c}" for c in place))
    # no equality joins the sides: tasks then read stored blocks instead of shuffled copies of them
    pairs = blocks.crossJoin(others).where(here <= there).withColumn("same", here == there)
    found = stored(pairs.mapInArrow(compare, "rep bigint, links bigint, near bigint"), "near")
    reached = components(found.select("rep", "near")).withColumnRenamed("id", "rep")
    groups = (
        reps.select("key", "rep", "copies")
        .join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
        .join(reached, "rep", "left")
        .select(
            "key",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "rep").alias("component_id"),
        )
    )
    return vectors.select("vec_id", "key").join(groups, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
