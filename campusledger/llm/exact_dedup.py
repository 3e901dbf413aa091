"""Exact duplicates: a Bloom filter finds the texts that may repeat, and only their rows are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusledger.session import ship_package

#: The filter has 16 bits for each row, but never over 32 MB: it is sent to every executor.
BITS_PER_ROW, MOST_BITS = 16, 1 << 28
_PROBES = 4
_SEGMENT = 1 << 13  # bytes of the filter that are merged as one row


def normalized_text(text: Column | str) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _places(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The bits that stand for each hash."""
    hashes = hashes.view(np.uint64)
    low, high = hashes & np.uint64(0xFFFFFFFF), (hashes >> np.uint64(32)) | np.uint64(1)
    return [((low + np.uint64(i) * high) & np.uint64(bits - 1)).astype(np.int64) for i in range(_PROBES)]


def repeated_filter(hashes: DataFrame, bits: int) -> np.ndarray:
    """Bits that two or more rows have set, as booleans packed into bytes.

    ``hashes`` has one bigint column. Each task marks the bits that it meets once
    and more than once; the marks are merged segment by segment on the executors.
    A hash that occurs twice has all its bits in the result.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for places in _places(batch.column(0).to_numpy(zero_copy_only=False), bits):
                place, n = np.unique(places, return_counts=True)
                byte, bit = place >> 3, np.left_shift(1, place & 7).astype(np.uint8)
                np.bitwise_or.at(again, byte, np.where(n > 1, bit, once[byte] & bit))
                np.bitwise_or.at(once, byte, bit)
        segments = once.reshape(-1, min(_SEGMENT, len(once)))
        used = np.flatnonzero(segments.any(axis=1))
        again = again.reshape(segments.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([segments[i].tobytes() for i in used], pa.binary()), pa.array([again[i].tobytes() for i in used], pa.binary())],
            ["segment", "once", "again"],
        )

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = again = np.uint8(0)
        for batch in batches:
            for a, b in zip(batch["once"].to_pylist(), batch["again"].to_pylist()):
                a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
                once, again = once | a, again | b | (once & a)
        if again.any():
            yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([again.tobytes()], pa.binary())], ["segment", "again"])

    merged = (
        hashes.mapInArrow(mark, "segment int, once binary, again binary")
        .groupBy("segment")
        .applyInArrow(merge, "segment int, again binary")
    )
    found = np.zeros((max(1, bits // 8 // _SEGMENT), min(_SEGMENT, bits // 8)), np.uint8)
    for row in merged.toLocalIterator():  # at most the filter's own size
        found[row.segment] = np.frombuffer(row.again, np.uint8)
    return found.reshape(-1)


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``text_sha256``, ``keep_id``, ``group_size`` and ``kept`` to every row.

    Texts are equal if :func:`normalized_text` makes them so; all null and empty
    texts form one group. Of a group the smallest id stays: ``keep_id``. Rows that
    share that id all stay. Columns of these names in ``docs`` are replaced.

    Rows whose text cannot repeat pass straight through. The others meet their
    group's size and smallest id, which are summed up before any shuffle. With
    far more rows than the filter has room for, more unique rows take that way
    too; the result is the same.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.drop("text_sha256", "keep_id", "group_size", "kept").withColumn(
        "text_sha256", F.sha2(normalized_text(text_column), 256)
    )
    hashed = F.xxhash64("text_sha256")
    bits = 1 << min(MOST_BITS, max(1 << 16, BITS_PER_ROW * docs.count())).bit_length() - 1
    found = spark.sparkContext.broadcast(repeated_filter(rows.select(hashed.alias("hash")), bits))

    @F.pandas_udf("boolean")
    def may_repeat(hashes: pd.Series) -> pd.Series:
        hit = np.ones(len(hashes), bool)
        for place in _places(hashes.to_numpy(), bits):
            hit &= (found.value[place >> 3] >> (place & 7) & 1).astype(bool)
        return pd.Series(hit)

    group_id = F.col(id_column)
    alone = rows.where(~may_repeat(hashed)).withColumns({"keep_id": group_id, "group_size": F.lit(1).cast("bigint")})
    shared = rows.where(may_repeat(hashed))
    groups = shared.groupBy("text_sha256").agg(F.min(id_column).alias("keep_id"), F.count("*").alias("group_size"))
    return alone.unionByName(shared.join(groups, "text_sha256")).withColumn("kept", group_id.eqNullSafe(F.col("keep_id")))
