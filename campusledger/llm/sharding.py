"""Shards by jump consistent hashing: a stable key and the number of shards decide, and no table is kept."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusledger.operators.keys import numbered_within
from campusledger.session import ship_package


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard 0 .. shards - 1 of each 64-bit key.

    Each key draws the shard counts at which it moves, one after another, from its
    own random sequence, and stays where the last draw within ``shards`` put it.
    """
    state, at, draw = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        at[moving] = draw[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        share = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64) / (1 << 31)
        draw[moving] = ((at[moving] + 1) / share).astype(np.int64)
        moving = moving[draw[moving] < shards]
    return at


def shard_of(key: Column | str, shards: int) -> Column:
    """The shard of a key column of any type; null keys share one shard.

    Equal keys always meet. One more shard takes about 1 / (shards + 1) of the
    keys, and no key moves between the old ones.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_shards(hashes.to_numpy().view(np.uint64), shards))

    return place(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot``, the place in the shard by ascending key.

    Slots count from 0 without gaps; rows with equal keys lie next to each other
    in any order. Numbering sorts the rows over all tasks, so pass only the
    columns that the plan needs and leave the texts to :func:`write_shards`.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("shard", "grown_shard", "slot")
    placed = docs.withColumns({"shard": shard_of(key, shards), "grown_shard": shard_of(key, shards + 1)})
    numbered = numbered_within(placed, ["shard"], [key], "slot", id_type="bigint")
    return numbered.withColumn("slot", F.col("slot") - 1)


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write whole rows into one folder per shard. No row is shuffled: each task adds a file to every shard."""
    ship_package(docs.sparkSession)
    docs.withColumn("shard", shard_of(key, shards)).write.partitionBy("shard").parquet(path)
