"""Connected components of a graph given by its links, without gathering a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusledger.session import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id that its links reach, for every id but the smallest ones.

    ``links`` has two bigint columns, and may repeat links or hold them both ways
    round. Each round hangs every id's larger neighbours, then its smaller ones,
    on the smallest of them, which halves the paths at least; it ends when only
    stars are left. Minima are taken before rows are shuffled and the joins can be
    split, so an id with very many links is no bottleneck.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("low")).distinct()
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("id", "low")))
    links, before = stored(links, "links"), None
    while (now := links.agg(mark).first()[0]) != before:
        before = now
        both = links.unionByName(links.select(F.col("low").alias("id"), F.col("id").alias("low")))
        least = both.groupBy("id").agg(F.least("id", F.min("low")).alias("least"))
        links = both.join(least, "id").where("low > id").select(F.col("low").alias("id"), F.col("least").alias("low")).distinct()
        least = links.groupBy("id").agg(F.min("low").alias("least"))
        hung = links.join(least, "id").where("low > least").select(F.col("low").alias("id"), F.col("least").alias("low"))
        links = stored(hung.unionByName(least.withColumnRenamed("least", "low")).distinct(), "links")
    return links.withColumnRenamed("low", "component_id")
