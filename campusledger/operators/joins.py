"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def join_checked(big: DataFrame, small: DataFrame, on: Column | str | list, how: str = "inner") -> DataFrame:
    """Join a fact-sized frame to a lookup whose size depends on the data.

    No static broadcast hint is given: the lookup's size is only known at run
    time. With adaptive execution on, Spark measures the lookup's shuffle output
    and switches to a broadcast hash join when it is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``; beyond that it keeps the
    sort-merge join and splits skewed partitions.
    """
    return big.join(small, on, how)
