"""Fuzzy name matching at scale.

The similarity is the Ratcliff-Obershelp ratio of Python's ``difflib``
(``2*M / (|a| + |b|)``, M = characters in matching blocks found by recursively
taking the leftmost longest common block; case-sensitive, candidate first).

Only *distinct* values are scored, and pairs that can reach a cutoff ``c`` are found
without comparing all. Two strings of ``la <= lb`` characters then share at least
``m = c * (la + lb) / 2`` characters in order, so at most ``la + lb - 2 * m`` edits lie
between them. Cut the shorter one into one segment more than that, and an edit misses
one of them: it occurs in the longer string unchanged, and at most ``la - m`` places
further left or ``lb - m`` further right. So an equi-join on lengths, segment number and
segment finds every pair, and few others; of these, those with too great an edit
distance are dropped before the rest are scored in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import difflib
from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusledger.operators.joins import join_checked
from campusledger.session import materialize


@F.pandas_udf(T.DoubleType())
def similarity(candidate: pd.Series, value: pd.Series) -> pd.Series:
    """difflib ratio of (candidate, value) for aligned batches of string pairs."""
    return pd.Series(
        [difflib.SequenceMatcher(None, a, b, autojunk=False).ratio() for a, b in zip(candidate, value)],
        dtype="float64",
    )


def _best_match_udf(vocabulary: Sequence[str]):
    vocab = list(vocabulary)

    @F.pandas_udf("best string, score double")
    def best(values: pd.Series) -> pd.DataFrame:
        bests, scores = [], []
        for v in values:
            top = None
            for cand in vocab:
                s = difflib.SequenceMatcher(None, cand, v, autojunk=False).ratio()
                if top is None or (s, cand) > top:
                    top = (s, cand)
            bests.append(top[1])
            scores.append(top[0])
        return pd.DataFrame({"best": bests, "score": scores})

    return best


def snap_to_vocabulary(values: DataFrame, col: str, vocabulary: Sequence[str], cutoff: float) -> DataFrame:
    """Best vocabulary entry per value (ties to the greatest entry) and its score.

    ``values`` should hold distinct values; the vocabulary is a fixed parameter
    list shipped inside the UDF, so no join is needed. Adds ``best``, ``score``
    and ``snapped`` (= best when score >= cutoff, else the value).
    """
    scored = values.withColumn("_m", _best_match_udf(vocabulary)(F.col(col)))
    return scored.select(
        *values.columns,
        F.col("_m.best").alias("best"),
        F.col("_m.score").alias("score"),
        F.when(F.col("_m.score") >= cutoff, F.col("_m.best")).otherwise(F.col(col)).alias("snapped"),
    )


def _bounds(cutoff: float) -> tuple[int, int]:
    frac = Fraction(cutoff).limit_denominator(10_000)
    return frac.numerator, frac.denominator


def candidate_pairs(values: DataFrame, col: str, cutoff: float) -> DataFrame:
    """Pairs (value, candidate) of distinct strings that may reach ``cutoff``.

    Lossless for the difflib ratio (see module docstring). ``values`` holds one
    row per distinct string in ``col``.
    """
    num, den = _bounds(cutoff)
    names = values.select(F.col(col).alias("name")).where(F.length(col) > 0).withColumn("size", F.length("name"))
    # characters in common, and each segment of the shorter name, for each pair of lengths
    common = f"({num} * (la + lb) + {2 * den - 1}) div {2 * den}"
    segment = ["*", "i * la div segments as start", "(i + 1) * la div segments - i * la div segments as width"]

    def segments(lengths: str) -> DataFrame:
        rows = names.selectExpr("name", "size", f"explode({lengths}) as other").selectExpr(
            "name", "least(size, other) as la", "greatest(size, other) as lb"
        )
        rows = rows.selectExpr("*", f"{common} as m").selectExpr("*", "la + lb - 2 * m + 1 as segments")
        return rows.selectExpr("*", "explode(sequence(0, segments - 1)) as i").selectExpr(*segment)

    short = segments(f"sequence(size, size * {2 * den - num} div {num})")
    long = segments(f"sequence((size * {num} + {2 * den - num - 1}) div {2 * den - num}, size)")
    places = "sequence(greatest(0, start - la + m), least(start + lb - m, lb - width))"
    short = short.selectExpr("name as a", "la", "lb", "i", "substring(name, int(start + 1), int(width)) as piece")
    long = long.selectExpr("*", f"explode({places}) as at").selectExpr(
        "name as b", "la", "lb", "i", "substring(name, int(at + 1), int(width)) as piece"
    ).distinct()
    pairs = short.join(long, ["la", "lb", "i", "piece"]).where("a <> b").select("a", "b", (F.col("la") + F.col("lb")).alias("sum")).distinct()
    edits = F.col("sum") - 2 * F.floor((num * F.col("sum") + 2 * den - 1) / (2 * den))
    near = pairs.where(F.levenshtein("a", "b") <= edits)
    both = F.array(F.struct(F.col("a").alias("value"), F.col("b").alias("candidate")), F.struct(F.col("b").alias("value"), F.col("a").alias("candidate")))
    return near.select(F.inline(both)).distinct()


def canonicalize(counts: DataFrame, value_col: str = "value", count_col: str = "rows", cutoff: float = 0.88) -> DataFrame:
    """One-hop canonical name per distinct value.

    ``counts`` has one row per distinct non-NULL value with its frequency. For
    each value the best other value (highest ratio, ties to the greatest
    string) is found; the value maps to it when the ratio reaches ``cutoff`` and
    the best one is strictly more frequent. The best match is chosen *before*
    frequencies are compared, and canonical names are not re-mapped.
    """
    # the counts are read twice (candidates and frequencies): compute them once
    counts = materialize(counts)
    pairs = candidate_pairs(counts.select(value_col), value_col, cutoff)
    scored = pairs.withColumn("score", similarity(F.col("candidate"), F.col("value"))).where(F.col("score") >= cutoff)
    best = scored.groupBy("value").agg(F.max_by("candidate", F.struct("score", "candidate")).alias("best"))
    cnt = counts.select(F.col(value_col).alias("value"), F.col(count_col).alias("rows"))
    best_cnt = cnt.select(F.col("value").alias("best"), F.col("rows").alias("best_rows"))
    out = cnt.join(best, "value", "left").join(best_cnt, "best", "left")
    canonical = F.when(F.col("best").isNotNull() & (F.col("best_rows") > F.col("rows")), F.col("best")).otherwise(
        F.col("value")
    )
    return out.select(
        F.col("value").alias(value_col), F.col("rows").alias(count_col), canonical.alias("canonical")
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-NULL value."""
    return df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count("*").alias("rows"))


def apply_mapping(df: DataFrame, col: str, mapping: DataFrame, value_col: str = "value", canonical_col: str = "canonical") -> DataFrame:
    """Replace ``col`` by its canonical value; unmapped values and NULL stay."""
    m = mapping.select(F.col(value_col).alias("_mv"), F.col(canonical_col).alias("_mc"))
    joined = join_checked(df, m, F.col(col) == F.col("_mv"), "left")
    return joined.withColumn(col, F.coalesce(F.col("_mc"), F.col(col))).drop("_mv", "_mc")
