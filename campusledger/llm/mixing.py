"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of copies that the mix takes of it. Of all
rates that give each source its target in words, entropy balancing takes those
closest to one copy of everything: ``exp(tilt * size)``, with one tilt for each
source, and never above the most copies allowed. The tilts minimise a convex
function, the dual problem, and Newton's method finds them; each step is one
aggregation over the distinct document sizes of all sources. Only SQL functions
touch the rows, and sums that decide something are exact, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import log
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusledger.operators.keys import sequential_ids
from campusledger.session import stored

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Parts in which the documents of one source and size are numbered, so that a very frequent size is no bottleneck.
_PARTS = 64

#: Share of its target by which a source may miss it before the rates are rounded, and before rounding is mended.
_EXACT, _NEAR = 1e-7, 1e-3


def _exact_sum(value: Column) -> Column:
    """A sum that doesn't depend on the order of the rows."""
    return F.sum(value.cast("decimal(32,6)")).cast("double")


def _lookup(rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``facts`` for their keys; null equals null."""
    facts = facts.withColumnsRenamed({k: f"{k} of facts" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"{k} of facts")) for k in keys]
    return rows.join(facts, reduce(and_, same), how).drop(*(f"{k} of facts" for k in keys))


def _rate(most: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(most)))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    The sources by code point, null last, take the weights in turn, and divide
    ``share`` times all words by them. A target stops at ``most`` times its
    source's size, and the others take over what is left by their weights.
    """
    named = sources.withColumn("unnamed", F.col("source").isNull())
    placed = sequential_ids(named, ["unnamed", "source"], "place")
    turn = ((F.col("place") - 1) % len(weights) + 1).cast("int")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn)
    placed = stored(placed.select("source", "source_size", weight.alias("weight")), "weights")
    wanted = share * (placed.agg(F.sum("source_size")).first()[0] or 0)
    cap, level, before = most * F.col("source_size"), 0.0, None
    while level != before:  # words per weight; it only rises, as more sources reach their caps
        full, before = F.col("weight") * level > cap, level
        fixed, free = placed.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        level = max(level, (wanted - (fixed or 0)) / free) if free else level
    return placed.select("source", "source_size", F.least(F.col("weight") * level, cap.cast("double")).alias("target"))


def balanced_tilts(sizes: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """``source`` and ``tilt``, with which the rates of its documents add up to its target.

    ``sizes`` counts the ``docs`` of each ``source`` and ``size`` above 0. Newton's
    steps run on the logarithm of the dual's gradient, which is nearly straight; a
    step that leaves the known bounds of a tilt halves them instead.
    """
    words, ratio = F.col("docs") * F.col("size"), F.log(F.col("target") / F.col("source_size"))
    spread = sizes.groupBy("source").agg(
        (log(most) / F.min("size")).alias("high"), (_exact_sum(words * F.col("size")) / F.sum(words)).alias("mean")
    )
    capped = F.col("target") >= most * F.col("source_size")
    tilts = _lookup(targets.where("target > 0"), spread, ["source"]).select(
        "source", "target", F.least(F.lit(0.0), ratio).alias("low"), "high",
        F.when(capped, F.col("high")).otherwise(F.least(ratio / F.col("mean"), "high")).alias("tilt"),
    )
    off = F.abs(F.col("filled") / F.col("target") - 1)
    while True:
        tilts = stored(tilts, "tilts")
        filled = words * _rate(most)
        sums = _lookup(sizes, tilts, ["source"]).groupBy(*tilts.columns).agg(
            _exact_sum(filled).alias("filled"),
            _exact_sum(F.when(_rate(most) < most, filled * F.col("size")).otherwise(0)).alias("slope"),
        )
        sums = stored(sums, "gradient")
        if (sums.agg(F.max(off)).first()[0] or 0) <= _EXACT:
            return tilts.select("source", "tilt")
        short = F.col("filled") < F.col("target")
        low, high = F.when(short, F.col("tilt")).otherwise(F.col("low")), F.when(short, F.col("high")).otherwise(F.col("tilt"))
        step = F.col("tilt") - F.log(F.col("filled") / F.col("target")) * F.col("filled") / F.nullif("slope", F.lit(0.0))
        step = F.when(off <= _EXACT, F.col("tilt")).when((step > low) & (step < high), step).otherwise((low + high) / 2)
        tilts = sums.select("source", "target", low.alias("low"), high.alias("high"), step.alias("tilt"))


def rounded_copies(rates: DataFrame, most: int) -> DataFrame:
    """Add ``copies``, whole copies for all ``docs`` of a source and size together.

    Rounding carries its remainder from each size to the next smaller one. What a
    source then still misses goes to, or comes from, the largest documents that fit
    into the gap, until it is within a thousandth of the target or nothing fits.
    """
    by_size = Window.partitionBy("source").orderBy(F.desc("size"))
    rates = rates.withColumn("upto", F.floor(F.sum(F.col("docs") * F.col("rate")).over(by_size) + 0.5))
    copies = F.col("upto") - F.coalesce(F.lag("upto").over(by_size), F.lit(0))
    rates = rates.withColumn("copies", F.least(copies, most * F.col("docs"))).drop("upto")
    while True:
        rates = stored(rates, "copies")
        gap = F.first("target") - F.sum(F.col("copies") * F.col("size"))
        gaps = rates.groupBy("source").agg(gap.alias("gap"), F.first("target").alias("goal"))
        gaps = gaps.where(F.abs("gap") > _NEAR * F.col("goal")).drop("goal")
        room = F.when(F.col("gap") > 0, most * F.col("docs") - F.col("copies")).otherwise(F.col("copies"))
        fits = _lookup(rates, gaps, ["source"]).where((room > 0) & (F.col("size") <= F.abs("gap")))
        change = F.signum("gap").cast("bigint") * F.least(room, F.floor(F.abs("gap") / F.col("size")))
        best = fits.groupBy("source").agg(F.max_by(F.struct("size", change.alias("change")), "size").alias("best"))
        best = stored(best.select("source", "best.*"), "mended")
        if best.isEmpty():
            return rates
        mended = F.col("copies") + F.coalesce("change", F.lit(0))
        rates = _lookup(rates, best, ["source", "size"], "left").withColumn("copies", mended).drop("change")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2, key: str = "doc_id"
) -> DataFrame:
    """How many copies of each document a mix takes, so that its sources get their weights.

    ``docs`` has the key, ``source`` and ``text``; other columns are not read. Returns
    the key, ``source``, ``size`` in words, ``source_size``, the ``target`` of the
    source, ``copies`` from 0 to ``most``, and ``taken``, the words of all copies.
    Null sources are one source. Null and empty texts have no words and are taken
    once. Equal rows are documents of their own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    part = F.pmod(F.xxhash64(F.col(key)), F.lit(_PARTS))
    sized = stored(docs.select(F.col(key).alias("key"), "source", size.alias("size"), part.alias("part")), "sizes")
    cells = stored(sized.groupBy("source", "size", "part").agg(F.count("*").alias("here")), "cells")
    sizes = stored(cells.groupBy("source", "size").agg(F.sum("here").alias("docs")), "classes")
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = stored(source_targets(sources, weights, share, most), "targets")
    rates = _lookup(_lookup(sizes.where("size > 0"), balanced_tilts(sizes.where("size > 0"), targets, most), ["source"]), targets, ["source"])
    copies = rounded_copies(rates.select("source", "size", "docs", "target", _rate(most).alias("rate")), most)

    # documents of one source and size stand in a line, part by part, and the first of them get a copy more
    before = F.sum("here").over(Window.partitionBy("source", "size").orderBy("part")) - F.col("here")
    line = _lookup(cells.withColumn("before", before), copies.drop("target", "rate"), ["source", "size"], "left").drop("here")
    place = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("key"), "key"))
    mixed = _lookup(sized.withColumn("place", place), _lookup(line, targets, ["source"]), ["source", "size", "part"])
    first = F.col("before") + F.col("place") <= F.col("copies") % F.col("docs")
    each = F.coalesce(F.floor(F.col("copies") / F.col("docs")) + first.cast("int"), F.lit(1)).cast("int")
    return mixed.select(
        F.col("key").alias(key), "source", "size", "source_size", "target", each.alias("copies"), (each * F.col("size")).alias("taken")
    )


def repeat_documents(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix_sources` says. Keys are unique and not null."""
    times = mixed.where("copies > 0").select(F.col(key), F.sequence(F.lit(1), "copies").alias("times of mix"))
    repeated = docs.join(times, key).withColumn("times of mix", F.explode("times of mix"))
    return repeated.select(*docs.columns)
