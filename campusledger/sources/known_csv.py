"""CSV exports of a known layout: UTF-8, commas, one header line.

Quoted fields may hold line breaks, so a line may begin inside a record. It does if
an odd number of quotes stands before it in its file. Each piece of a file counts
its quotes and the records that begin in it, for either way it may begin; summing
those few counts up along the file settles how every piece began. So a large file
is read by many tasks, line breaks in fields or not.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusledger.operators.dedup import drop_empty_rows
from campusledger.session import ship_package
from campusledger.sources.headers import canonical_column, staging_columns

_PIECE = 10_000


def listing_lines(files: DataFrame) -> DataFrame:
    """Lines of the files of a listing with ``path`` and ``content``, but for files with invalid UTF-8."""
    text = F.col("content").cast("string")
    lines = files.where(F.is_valid_utf8(text)).select("path", F.posexplode(F.split(text, "\n")).alias("at", "line"))
    return lines.select("path", F.floor(F.col("at") / _PIECE).alias("piece"), F.col("at").cast("bigint"), "line")


def folder_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of the files of a real folder; large files are split over tasks."""
    lines = spark.read.text(paths, lineSep="\n").withColumnRenamed("value", "line")
    where = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("piece")
    return lines.select(*where, F.monotonically_increasing_id().alias("at"), "line")


def records(lines: DataFrame) -> DataFrame:
    """Records of all files, numbered from 0, the header, with their text.

    Entirely empty lines outside of quotes are no records. Files with invalid UTF-8
    are left out.
    """
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"')))
    lines = lines.withColumns({"quotes": quotes, "filled": F.rtrim("line", F.lit("\r")) != ""})
    before = Window.partitionBy("path", "piece").orderBy("at")
    inside = F.coalesce(F.sum("quotes").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    begins = lambda state: (F.col("filled") & (F.col("inside") == state)).cast("int")
    lines = lines.withColumn("inside", inside).withColumns({f"begun{s}": F.sum(begins(s)).over(before) for s in (0, 1)})

    pieces = lines.groupBy("path", "piece").agg(
        F.sum("quotes").alias("all_quotes"), F.max("begun0").alias("all0"), F.max("begun1").alias("all1"),
        F.bool_and(F.is_valid_utf8("line")).alias("valid"),
    )
    earlier = Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    began_inside = F.coalesce(F.sum("all_quotes").over(earlier), F.lit(0)) % 2
    pieces = pieces.withColumn("began_inside", began_inside)
    so_far = F.coalesce(F.sum(F.when(F.col("began_inside") == 0, F.col("all0")).otherwise(F.col("all1"))).over(earlier), F.lit(0))
    valid = F.bool_and("valid").over(Window.partitionBy("path"))
    pieces = pieces.select("path", "piece", "began_inside", so_far.alias("so_far"), valid.alias("valid")).where("valid")

    number = F.col("so_far") + F.when(F.col("began_inside") == 0, F.col("begun0")).otherwise(F.col("begun1")) - 1
    parts = lines.join(pieces, ["path", "piece"]).where(F.col("filled") | ((F.col("inside") + F.col("began_inside")) % 2 == 1))
    ordered = F.array_sort(F.collect_list(F.struct("piece", "at", "line")))
    text = F.array_join(F.transform(ordered, lambda part: part["line"]), "\n")
    return parts.groupBy("path", number.cast("int").alias("record_no")).agg(F.rtrim(text, F.lit("\r")).alias("record"))


def _fields(record: str) -> list[str]:
    csv.field_size_limit(max(csv.field_size_limit(), len(record)))  # a field may be as long as its record
    return next(csv.reader([record]))


def _parse(batches: Iterator[pa.RecordBatch], folder: str, entity: str, columns: list[str]) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=64)
    def places(header: str) -> list[int]:
        """Where each column stands in files with this header; behind the last field if it is missing."""
        found: dict[str | None, int] = {}
        for place, label in enumerate(_fields(header.removeprefix("\ufeff"))):
            found.setdefault(canonical_column(folder, entity, label), place)
        return [found.get(column, 1 << 30) for column in columns]

    for batch in batches:
        rows = []
        for record, header in zip(batch["record"].to_pylist(), batch["header"].to_pylist()):
            fields = _fields(record)
            rows.append([fields[p] or None if p < len(fields) else None for p in places(header)])
        values = [pa.array(column, pa.string()) for column in zip(*rows)] or [pa.array([], pa.string())] * len(columns)
        yield pa.record_batch([batch["path"], batch["record_no"], *values], ["path", "record_no", *columns])


def read_known_csv(lines: DataFrame, folder: str, entity: str) -> DataFrame:
    """Exports of one entity as text, one row for each data record: ``path``, ``record_no`` from 1, and the staging columns.

    Columns are found by the header of each file, so their order doesn't matter.
    Labels without a column are left out; missing columns and empty fields are null.
    Wholly empty records of criteria are dropped.
    """
    ship_package(lines.sparkSession)
    columns = staging_columns(folder, entity)
    found = records(lines)
    headers = found.where("record_no = 0").select("path", F.col("record").alias("header"))
    schema = "path string, record_no int, " + ", ".join(f"`{c}` string" for c in columns)
    rows = found.where("record_no > 0").join(headers, "path").select("path", "record_no", "record", "header")
    parsed = rows.mapInArrow(lambda batches: _parse(batches, folder, entity, columns), schema)
    return drop_empty_rows(parsed, columns) if entity == "criteria" else parsed
