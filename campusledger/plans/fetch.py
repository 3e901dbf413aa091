"""Fetch jobs: export files of the drop folder into the staging tables.

Each routed file is parsed into records (see
:mod:`campusledger.sources.dropfolder`) with the columns of its entity's staging
table, stamped with the same lineage the landing tables carry:
``load_date`` (the file's modification day), ``source_file`` (its name),
``file_mtime`` and ``line_no`` (the data record number).

* Bachelor: every routed file is loaded, oldest first; a key already staged is
  not inserted again, so the first row per key wins.
* Master: only the newest file per entity is loaded, insert-if-absent by key.

"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusledger.operators.dedup import insert_if_absent
from campusledger.session import stored
from campusledger.sources import dropfolder
from campusledger.sources.headers import LANDING_TABLES, STAGING_KEYS, staging_columns
from campusledger.sources.landing import read_table

FETCH_SUMMARY_COLUMNS = ["entity", "table_name", "source_file", "load_date", "rows_read", "rows_staged"]


def _keys(folder: str, entity: str) -> list[str]:
    key = STAGING_KEYS[folder][entity]
    return list(key) if isinstance(key, tuple) else [key]


def staging_rows(records: DataFrame, folder: str, entity: str, load_date: str | None = None) -> DataFrame:
    """Rows of one entity's staging table from parsed records, loaded on the file's day unless another is given."""
    return records.where(F.col("entity") == entity).select(
        *(F.col("values")[at].alias(c) for at, c in enumerate(staging_columns(folder, entity))),
        (F.lit(load_date).cast("date") if load_date else F.to_date("modification_time")).alias("load_date"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("source_file"),
        F.col("modification_time").alias("file_mtime"),
        F.col("record_no").alias("line_no"),
    )


def fetch(files: DataFrame, folder: str, newest_only: bool, load_date: str | None = None) -> dict[str, DataFrame]:
    """Staged rows per landing table name for one folder of the drop folder."""
    routed = dropfolder.with_routes(files).where(F.col("folder") == folder)
    if newest_only:
        newest = dropfolder.latest_files(files, folder).select("path")
        routed = routed.join(newest, "path", "left_semi")
    # every file is parsed once, for all entities
    records = stored(dropfolder.export_records(routed.select("path", "modification_time", "content")), "exports")
    return {
        table: insert_if_absent(staging_rows(records, folder, entity, load_date), _keys(folder, entity))
        for (of, entity), table in LANDING_TABLES.items()
        if of == folder
    }


def _summary(files: DataFrame, folder: str, staged: dict[str, DataFrame]) -> DataFrame:
    """Per readable file: rows read, and rows that entered staging."""
    names = F.create_map(*(F.lit(x) for (of, entity), table in LANDING_TABLES.items() if of == folder for x in (entity, table)))
    days = dropfolder.with_routes(files.select("path", "modification_time")).select("path", F.to_date("modification_time").alias("load_date"))
    read = dropfolder.file_status(files).where((F.col("folder") == folder) & F.col("ok")).join(days, "path").select(
        "entity", names[F.col("entity")].alias("table_name"), F.regexp_extract("path", r"([^/]+)$", 1).alias("source_file"),
        "load_date", F.col("rows").alias("rows_read"),
    )
    counts = [df.groupBy(F.lit(table).alias("table_name"), "source_file").agg(F.count("*").alias("rows_staged")) for table, df in staged.items()]
    found = read.join(reduce(DataFrame.unionByName, counts), ["table_name", "source_file"], "left")
    return found.withColumn("rows_staged", F.coalesce("rows_staged", F.lit(0))).select(*FETCH_SUMMARY_COLUMNS)


def fetch_bak_stg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bachelor fetch: per loaded file, rows read and rows that entered staging."""
    files = read_table(spark, tables_dir, "drop_files")
    return _summary(files, "bak", fetch(files, "bak", newest_only=False))


def fetch_mag_stg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master fetch: newest file per entity, rows read and rows that entered staging."""
    files = read_table(spark, tables_dir, "drop_files")
    newest = dropfolder.latest_files(files, "mag").select("path")
    return _summary(files.join(newest, "path", "left_semi"), "mag", fetch(files, "mag", newest_only=True))
