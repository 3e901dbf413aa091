"""Ingestion jobs over the drop folder listing (``drop_files``).

Each job takes the folder holding the tables and reads the drop folder listing
from ``drop_files.parquet``; the same functions in
:mod:`campusledger.sources.dropfolder` accept a live ``binaryFile`` listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusledger.sources import dropfolder, known_csv
from campusledger.sources.landing import read_table


def drop_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "drop_files")


def ingest_route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed export files per (folder, entity), numbered oldest first."""
    return dropfolder.route_files(drop_listing(spark, tables_dir))


def ingest_latest_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest export per master entity (the master fetch reads only these)."""
    return dropfolder.latest_files(drop_listing(spark, tables_dir), "mag")


def conform_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header cell of the routed CSV exports with its canonical column."""
    return dropfolder.conform_headers(drop_listing(spark, tables_dir))


def ingest_csv_sniffed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed CSV exports of unknown encoding and delimiter as long-format cells."""
    return dropfolder.csv_cells(drop_listing(spark, tables_dir))


def ingest_xlsx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First sheets of the routed workbooks as long-format cells."""
    return dropfolder.xlsx_cells(drop_listing(spark, tables_dir))


def ingest_isolate_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load status per routed file; unreadable files carry their error."""
    return dropfolder.file_status(drop_listing(spark, tables_dir))


def ingest_csv_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bachelor contract exports of the known layout as raw rows, every record of every file."""
    files = dropfolder.with_routes(read_table(spark, tables_dir, "export_files"))
    files = files.where((F.col("folder") == "bak") & (F.col("entity") == "contracts") & F.col("path").endswith(".csv"))
    return known_csv.read_known_csv(known_csv.listing_lines(files), "bak", "contracts")


# Reference SQL (DuckDB dialect, tables registered as views by name) stating what
# the routing jobs return; the tests compare the Spark jobs with it.
_ROUTED = """
WITH listed AS (
    SELECT path, modification_time,
           regexp_extract(path, '/([^/]+)/[^/]+$', 1) AS folder,
           lower(regexp_replace(regexp_extract(path, '([^/]+)$', 1), '\\.[^.]*$', '')) AS stem
    FROM drop_files
    WHERE suffix(path, '.csv') OR suffix(path, '.xlsx') OR suffix(path, '.xls')
), routed AS (
    SELECT folder, path, modification_time, CASE
        WHEN folder = 'bak' AND starts_with(stem, 'заявлени') THEN 'applications'
        WHEN folder = 'bak' AND starts_with(stem, 'application') THEN 'applications'
        WHEN folder = 'bak' AND starts_with(stem, 'балл') THEN 'scores'
        WHEN folder = 'bak' AND starts_with(stem, 'ball') THEN 'scores'
        WHEN folder = 'bak' AND starts_with(stem, 'договор') THEN 'contracts'
        WHEN folder = 'bak' AND starts_with(stem, 'dogovor') THEN 'contracts'
        WHEN folder = 'bak' AND starts_with(stem, 'критери') THEN 'criteria'
        WHEN folder = 'bak' AND starts_with(stem, 'kriterii') THEN 'criteria'
        WHEN folder = 'mag' AND starts_with(stem, 'договор') THEN 'contracts'
        WHEN folder = 'mag' AND starts_with(stem, 'dogovor') THEN 'contracts'
        WHEN folder = 'mag' AND starts_with(stem, 'граф') THEN 'payment_schedules'
        WHEN folder = 'mag' AND starts_with(stem, 'grafic') THEN 'payment_schedules'
        WHEN folder = 'mag' AND starts_with(stem, 'квитанц') THEN 'payments'
        WHEN folder = 'mag' AND starts_with(stem, 'kvitanc') THEN 'payments'
        WHEN folder = 'mag' AND starts_with(stem, 'крит') THEN 'criteria'
        WHEN folder = 'mag' AND starts_with(stem, 'crit') THEN 'criteria'
        WHEN folder = 'mag' AND starts_with(stem, 'план') THEN 'admission_plan'
        WHEN folder = 'mag' AND starts_with(stem, 'plan') THEN 'admission_plan'
    END AS entity
    FROM listed
)
"""

ROUTED_FILES_SQL = _ROUTED + """
SELECT folder, entity, path, modification_time,
       CAST(row_number() OVER (PARTITION BY folder, entity ORDER BY modification_time, path) AS INTEGER) AS file_order
FROM routed
WHERE entity IS NOT NULL
"""

NEWEST_FILES_SQL = _ROUTED + """
SELECT entity, arg_max(path, (modification_time, path)) AS path, max(modification_time) AS modification_time
FROM routed
WHERE entity IS NOT NULL AND folder = 'mag'
GROUP BY entity
"""
