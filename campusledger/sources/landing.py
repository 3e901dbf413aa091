"""Reading the landing tables.

Landing tables hold every export row as text, exactly as exported, with four
lineage columns: ``load_date``, ``source_file``, ``file_mtime`` and ``line_no``.

Jobs name their input by a folder of ``<name>.parquet`` tables, or by
:class:`StoredTables`, with which a warehouse run shows them the layers that it has
stored so far. A job marked with :func:`stored_as` then reads its result back
instead of computing it, and so do all jobs that build on it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from campusledger.operators.dedup import SOURCE_ORDER
from campusledger.sources.store import TableStore

BACHELOR_TABLES = ("bak_applications", "bak_scores", "bak_contracts", "bak_criteria")
MASTER_TABLES = ("mag_contracts", "mag_schedules", "mag_payments", "mag_criteria", "mag_plan")


@dataclass(frozen=True)
class Computed:
    """Tables that a job has computed for the jobs it calls, and the store of the others, if any."""

    tables: dict[str, DataFrame]
    store: TableStore | None = None

    def read(self, table: str) -> DataFrame:
        return self.tables[table] if table in self.tables or self.store is None else self.store.read(table)


@dataclass(frozen=True)
class StoredTables:
    """A folder of tables, and the committed tables of a store that jobs may read.

    ``visible`` names those of finished layers. With ``landing`` the stored staging
    rows come on top of the folder's landing tables; without, they stand in for them,
    and are the only load so far, so that typed tables hold every state there was.
    """

    base: str
    store: TableStore | Computed
    visible: frozenset[str] = frozenset()
    landing: bool = True


def read_table(spark: SparkSession, tables_dir: str | StoredTables, name: str) -> DataFrame:
    """One table stored as ``<tables_dir>/<name>.parquet``, or among the stored ones."""
    if not isinstance(tables_dir, StoredTables):
        return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    if name not in tables_dir.visible:
        return read_table(spark, tables_dir.base, name)
    stored = tables_dir.store.read(name)
    return read_table(spark, tables_dir.base, name).unionByName(stored) if tables_dir.landing else stored


def stored_as(table: str, lineage: bool = False, only_load: bool = False) -> Callable:
    """Mark a job ``(spark, tables_dir)`` whose result a run may have stored as ``table``.

    With ``lineage`` the table has the lineage columns, which the job returns on
    request. With ``only_load`` it replaces the job only where nothing was loaded before.
    """

    def mark(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def read_or_compute(spark: SparkSession, tables_dir: str | StoredTables, *args, **options) -> DataFrame:
            stored = isinstance(tables_dir, StoredTables) and table in tables_dir.visible
            if not stored or (only_load and tables_dir.landing):
                return job(spark, tables_dir, *args, **options)
            rows = tables_dir.store.read(table)
            return rows.drop(*SOURCE_ORDER) if lineage and not options.get("with_lineage") else rows

        return read_or_compute

    return mark
