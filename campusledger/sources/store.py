"""Stored tables that change all at once or not at all.

A store is a folder with a folder for each table. Every write goes to a new
sub-folder, ``run=<id>``, and is never changed afterwards. What counts is the log,
a small Parquet table: a commit adds one file to it, naming the parts of all the
tables that its writes replace or extend. A job that dies before that file is
there has changed nothing, and readers never see half of a run.

Parts are the partitions of a table, such as one report date or the current
versions of one bucket of keys. Reading goes through partition filters, so files
of replaced parts, and of parts that a query leaves out, are not opened. One job
at a time may commit to a store. Nothing is deleted: old runs stay on disk.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from campusledger.session import path_exists

LOG_SCHEMA = (
    "version bigint, table string, run string, parts array<array<string>>, replaces boolean, by array<string>, "
    "schema string, rows bigint, seconds double"
)

Part = tuple[object, ...]
WHOLE: tuple[Part, ...] = ((),)


@dataclass(frozen=True)
class Written:
    """A finished write that no reader sees before it is committed."""

    table: str
    run: str
    path: str
    by: tuple[str, ...]
    schema: StructType
    replaced: tuple[Part, ...]
    extended: tuple[Part, ...]
    rows: int
    seconds: float


class TableStore:
    """The committed tables below ``root``, as they were when the store was opened plus its own commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._log_path = os.path.join(root, "log")
        log = []
        if path_exists(spark, self._log_path):
            log = spark.read.schema(LOG_SCHEMA).parquet(self._log_path).orderBy("version", F.desc("replaces")).collect()
        self._version = 0
        self._live: dict[str, dict[tuple[str, ...], list[str]]] = {}
        self._form: dict[str, tuple[tuple[str, ...], StructType]] = {}
        for row in log:
            self._apply(row)

    def _apply(self, row) -> None:
        self._version = row["version"]
        live = self._live.setdefault(row["table"], {})
        self._form[row["table"]] = tuple(row["by"]), StructType.fromJson(json.loads(row["schema"]))
        for part in map(tuple, row["parts"]):
            live[part] = [row["run"]] if row["replaces"] else [*live.get(part, []), row["run"]]

    def __contains__(self, table: str) -> bool:
        return table in self._live

    def write(
        self, table: str, rows: DataFrame, by: Sequence[str] = (), replaced: Iterable[Part] = (), extended: Iterable[Part] = ()
    ) -> Written:
        """Write ``rows`` to a new run of a table, partitioned ``by`` columns.

        Once committed, they take the place of the ``replaced`` parts and add to the
        ``extended`` ones; a part is given by its values of ``by``. Without either the
        whole table is replaced. Rows outside the parts named stay invisible. A table
        has no column ``run`` of its own.
        """
        replaced, extended = tuple(replaced), tuple(extended)
        if not replaced and not extended:
            if by:
                raise ValueError("name the parts of a partitioned table")
            replaced = WHOLE
        run, counted, started = uuid.uuid4().hex, Observation(), time.monotonic()
        path = os.path.join(self.root, table, f"run={run}")
        rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.partitionBy(*by).parquet(path)
        seconds = time.monotonic() - started
        return Written(table, run, path, tuple(by), rows.schema, replaced, extended, counted.get["rows"], seconds)

    def read_written(self, written: Written) -> DataFrame:
        """The rows of one write, committed or not."""
        return self.spark.read.schema(written.schema).parquet(written.path)

    def commit(self, *writes: Written) -> None:
        """Make all the writes visible together."""
        rows, text = [], lambda parts: [[_text(v) for v in part] for part in parts]
        for w in writes:
            for parts, replaces in ((w.replaced, True), (w.extended, False)):
                if parts:
                    form = [list(w.by), w.schema.json()]
                    rows.append((self._version + 1, w.table, w.run, text(parts), replaces, *form, w.rows, w.seconds))
        added = self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)  # one file: there or not
        added.write.mode("append").parquet(self._log_path)
        names = added.columns
        for row in rows:
            self._apply(dict(zip(names, row)))

    def read(self, table: str) -> DataFrame:
        """The committed rows of a table."""
        by, schema = self._form[table]
        runs: dict[tuple[str, ...], list[tuple[str, ...]]] = {}
        for part, found in self._live[table].items():
            runs.setdefault(tuple(found), []).append(part)
        seen = [F.col("run").isin(*found) & _in_parts(by, schema, parts) for found, parts in runs.items()]
        stored = self.spark.read.schema(StructType([*schema.fields, StructField("run", StringType())]))
        return stored.parquet(os.path.join(self.root, table)).where(reduce(or_, seen)).select(*schema.names)


def _text(value: object) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value)


def _in_parts(by: Sequence[str], schema: StructType, parts: Sequence[tuple[str, ...]]) -> Column:
    if not by:
        return F.lit(True)
    value = lambda name, text: F.lit(text).cast(schema[name].dataType)
    if len(by) == 1:
        return F.col(by[0]).isin(*(value(by[0], text) for (text,) in parts))
    *outer, last = by
    groups: dict[tuple[str, ...], list[str]] = {}
    for part in parts:
        groups.setdefault(part[:-1], []).append(part[-1])
    return reduce(or_, (
        reduce(and_, (F.col(c) == value(c, text) for c, text in zip(outer, group)), F.col(last).isin(*(value(last, t) for t in texts)))
        for group, texts in groups.items()
    ))
