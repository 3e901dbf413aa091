"""Continuous ingestion of the drop folder.

Files arrive in the drop folder over the day. The job reads the folder as a
stream of file rows (``binaryFile`` columns), parses each new file into
canonical long-format cells inside the tasks, and writes every micro-batch to
its own ``batch=<id>`` folder of the cell output and of the error side output.

Exactly once, across stops and restarts:

* progress (which source files were consumed) lives in the checkpoint, so a
  restart resumes after the last committed micro-batch;
* a micro-batch that was running when the job stopped is re-run with the same
  id and the same input, and overwrites its own folder, so a half-written batch
  never leaves duplicates;
* a file delivered twice (same path and modification time) is dropped by a
  streaming de-duplication whose state holds one small row per file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusledger.sources import dropfolder

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
LISTING_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"


def drop_folder_stream(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """The live drop folder as a stream of newly arrived files (oldest first)."""
    return dropfolder.as_listing(
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
    )


def listing_stream(spark: SparkSession, listing_dir: str, bytes_per_batch: int = 1 << 28) -> DataFrame:
    """A folder of Parquet listing files (``binaryFile`` columns) read as a stream, however many small files there are."""
    return spark.readStream.schema(LISTING_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch).parquet(listing_dir)


def start_folder_ingest(
    files: DataFrame, cells_dir: str, errors_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start parsing a stream of files into ``cells_dir``; unreadable files go to ``errors_dir``."""
    unique_files = files.select("path", "modification_time", "content").dropDuplicates(["path", "modification_time"])
    parsed = dropfolder.parse_files(unique_files, kinds=["cell", "status"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            cells = batch.where(F.col("kind") == "cell").select(*dropfolder.CELL_COLUMNS)
            cells.write.mode("overwrite").parquet(os.path.join(cells_dir, f"batch={batch_id}"))
            errors = batch.where((F.col("kind") == "status") & F.col("error").isNotNull()).select(
                "path", "folder", "entity", "error"
            )
            errors.write.mode("overwrite").parquet(os.path.join(errors_dir, f"batch={batch_id}"))
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_cells(spark: SparkSession, cells_dir: str) -> DataFrame:
    """All cells written so far by the ingestion stream."""
    return spark.read.parquet(cells_dir).select(*dropfolder.CELL_COLUMNS)


def ingestion_errors(spark: SparkSession, errors_dir: str) -> DataFrame:
    """Unreadable files reported so far by the ingestion stream."""
    return spark.read.parquet(errors_dir).select("path", "folder", "entity", "error")
