"""Keeping the typed master receipts table current from a stream of landing rows.

Landing rows of the receipts export arrive as a stream, possibly late within
their load day. Every row upserts its payment: the row that is last in source
order ``(load_date, file_mtime, source_file, line_no)`` wins and overwrites all
columns, NULLs included.

Each micro-batch writes the newest row of every payment it holds into its own
``batch=<id>`` folder of a change log, and rows without a usable payment id go
to a reject folder the same way. A re-run micro-batch overwrites its own folder
and a late or replayed row cannot move a payment backwards (the source order
decides), so restarts and replays give the same table. :func:`current_receipts`
reads the table: the newest change per payment id. The stream itself keeps no
rows between batches, so a batch costs what its own rows do, however many
payments there are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusledger.operators.dedup import SOURCE_ORDER, order_struct
from campusledger.plans.master import type_payments

RECEIPT_COLUMNS = (
    "payment_id", "payment_amount", "payment_date", "applicant_code", "contract_code", "deletion_mark", "load_date",
)
LANDING_SCHEMA = (
    "payment_id string, deletion_mark string, payment_date_upload string, payment_amount string, "
    "contract_code_ref string, payment_name string, specialization_payment string, applicant_code string, "
    "has_security_payment string, applicant_name string, payment_date string, payment_comments string, "
    "payment_type string, payment_responsible string, load_date date, source_file string, "
    "file_mtime timestamp_ntz, line_no int"
)


def landing_stream(spark: SparkSession, landing_dir: str, bytes_per_batch: int = 1 << 28) -> DataFrame:
    """Receipt landing files (Parquet) in a folder, read as a stream in arrival order, however many small files there are."""
    return spark.readStream.schema(LANDING_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch).parquet(landing_dir)


def start_receipt_upserts(
    landing: DataFrame, table_dir: str, rejects_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start upserting typed receipts from a stream of landing rows."""
    order = order_struct(SOURCE_ORDER)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rejected = batch.where(F.col("payment_id").isNull())
        rejected.write.mode("overwrite").parquet(os.path.join(rejects_dir, f"batch={batch_id}"))
        newest = batch.where(F.col("payment_id").isNotNull()).groupBy("payment_id").agg(
            F.max_by(F.struct(*RECEIPT_COLUMNS[1:]), order).alias("_row"), F.max(order).alias("_order")
        )
        changes = newest.select("payment_id", "_row.*", "_order")
        changes.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch={batch_id}"))

    writer = type_payments(landing).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_receipts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The receipts table: the newest change per payment id."""
    log = spark.read.parquet(table_dir)
    latest = log.groupBy("payment_id").agg(F.max_by(F.struct(*RECEIPT_COLUMNS[1:]), "_order").alias("_row"))
    return latest.select("payment_id", "_row.*")


def rejected_receipts(spark: SparkSession, rejects_dir: str) -> DataFrame:
    """Landing rows whose payment id could not be read."""
    return spark.read.parquet(rejects_dir)
