"""From raw documents to packed training sequences.

Each stage takes the session, all rows that the stage before kept, and the folder
of tables, and returns a DataFrame. All but the last return the columns of
``documents``. Between two stages the rows are written and read again, so a lost
executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusledger.llm import exact_dedup, near_dup, packing, quality, queries
from campusledger.session import stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _marked(docs: DataFrame, mark: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The documents that meet a condition on columns that ``mark`` adds.

    Their own columns keep their values, also under names that ``mark`` uses.
    """
    own = {c: f"own_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    return mark(docs.withColumnsRenamed(own)).where(condition).select(*(F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model, fitted on the folder's labels, scores below 0.7."""
    model = queries.quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _marked(docs, lambda rows: quality.score_quality(rows, model), f"score >= {queries.GOOD}")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts keep the one with the smallest id."""
    return _marked(docs, exact_dedup.mark_copies, "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, similar by 0.8 or more, keep the document with the smallest id."""
    dropped = stored(near_dup.mark_near_copies(docs, percent=80).where("not kept").select("doc_id"), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens, a row for each piece with its ids."""
    return packing.pack(docs, queries.vocabulary("byte_bpe_50k.json"), capacity=1024)


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
