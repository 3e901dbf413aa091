"""Each operator over a folder of tables, with digests in place of long values.

Every function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet``, ``labels.parquet`` and
``benchmark.parquet``, and but for the search returns one row for each row of its table. Vocabulary files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusledger.llm import (
    bpe,
    exact_dedup,
    lexical_search,
    mixing,
    near_dup,
    packing,
    quality,
    sharding,
    token_files,
    url_filter,
    vector_join,
    warc,
)
from campusledger.session import scratch_path

SHARDS = 8
GOOD = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as Huffman-coded files, and read those back."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    pieces = packing.pack(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), capacity=1024)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find all vectors with a cosine of at least 0.9, and the groups that they form."""
    return vector_join.link_vectors(_table(spark, folder, "embeddings"), cosine=0.9)


def held_out(doc_id: str = "doc_id"):
    """A quarter of all documents, by a hash of the id, that no quality model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.RuleModel:
    return quality.fit_rules(docs, labels.where(~held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model fitted on labels that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(docs, _table(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, and list the records read back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"urn:page:(-?\d+)", 1).cast("bigint")
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        *("payload_bytes", "payload_digest", "record_type"),
        page("refers_to").alias("refers_to"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all texts with the multilingual ranks, and decode them again."""
    docs = bpe.encode_texts(_table(spark, folder, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents whose texts are equal but for white space."""
    docs = exact_dedup.mark_copies(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards by their id."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 85 % of their five-word shingles."""
    return near_dup.mark_near_copies(_table(spark, folder, "documents"), percent=85)


def found_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=10)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources by the weights 3, 1 and 2 in turn, to one and a half times the words there are."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
