"""Token-id files: canonical Huffman codes of limited length, decoded in independent blocks.

A token file set is a folder with two Parquet tables. ``code`` holds one row: the
longest code and each id's code length, from which the canonical codes follow.
``blocks`` holds about 260,000 ids a row: the ids of whole documents as one bit
stream, the bit offset of every 256th id, the documents' ids and lengths, and the
number of ids in all blocks before. A reader needs the code and one block only,
and decodes all of a block's stretches between offsets side by side.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusledger.llm.tokens import encoder
from campusledger.session import ship_package

LONGEST_CODE = 16
BLOCK_TOKENS = 1 << 18
STRETCH = 256

_BLOCKS = "start bigint, doc_ids array<bigint>, lengths array<int>, offsets binary, payload binary"
_TOKENS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Length of each id's code (0: id not used) of the shortest prefix code with no code over ``longest`` bits.

    Package-merge: each level pairs up the cheapest entries of the one below and
    adds the ids again; an id's code is as long as the number of levels in which
    the cheapest 2n - 2 entries of the top level use it.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of more than {longest} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    level, is_id = weights, [np.ones(len(used), bool)]
    for _ in range(longest - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        level = np.concatenate([weights, pairs])
        order = np.argsort(level, kind="stable")
        level = level[order]
        is_id.append(order < len(used))
    entries = 2 * len(used) - 2
    for ids in reversed(is_id):
        n = int(ids[:entries].sum())
        lengths[used[:n]] += 1
        entries = 2 * (entries - n)
    return lengths


class HuffmanCode:
    """Canonical codes for given lengths: shorter codes first, equal lengths by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.longest = max(1, int(lengths.max(initial=1)))
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        spans = 1 << (self.longest - self.lengths[ids])  # entries of the decoding table that start with the code
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[ids] = (np.cumsum(spans) - spans) >> (self.longest - self.lengths[ids])
        self.table = np.zeros(1 << self.longest, np.uint32)
        self.table[: spans.sum()] = np.repeat(ids, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bit stream of ``ids``, and the bit offset of every STRETCH-th id."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = ends - lengths
        # each code stands in the 64 bits from the 32-bit word in which it starts
        values = self.codes[ids] << (64 - lengths - (at & 31)).astype(np.uint64)
        words, first = np.unique(at >> 5, return_index=True)
        sums = np.bitwise_or.reduceat(values, first) if len(ids) else values
        stream = np.zeros((int(ends[-1]) >> 5) + 2 if len(ids) else 0, np.uint32)
        stream[words] = sums >> np.uint64(32)
        stream[words + 1] |= (sums & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        return stream.astype(">u4").tobytes(), at[::STRETCH].astype("<u4").tobytes()

    def decode(self, payload: bytes, offsets: bytes, n: int) -> np.ndarray:
        """The first ``n`` ids of a stream."""
        at = np.frombuffer(offsets, "<u4").astype(np.int64)
        stream = np.frombuffer(payload, ">u4").astype(np.uint64)
        stream = np.concatenate([stream, np.zeros(STRETCH * self.longest // 32 + 2, np.uint64)])
        pairs = (stream[:-1] << np.uint64(32)) | stream[1:]
        out = np.empty((STRETCH, len(at)), np.uint32)
        for row in out:
            window = pairs[at >> 5] >> (64 - self.longest - (at & 31)).astype(np.uint64)
            row[:] = self.table[window & np.uint64((1 << self.longest) - 1)]
            at += self.lengths[row]
        return out.T.reshape(-1)[:n]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every whole text, append ``end_id``, and write the ids in ascending order of document id.

    Null texts count as empty, so every document has at least the end id. Null
    document ids come first. Columns other than the two named are not read.

    Texts are tokenized before the one shuffle, which so moves two bytes per id.
    Counting the ids and writing the blocks are two jobs over that same shuffle.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    ship_package(spark)
    size = max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(docs.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.2 / n)) if n > 1 else np.array([])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file).encode, np.array([end_id], kind).tobytes()
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                ids, texts = batch.slice(k, 500).columns
                part = np.searchsorted(bounds, ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False), "right")
                coded = [np.frombuffer(encode(x or ""), "<u4").astype(kind).tobytes() + end for x in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), ids, pa.array(coded, pa.binary())], ["part", "doc_id", "ids"])

    rows = (
        docs.mapInArrow(tokenize, "part int, doc_id bigint, ids binary")
        .repartitionById(len(bounds) + 1, "part")
        .sortWithinPartitions("doc_id")
        .select("doc_id", "ids")
        .rdd  # keeps its shuffle files for both jobs below
    )

    def groups(rows) -> Iterator[tuple[list, list, np.ndarray]]:
        """Whole documents until they fill a block."""
        docs, parts, n = [], [], 0
        for doc_id, ids in rows:
            docs.append(doc_id)
            parts.append(np.frombuffer(ids, kind))
            n += len(parts[-1])
            if n >= BLOCK_TOKENS:
                yield docs, [len(x) for x in parts], np.concatenate(parts)
                docs, parts, n = [], [], 0
        if docs:
            yield docs, [len(x) for x in parts], np.concatenate(parts)

    def count(index: int, rows) -> Iterator[tuple[np.ndarray, dict[int, int]]]:
        counts = np.zeros(size, np.int64)
        for _, _, ids in groups(rows):
            counts += np.bincount(ids, minlength=size)
        yield counts, {index: int(counts.sum())}

    merge = lambda a, b: (a[0] + b[0], a[1] | b[1])
    counts, totals = rows.mapPartitionsWithIndex(count).treeAggregate((np.zeros(size, np.int64), {}), merge, merge)
    lengths = code_lengths(counts, max(LONGEST_CODE, size.bit_length()))
    before, start = {}, 0
    for index in sorted(totals):
        before[index], start = start, start + totals[index]

    def blocks(index: int, rows) -> Iterator[tuple]:
        code, start = HuffmanCode(lengths), before[index]
        for docs, sizes, ids in groups(rows):
            payload, offsets = code.encode(ids)
            yield start, docs, sizes, offsets, payload
            start += len(ids)

    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(os.path.join(path, "code"))
    spark.createDataFrame(rows.mapPartitionsWithIndex(blocks), _BLOCKS, verifySchema=False).write.parquet(os.path.join(path, "blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: its id, the ids of all documents before it, its length and its ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    lengths = bytes(spark.read.parquet(os.path.join(path, "code")).first()[0])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(np.frombuffer(lengths, np.uint8))
        for batch in batches:
            for k in range(batch.num_rows):
                block = batch.slice(k, 1).to_pylist()[0]
                ends = np.cumsum(block["lengths"])
                begins = ends - block["lengths"]
                ids = code.decode(block["payload"], block["offsets"], int(ends[-1])).astype("<u4", copy=False)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block["doc_ids"], pa.int64()),
                        pa.array(begins + block["start"], pa.int64()),
                        pa.array(block["lengths"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return spark.read.parquet(os.path.join(path, "blocks")).mapInArrow(decode, _TOKENS)
