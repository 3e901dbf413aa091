"""Byte-level BPE with the tiktoken library: whole texts to ids, and ids back to the exact bytes."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusledger.llm.tokens import SPLIT_PATTERN
from campusledger.session import ship_package

#: Characters that are encoded in one call.
LONG_TEXT = 1 << 16

#: A letter, digit or sign before one space and a letter: there one match ends and the next begins.
_SAFE = regex.compile(r"(?<=[!-~]) (?=[A-Za-z])")

#: White space so long that the split pattern would overflow the library's stack. It is one match, but for its last
#: character where text follows.
_BLANK = regex.compile(r"\p{White_Space}{65536,}")


@lru_cache(maxsize=2)
def encoding(rank_file: str):
    """The tiktoken encoding of a local rank file, loaded once per worker."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def stretches(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """Cut a long text where cutting changes no match of the split pattern; without such a place it stays whole."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(bpe, text: str) -> list[int]:
    """The ids of a whole text, part by part."""
    ids, start = [], 0
    for blank in _BLANK.finditer(text):
        end = blank.end() - (blank.end() < len(text))
        for part in stretches(text[start : blank.start()]):
            ids += bpe.encode_ordinary(part)
        ids += bpe._encode_single_piece(text[blank.start() : end])
        start = end
    for part in stretches(text[start:]):
        ids += bpe.encode_ordinary(part)
    return ids


def encode_texts(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``ids`` of the whole text, and ``decoded``, the bytes that the ids stand for.

    Null texts count as empty and have no ids. Special tokens' strings are
    ordinary text. Half a surrogate pair, which UTF-8 cannot hold, never comes
    from a Spark string. Other columns are not read.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(rank_file)
        for batch in batches:
            for k in range(0, batch.num_rows, 250):
                names, texts = batch.slice(k, 250).columns
                ids = [encode_text(bpe, x or "") for x in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array(ids, pa.list_(pa.int32())), pa.array(map(bpe.decode_bytes, ids), pa.binary())],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column)).mapInArrow(
        encode, "doc_id bigint, ids array<int>, decoded binary"
    )
