"""Harmonic packing of documents into training sequences of a fixed capacity.

A piece between capacity/(k+1) and capacity/k tokens long belongs to class k, and
k pieces of class k fill one sequence. Documents are cut so that their pieces lie
just under such a fraction, which leaves next to no padding. Each task fills its
own sequences, so nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusledger.llm.tokens import encoder
from campusledger.session import ship_package

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def harmonic_cuts(capacity: int, smallest: int = 32, padding: float = 1 / 64) -> list[list[int]]:
    """For each length up to ``capacity``, the lengths of the pieces to cut.

    A length stays whole if sequences of its class are padded by at most that
    share, or if it is under twice ``smallest``; no other piece is shorter than
    ``smallest``. Else the largest fraction of the capacity that leaves a long
    enough rest is cut off first.
    """
    cuts: list[list[int]] = [[]]
    for length in range(1, capacity + 1):
        if length < 2 * smallest or capacity % length <= padding * capacity:
            cuts.append([length])
            continue
        k = capacity // length + 1
        while 0 < length - capacity // k < smallest:
            k += 1
        cuts.append([capacity // k, *cuts[length - capacity // k]])
    return cuts


def _fill(pieces: list[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Sequences for what is left of all classes: full ones, then one for each power of two in the rest."""
    total = sum(len(p[2]) for p in pieces)
    rest = total % capacity
    sizes = [capacity] * (total // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    queue = iter(pieces)
    doc = start = ids = tokens = None
    for size in sizes:
        sequence = []
        while size:
            if ids is None or not len(ids):
                doc, start, ids, tokens = next(queue)
            sequence.append((doc, start, ids[:size], tokens))
            n = len(sequence[-1][2])
            start, ids, size = start + n, ids[n:], size - n
        yield sequence


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and its ids.

    Every text, null ones as empty, is encoded whole and ends with ``end_id``;
    each id lies in exactly one piece. ``offset`` is the piece's place in
    ``sequence_id``, without gaps from 0. ``ids`` holds little-endian unsigned
    32-bit integers. A sequence is padded to the capacity, or not at all if it is
    a power of two long. Other columns of ``docs`` are not read.

    A task keeps at most k - 1 waiting pieces of each class k. What then waits is
    joined and cut anew at the end of the task.
    """
    ship_package(docs.sparkSession)
    cuts = harmonic_cuts(capacity)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file).encode, np.array([end_id], "<u4").tobytes()
        sequence_id = TaskContext.get().partitionId() << 33
        waiting: dict[int, list[tuple]] = defaultdict(list)
        rows: list[tuple] = []

        def place(sequence: list[tuple]) -> None:
            nonlocal sequence_id
            offset = 0
            for doc, start, ids, tokens in sequence:
                rows.append((doc, start, len(ids), tokens, sequence_id, offset, ids.tobytes()))
                offset += len(ids)
            sequence_id += 1

        def taken() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in list(zip(*rows))[:6]] + [pa.array([r[6] for r in rows], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )
            rows.clear()
            return batch

        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                names, texts = batch.slice(k, 500).to_pydict().values()
                for doc, text in zip(names, texts):
                    ids = np.frombuffer(encode(text or "") + end, "<u4")
                    start = 0
                    for length in [capacity] * (len(ids) // capacity) + cuts[len(ids) % capacity]:
                        same = waiting[capacity // length]
                        same.append((doc, start, ids[start : start + length].copy(), len(ids)))
                        start += length
                        if len(same) == capacity // length:
                            place(same)
                            same.clear()
                if rows:
                    yield taken()
        for sequence in _fill([piece for k in sorted(waiting) for piece in waiting[k]], capacity):
            place(sequence)
        if rows:
            yield taken()

    return docs.select(F.col(id_column).cast("bigint"), F.col(text_column)).mapInArrow(fill, PIECES)
