"""Packing of tokenized documents into training sequences of a fixed length.

Sum-of-squares online packing: an array counts the partly filled sequences at
every fill level. Each piece goes where the sum of the squared counts becomes
smallest, which keeps fill levels varied, so that later pieces find a fitting gap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cuvee.llm.encoding import encoder

WINDOW = 1024
END_ID = 0
# Pieces returned together, of up to 4 KB each.
BATCH = 500
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class Levels:
    """The partly filled sequences, by fill level."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, dtype=np.int64)
        self.open: dict[int, list[list]] = {}

    def place(self, length: int) -> int:
        """The level (0: a new sequence) that a piece should go on top of."""
        fits = self.window - length + 1
        after = 2 * self.counts[length:] + 1
        after[-1] = 0  # a full sequence is no longer partly filled
        change = after[:fits].copy()
        change[1:] += np.where(self.counts[1:fits] > 0, 1 - 2 * self.counts[1:fits], 1 << 40)
        return fits - 1 - int(np.argmin(change[::-1]))

    def add(self, piece: tuple) -> list | None:
        """Place a piece; returns the sequence if that fills it."""
        length = len(piece[2]) // 4
        level = self.place(length)
        sequence = []
        if level:
            self.counts[level] -= 1
            sequence = self.open[level].pop()
        sequence.append(piece)
        if level + length == self.window:
            return sequence
        self.counts[level + length] += 1
        self.open.setdefault(level + length, []).append(sequence)
        return None

    def rest(self) -> Iterator[list]:
        """The sequences left partly filled, cut and joined so that only the last one needs padding."""
        sequence, filled = [], 0
        for level in sorted(self.open, reverse=True):
            for doc, start, ids, total in (piece for s in self.open[level] for piece in s):
                while ids:
                    room = 4 * (self.window - filled)
                    sequence.append((doc, start, ids[:room], total))
                    filled += len(ids[:room]) // 4
                    start, ids = start + room // 4, ids[room:]
                    if filled == self.window:
                        yield sequence
                        sequence, filled = [], 0
        if sequence:
            yield sequence


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID, memory: float = 1) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``window`` ids.

    A document is the ids of its text and then ``end_id``; a null text has only the
    latter. Returns one row per piece: doc_id, start in the document, length, ids
    (unsigned, 32 bits, little-endian), doc_tokens, sequence_id, and offset in the
    sequence. Every task packs the rows it reads with levels of its own, so nothing
    is shuffled and each task leaves one sequence to pad at most. Repeated rows are
    packed as often as they occur. With a ``memory`` under 1 the encoder of each
    worker takes that share of its usual memory, and more time; the ids are the same.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = Levels(window)
        number = TaskContext.get().partitionId() << 33
        end = np.array([end_id], dtype="<u4").tobytes()
        rows: list[tuple] = []

        def put(sequence: list) -> None:
            nonlocal number
            offset = 0
            for doc, start, ids, total in sequence:
                rows.append((doc, start, len(ids) // 4, ids, total, number, offset))
                offset += len(ids) // 4
            number += 1

        def taken() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                               [c.split()[0] for c in PIECES.split(", ")])
            rows.clear()
            return batch

        with encoder(tokenizer, spaced=True, memory=memory) as words:
            for doc, ids in ((doc, ids) for batch in batches for doc, ids in zip(batch[0].to_pylist(), words.encode(batch[1]))):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = (doc, start, ids[4 * start:4 * (start + window)], total)
                    if full := [piece] if len(piece[2]) == 4 * window else levels.add(piece):
                        put(full)
                if len(rows) >= BATCH:
                    yield taken()
        for sequence in levels.rest():
            put(sequence)
        yield taken()

    return docs.select("doc_id", "text").mapInArrow(packed, PIECES)
