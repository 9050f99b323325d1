"""Harmonic packing of tokenised documents into fixed-length training sequences.

A piece of length l belongs to class k = capacity // l, and k pieces of class
k always fit into one sequence. Every task therefore fills its sequences by
counting pieces per class, without seeing other tasks and without a shuffle.

Documents are cut so that the classes waste almost nothing: first whole
sequences, then halves, quarters and so on down to ``min_cut`` tokens, which
fill their classes exactly, and one rest below ``min_cut``. The pieces left in
a task's unfinished sequences (fewer than one sequence per class) are laid end
to end and cut at the capacity; what remains at the very end is cut into
powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.text import pieces
from jobsight.llm.tokens import TextEncoder, broadcast_tokenizer

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def cut_lengths(tokens: int, capacity: int = 1024, min_cut: int = 64) -> list[int]:
    """Piece lengths of a document: whole sequences, then halves down to ``min_cut``, then the rest."""
    lengths = [capacity] * (tokens // capacity)
    rest, size = tokens % capacity, capacity // 2
    while size >= min_cut:
        if rest >= size:
            lengths.append(size)
            rest -= size
        size //= 2
    return lengths + [rest] * (rest > 0)


class _Packer:
    """Sequences of one task. A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, first_sequence: int, capacity: int):
        self.next_sequence, self.capacity = first_sequence, capacity
        self.unfinished: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, piece: tuple) -> None:
        per_sequence = self.capacity // len(piece[2])
        waiting = self.unfinished.setdefault(per_sequence, [])
        waiting.append(piece)
        if len(waiting) == per_sequence:
            self._write(self.unfinished.pop(per_sequence))

    def _write(self, sequence: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in sequence:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.next_sequence, offset))
            offset += len(ids)
        self.next_sequence += 1

    def finish(self) -> None:
        """Lay the waiting pieces end to end and cut them at the capacity, at last at powers of two."""
        waiting = [p for k in sorted(self.unfinished) for p in self.unfinished[k]]
        left = sum(len(p[2]) for p in waiting)
        sequence, room = [], min(self.capacity, 1 << max(0, left.bit_length() - 1))
        while waiting:
            doc_id, start, ids, doc_tokens = waiting.pop(0)
            sequence.append((doc_id, start, ids[:room], doc_tokens))
            if len(ids) > room:
                waiting.insert(0, (doc_id, start + room, ids[room:], doc_tokens))
            taken = min(room, len(ids))
            room, left = room - taken, left - taken
            if room == 0:
                self._write(sequence)
                sequence, room = [], min(self.capacity, 1 << max(0, left.bit_length() - 1))
        self.unfinished = {}

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024, end_id: int = 0, min_cut: int = 64
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack every token into sequences of at most ``capacity`` tokens.

    One row per piece: its document, start within the document's ids, length,
    the ids as little-endian unsigned 32-bit integers, the document's number
    of ids, its sequence and its offset there. ``end_id`` closes every document.

    A null or empty text is a document of ``end_id`` alone. Repeated rows and
    null ids are packed like any other row. An empty table gives no rows.
    Only doc_id and text are read; other columns do not matter.
    """
    if capacity & (capacity - 1) or min_cut & (min_cut - 1) or not 0 < min_cut <= capacity:
        raise ValueError("capacity and min_cut must be powers of two, min_cut the smaller")
    files = broadcast_tokenizer(docs.sparkSession, tokenizer_dir)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        packer = _Packer(TaskContext.get().partitionId() << 33, capacity)
        for batch in pieces(batches, "text"):
            encoder = encoder or TextEncoder(*files.value)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*encoder.encode(text), end_id], "<u4")
                start = 0
                for length in cut_lengths(len(ids), capacity, min_cut):
                    packer.add((doc_id, start, ids[start : start + length], len(ids)))
                    start += length
            yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECE_SCHEMA)


def describe_pieces(packed: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
