"""Byte-level text helpers shared by the operators of this package.

Texts travel to Python tasks as UTF-8 bytes. In UTF-8 every byte of a
non-ASCII character is 0x80 or above, so folding case and finding words work
on bytes with one table lookup per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A-Z become a-z; letters, digits and non-ASCII bytes stay; all other bytes become spaces.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: A-Z become a-z, nothing else changes.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fold_words(text: bytes) -> bytes:
    """The words of a text (runs of letters, digits and non-ASCII characters), lower-cased, one space between."""
    return b" ".join(text.translate(FOLD).split())


def pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20, max_rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of about ``max_bytes`` of text and ``max_rows``; a longer text is a piece alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, min(start + max_rows, int(np.searchsorted(ends, base + max_bytes, side="right"))))
            yield batch.slice(start, stop - start)
            start = stop


def word_lists(text: bytes, max_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``fold_words`` in order, in lists of about ``max_bytes`` of text, so that long texts take little memory."""
    folded, start = text.translate(FOLD), 0
    while start < len(folded):
        stop = folded.find(b" ", start + max_bytes)
        stop = len(folded) if stop < 0 else stop
        yield folded[start:stop].split()
        start = stop
