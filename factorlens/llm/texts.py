"""Texts of an Arrow batch as byte arrays: what the vectorised operators share.

Spark hands a task Arrow batches of whole rows. ``text_blocks`` cuts them into
blocks of a bounded number of text bytes, so that the arrays derived from a
block stay small however long the texts are, and ``Words`` finds the words of
a block without a Python object per word. A word is a run of characters other
than space and the control characters from tab to carriage return.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 19
IS_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` that start a new block every ``limit`` bytes of text.

    A text longer than ``limit`` ends its block, so a block holds at most
    ``limit`` bytes and one more text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        block = (np.cumsum(sizes) - sizes) // limit
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes one after another, and the n + 1 offsets between them. NULL counts as empty."""
    whole = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_binary()), b"")])
    offsets = np.frombuffer(whole.buffers()[1], dtype=np.int64)[whole.offset : whole.offset + len(whole) + 1]
    data = np.frombuffer(whole.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_parts(text: np.ndarray, blank: np.ndarray, shared: int = 0, limit: int = BLOCK_BYTES) -> Iterator[np.ndarray]:
    """The bytes of one text in parts of about ``limit`` bytes, cut where a byte is marked in the table ``blank``.

    Every part but the first begins with the last ``shared`` words of the one
    before and has more words than that. So each run of shared + 1 words lies
    in exactly one part. A text with no more than ``shared`` words is one part.
    """
    start = end = 0
    while end < len(text):
        end = min(end + limit, len(text))
        while end < len(text) and not blank[text[end]]:
            step = text[end : end + limit]
            end += int(np.argmax(np.append(blank[step], True)))
        inside = ~blank[text[start:end]]
        begins = start + np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1])))
        if len(begins) > shared:
            yield text[start:end]
            start = int(begins[-shared]) if shared else end
        elif end == len(text) and not start:
            yield text


def encode_values(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A number for each of the byte strings that lie one after another in ``data``; equal strings get equal numbers."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    values = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    return values.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def pair_numbers(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number below the pair count for each (left, right); equal pairs get equal numbers."""
    if not len(left):
        return np.zeros(0, dtype=np.int64)
    return pd.factorize(left * (int(right.max()) + 1) + right)[0]


class Words:
    """The words of a block of texts: their texts' row numbers and their bytes."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        self.rows = len(texts)
        data, first = self.data, np.zeros(len(self.data) + 1, dtype=bool)
        first[self.offsets] = True
        self.inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
        before = np.concatenate(([False], self.inside[:-1])) if len(data) else self.inside
        after = np.concatenate((self.inside[1:], [False])) if len(data) else self.inside
        self.starts = np.flatnonzero(self.inside & (~before | first[:-1]))
        self.ends = np.flatnonzero(self.inside & (~after | first[1:])) + 1
        self.row = np.searchsorted(self.offsets, self.starts, side="right") - 1
        self.counts = np.bincount(self.row, minlength=self.rows)

    def numbers(self) -> np.ndarray:
        """A number for each word; equal words of the block have equal numbers."""
        return encode_values(self.data[self.inside], self.ends - self.starts)

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked in ``mask``."""
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32
STEP = np.uint64(0x9E3779B97F4A7C15)
PLACE = np.uint64(0xBF58476D1CE4E5B9)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values spread over all bits; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * STEP
    values = (values ^ (values >> np.uint64(29))) * PLACE
    return values ^ (values >> np.uint64(32))


LETTER_HASH = mixed(LOWER + np.uint64(1))


def beginnings(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of the words the hash of its word up to it, with A-Z in lower case; and where each word starts and ends there."""
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths)
    starts = ends - lengths
    place = (np.arange(int(lengths.sum())) - np.repeat(starts, lengths)).astype(np.uint64)
    letters = LETTER_HASH[words.data[words.inside]] * (mixed(place + np.uint64(1)) | np.uint64(1))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(letters, dtype=np.uint64)))
    return mixed(total[1:] - np.repeat(total[starts], lengths)), starts, ends


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id's decimal text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def crc32(data: bytes) -> int:
    return zlib.crc32(data)
