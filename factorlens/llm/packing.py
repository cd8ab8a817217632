"""Packing documents into training sequences by bin completion.

Documents become token ids and are cut where they are longer than a sequence.
The pieces are dealt at random into groups of a bounded size, and each group
is packed by one task. A sequence starts with the longest piece left, and a
branch-and-bound search fills up the rest: fillings are tried from large
pieces to small ones, so a filling that another dominates comes after it; a
branch is cut where it cannot waste less than the best filling so far. That
is best fit at the start, and it stays if the search finds nothing better.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlens.llm.tables import stored
from factorlens.llm.texts import crc32, text_blocks
from factorlens.llm.tokens import block_tokenizer

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 50_000
SEARCH_STEPS = 2000
TOKENIZER = "byte_bpe_50k.tiktoken"
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(documents: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of each row of ``documents`` (doc_id, text): place, length and the CRC-32 of their ids.

    A document is its ids and a closing id 0. One longer than ``most`` is cut
    into pieces of that length, of which the first takes what is left over.
    NULL counts as an empty text, whose only id is the closing one.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = block_tokenizer(tokenizer)
        for block in text_blocks(batches):
            ids, offsets = tokens.encode(block.column("text"))
            rows = []
            for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                own = np.append(ids[start:end], np.uint32(0)).astype("<u4").tobytes()
                size = len(own) // 4
                cuts = [0, *range(size % most or most, size + 1, most)] if size > most else [0, size]
                rows += [(row, i, a, b - a, crc32(own[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            row, piece, *others = map(pa.array, zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays([block.column("doc_id").take(row), piece.cast(pa.int32()), *others], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE)


class Completion:
    """Fills the room of one sequence from the lengths that are left."""

    def __init__(self, lengths: Iterable[int]):
        self.left: dict[int, int] = defaultdict(int)
        self.present = 0  # bit n is set while a piece of length n is left
        for n in lengths:
            self.left[n] += 1
            self.present |= 1 << n

    def take(self, length: int) -> None:
        self.left[length] -= 1
        if not self.left[length]:
            self.present &= ~(1 << length)

    def put(self, length: int) -> None:
        self.left[length] += 1
        self.present |= 1 << length

    def longest(self, most: int) -> int:
        """The longest piece left of at most ``most`` tokens, or 0."""
        return max((self.present & ((2 << most) - 1)).bit_length() - 1, 0)

    def shortest(self) -> int:
        """The shortest piece left, of which there is one."""
        return (self.present & -self.present).bit_length() - 1

    def fill(self, room: int) -> list[int]:
        """Lengths that fill ``room`` with the least waste found; they are taken."""
        self.best, self.waste, self.steps = self.best_fit(room), 0, SEARCH_STEPS
        self.waste = room - sum(self.best)
        if self.waste:
            self.search(room)
        for n in self.best:
            self.take(n)
        return self.best

    def best_fit(self, room: int) -> list[int]:
        """The longest piece that fits, again and again."""
        chosen, most = [], room
        while length := self.longest(min(room, most)):
            times = min(self.left[length], room // length)
            chosen += [length] * times
            room, most = room - times * length, length - 1
        return chosen

    def search(self, room: int) -> None:
        """Try fillings of ``room``, each from large pieces to small ones, until nothing is wasted or the steps are used up."""
        chosen, length = [], self.longest(room)
        while self.waste and self.steps > 0:
            if length and room // self.shortest() * length > room - self.waste:
                self.steps -= 1
                self.take(length)
                chosen.append(length)
                room -= length
                if room < self.waste:
                    self.best, self.waste = list(chosen), room
                length = self.longest(min(room, length))
            elif chosen:  # not even as many pieces as may still fit waste less
                length = chosen.pop()
                self.put(length)
                room += length
                length = self.longest(length - 1)
            else:
                break
        for length in chosen:
            self.put(length)


def pack_lengths(lengths: np.ndarray, room: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` are from 1 to ``room``."""
    waiting = defaultdict(list)
    for i, n in enumerate(lengths.tolist()):
        waiting[n].append(i)
    pieces = Completion(lengths.tolist())
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    number = 0
    while first := pieces.longest(room):
        pieces.take(first)
        at = 0
        for n in [first, *pieces.fill(room - first)]:
            i = waiting[n].pop()
            sequence[i], offset[i] = number, at
            at += n
        number += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, room: int = SEQUENCE_TOKENS, group: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; about ``group`` pieces are packed together."""
    groups = pieces.count() // group + 1

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in ("length", "doc_id", "piece", "ids_crc32")])
        sequence, offset = pack_lengths(rows.column("length").to_numpy(), room)
        sequence += rows.column("group")[0].as_py() << 32
        return rows.drop_columns("group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    # The checksum deals out the documents without an id, too.
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(pack, f"{PIECE}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Cut and pack all rows of ``documents`` (doc_id, text); repeated rows are packed each."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_pieces(stored(cut_documents(documents, tokenizer)))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
