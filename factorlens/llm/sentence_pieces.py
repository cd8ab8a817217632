"""Sampled segmentation into sentence pieces, and its exact inverse.

Every way to write a word with pieces of the vocabulary is a path through its
lattice. Forward filtering sums the weights of all paths up to each byte;
backward sampling then draws a path from the end to the start, each with its
share of the weight. The draws are hashes of the row's key, so a row gets the
same segmentation wherever and whenever it is encoded.

No piece goes on across the start of a run of spaces or a line break, so words
are independent: each distinct word of a block is filtered once, and all its
occurrences draw their paths at the same time. Every byte also has a piece of
its own, so any text can be written, and decoding gives back its very bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlens.llm.texts import STEP, mixed, text_blocks, text_bytes

MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
BYTE_WEIGHT = -25.0
BLOCK_BYTES = 2 << 20


class Vocabulary:
    """The pieces of a model as bytes, their log-weights, and a table to look them up byte by byte.

    A unigram model's scores are log-probabilities. A BPE model has ranks
    instead; a piece then weighs as much as its rank suggests by Zipf's law,
    to the power ``sharpness``.
    """

    def __init__(self, path: str, sharpness: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        scores = np.array([model.get_score(i) for i in range(size)])
        ranked = bool((scores == np.round(scores)).all())
        self.weights = sharpness * (-np.log(2 - scores) if ranked else scores)
        self.pieces = [b""] * size
        self.bytes = np.zeros(256, dtype=np.int64)
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for i in range(size):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.pieces[i], self.bytes[value], self.weights[i] = bytes([value]), i, BYTE_WEIGHT
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = model.id_to_piece(i).replace(SPACE_MARK, " ")
                if " " in piece.lstrip(" ") or "\n" in piece:
                    continue  # would go on across the start of a word
                self.pieces[i], node = piece.encode(), 0
                for value in self.pieces[i]:
                    if value not in children[node]:
                        children[node][value] = len(children)
                        children.append({})
                    node = children[node][value]
                ends[node] = i
        # Nodes with children come first, so that only they need a row of the table.
        order = sorted(range(len(children)), key=lambda node: (not children[node], node))
        place = np.empty(len(order), dtype=np.int32)
        place[order] = np.arange(len(order))
        self.inner = sum(map(bool, children))
        self.next = np.full((self.inner, 256), -1, dtype=np.int32)
        for node, found in enumerate(children):
            for value, child in found.items():
                self.next[place[node], value] = place[child]
        self.piece_at = np.full(len(children), -1, dtype=np.int64)
        for node, i in ends.items():
            self.piece_at[place[node]] = i
        self.sizes = np.array([len(x) for x in self.pieces], dtype=np.int64)
        self.begin = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(self.pieces), dtype=np.uint8)

    def arcs(self, data: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every piece found in ``data``; one that starts at i ends by ``limit[i]``.

        The pieces of single bytes stand in for characters without a piece.
        """
        character = np.flatnonzero((data & 0xC0) != 0x80)
        at, length = character, np.diff(np.append(character, len(data)))
        expected = np.zeros(len(data), dtype=np.int64)
        expected[character] = length
        bare = np.ones(len(data), dtype=bool)
        found, node, size = [], np.zeros(len(at), dtype=np.int32), 0
        while len(at):
            node = self.next[node, data[at + size]]
            size += 1
            piece = np.where(node >= 0, self.piece_at[node], -1)
            hit = piece >= 0
            found.append((at[hit], at[hit] + size, piece[hit]))
            bare[at[hit][expected[at[hit]] == size]] = False
            on = (node >= 0) & (node < self.inner) & (at + size < limit[at])
            at, node = at[on], node[on]
        single = np.flatnonzero(np.repeat(bare[character], length))
        found.append((single, single + 1, self.bytes[data[single]]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts from their ids, and the offsets between them, without the space before each text."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        out = self.data[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(self.begin[ids] - (ends - sizes), sizes)]
        starts = np.concatenate(([0], ends))[offsets]
        keep = np.ones(len(out), dtype=bool)
        keep[starts[:-1]] = False
        return out[keep], starts - np.arange(len(starts))


class Lattice:
    """The filtered lattices of words, which lie one after another in ``data`` with ``offsets`` between them.

    A word of n bytes has n + 1 states. The arcs into a state lie together,
    each with its share of the weight of all paths up to that state.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        words = np.arange(len(offsets) - 1)
        word = np.repeat(words, np.diff(offsets))
        self.first, self.last = offsets[:-1] + words, offsets[1:] + words
        start, end, piece = vocabulary.arcs(data, offsets[1:][word])
        own, states = word[start], len(data) + len(words)
        depth = end - offsets[own]
        order = np.argsort(depth * states + end + own, kind="stable")  # arcs into a state stay in order of their length
        self.start, self.piece = (start + own)[order], piece[order]
        end, depth = (end + own)[order], depth[order]
        weight = vocabulary.weights[self.piece]
        heads = np.flatnonzero(np.diff(end, prepend=-1))
        arcs = np.diff(np.append(heads, len(end)))
        total, share = np.zeros(states), np.zeros(len(end))
        cuts = np.append(np.flatnonzero(np.diff(depth, prepend=0)), len(depth))
        places = np.searchsorted(heads, cuts)
        for a, b, i, j in zip(cuts, cuts[1:], places, places[1:], strict=False):  # states by their distance from the start
            value = total[self.start[a:b]] + weight[a:b]
            most = np.maximum.reduceat(value, heads[i:j] - a)
            scaled = np.exp(value - np.repeat(most, arcs[i:j]))
            summed = np.add.reduceat(scaled, heads[i:j] - a)
            total[end[heads[i:j]]] = most + np.log(summed)
            share[a:b] = scaled / np.repeat(summed, arcs[i:j])
        # Summed state by state, so that rounding does not depend on what else is in the block.
        self.upto, more, rank = share, np.flatnonzero(arcs > 1), 1
        while len(more):
            share[heads[more] + rank] += share[heads[more] + rank - 1]
            rank += 1
            more = more[arcs[more] > rank]
        self.upto[heads + arcs - 1] = np.inf  # the last arc takes what rounding leaves
        self.head = np.zeros(states, dtype=np.int64)
        self.head[end[heads]] = heads

    def sample(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path for each of ``words``: the pieces of all paths one after another, and how many each has."""
        state, active, steps = self.last[words], np.arange(len(words)), []
        while len(active):
            seeds = mixed(seeds + STEP)
            draw = (seeds >> np.uint64(11)).astype(np.float64) * 2.0**-53
            arc = self.head[state]
            behind = np.flatnonzero(self.upto[arc] <= draw)
            while len(behind):
                arc[behind] += 1
                behind = behind[self.upto[arc[behind]] <= draw[behind]]
            steps.append((active, self.piece[arc]))
            state = self.start[arc]
            on = state != self.first[words[active]]
            active, state, seeds = active[on], state[on], seeds[on]
        counts = np.bincount(np.concatenate([x for x, _ in steps]), minlength=len(words)) if steps else np.zeros(len(words), dtype=np.int64)
        ends, pieces = np.cumsum(counts), np.zeros(int(counts.sum()), dtype=np.int64)
        for step, (own, piece) in enumerate(steps):
            pieces[ends[own] - 1 - step] = piece
        return pieces, counts


def encode_block(vocabulary: Vocabulary, texts: pa.Array, keys: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Sampled ids of all texts one after another, and the n + 1 offsets between them.

    As the models expect, a space goes before each text. NULL counts as empty.
    """
    spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), pc.fill_null(texts.cast(pa.large_string()), ""), pa.scalar(" ", pa.large_string()))
    data, offsets = text_bytes(spaced)
    space, line = data == 32, data == 10
    first = np.zeros(len(data) + 1, dtype=bool)
    first[1:-1] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    first[offsets[:-1]] = True
    starts = np.flatnonzero(first)
    bounds = pa.py_buffer(np.append(starts, len(data)))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
    lattice = Lattice(vocabulary, *text_bytes(words.dictionary))
    begin = np.searchsorted(starts, offsets)
    counts = np.diff(begin)
    place = np.arange(len(starts)) - np.repeat(begin[:-1], counts)
    row = mixed(keys.astype(np.uint64) + mixed(np.array([seed + 1], dtype=np.uint64)))
    ids, sizes = lattice.sample(words.indices.to_numpy(zero_copy_only=False), mixed(np.repeat(row, counts) + place.astype(np.uint64) * STEP))
    return ids, np.concatenate(([0], np.cumsum(sizes)))[begin]


@lru_cache(maxsize=2)
def vocabulary_of(path: str, sharpness: float) -> Vocabulary:
    """One vocabulary for each file and Python worker."""
    return Vocabulary(path, sharpness)


def decode_lists(vocabulary: Vocabulary, lists: pa.ListArray) -> pa.Array:
    """The text that each list of ids stands for."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    data, bounds = vocabulary.decode(lists.flatten().to_numpy(), offsets - offsets[0])
    return pa.Array.from_buffers(pa.large_string(), len(lists), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])


def encode_documents(documents: DataFrame, model: str, seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """doc_id, ids, n_pieces and lossless of a sampled segmentation of each row of ``documents`` (doc_id, text).

    The ids are decoded again; ``lossless`` tells whether that gave the very text.
    ``seed`` gives another sample of the same rows. A greater ``sharpness``
    favours likely pieces more. NULL counts as empty, which is the single
    space before it; repeated rows get the same ids.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(model, sharpness)
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            keys = pc.fill_null(block.column("doc_id"), -1).to_numpy(zero_copy_only=False)
            ids, offsets = encode_block(vocabulary, block.column("text"), keys, seed)
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
            lossless = pc.equal(decode_lists(vocabulary, lists), pc.fill_null(block.column("text").cast(pa.large_string()), ""))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), lists, pa.array(np.diff(offsets)), lossless], ["doc_id", "ids", "n_pieces", "lossless"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, n_pieces long, lossless boolean")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id and the text that ``ids`` stand for, for each row of ``encoded`` (doc_id, ids)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(model, 1.0)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), decode_lists(vocabulary, batch.column("ids")).cast(pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the very text."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
