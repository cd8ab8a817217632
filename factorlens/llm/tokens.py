"""Token ids of whole texts by a byte-level BPE vocabulary.

Such a vocabulary merges bytes within words only, and a text never splits
differently before white space than there. So a block of texts is cut before
its white space, each distinct piece is tokenized once, and the ids are put
together again with numpy.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from factorlens.llm.texts import text_bytes

# How the vocabulary's texts are split into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space outside ASCII.
WIDE_SPACE = "[" + "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])) + "]"


class BlockTokenizer:
    """Tokenizes the texts of a block at once; ``path`` is a file of base64 tokens and their ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)

    def ids_of(self, data: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(data.decode(), disallowed_special=()).astype(np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the n + 1 offsets between them. NULL counts as empty."""
        data, offsets = text_bytes(texts)
        first = np.zeros(len(data) + 1, dtype=bool)
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        first[1:-1] = blank[1:] & ~blank[:-1]
        # Next to other white space a cut could change the split, so such texts stay whole.
        whole = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, WIDE_SPACE), False).to_numpy(zero_copy_only=False))
        for text in whole:
            first[offsets[text] : offsets[text + 1]] = False
        first[offsets] = True
        first[-1] = False
        starts = np.flatnonzero(first)
        bounds = pa.py_buffer(np.append(starts, len(data)))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        number = pieces.indices.to_numpy(zero_copy_only=False)
        alone = np.zeros(len(pieces.dictionary), dtype=bool)
        alone[number[np.searchsorted(starts, offsets[whole][np.diff(offsets)[whole] > 0])]] = True
        ids, begin, count = self.encode_pieces(pieces.dictionary, alone)
        counts = count[number]
        ends = np.cumsum(counts)
        taken = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(begin[number] - (ends - counts), counts)
        return ids[taken], np.concatenate(([0], ends))[np.searchsorted(starts, offsets)]

    def encode_pieces(self, pieces: pa.Array, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct pieces, and where each piece's ids begin and how many they are.

        Pieces of white space and a word are tokenized in one string. A piece
        that begins with a word gets a newline before it, whose id is left
        out again. What ends in white space is tokenized on its own.
        """
        data, offsets = text_bytes(pieces)
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        alone = alone | blank[offsets[1:] - 1]
        spaced = blank[offsets[:-1]] & ~alone
        order = np.concatenate((np.flatnonzero(spaced), np.flatnonzero(~spaced & ~alone)))
        with_space = int(spaced.sum())
        bare = [b"\n" + x for x in pieces.take(pa.array(order[with_space:])).to_pylist()]
        joined = text_bytes(pieces.take(pa.array(order[:with_space])))[0].tobytes() + b"".join(bare)
        sizes = np.diff(offsets)[order]
        sizes[with_space:] += 1
        ids = self.ids_of(joined)
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(sizes), side="left") + 1
        begins = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        begins[with_space:] += 1
        begin, count = np.zeros(len(pieces), dtype=np.int64), np.zeros(len(pieces), dtype=np.int64)
        begin[order], count[order] = begins, ends - begins
        parts, at = [ids], len(ids)
        for piece in np.flatnonzero(alone):
            own = self.ids_of(pieces[piece].as_py())
            begin[piece], count[piece] = at, len(own)
            parts.append(own)
            at += len(own)
        return np.concatenate(parts), begin, count


@lru_cache(maxsize=2)
def block_tokenizer(path: str) -> BlockTokenizer:
    """One tokenizer for each file and Python worker."""
    return BlockTokenizer(path)
