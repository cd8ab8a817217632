"""Statistics of whole texts, computed for a block of texts at a time.

``base_statistics`` holds the counts that quality rules start from;
``document_statistics`` adds the shape of words, lines and characters that
the quality classifier learns from. Both take whole texts of any length; NULL
and empty texts get zeros.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from factorlens.llm.texts import Words, encode_values, pair_numbers

SYMBOLS = b"#*$%&|<>"
WINDOW = 8


def byte_set(values: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


IS_SYMBOL = byte_set(SYMBOLS)
IS_LETTER = byte_set(bytes([*range(65, 91), *range(97, 123), *range(0x80, 0x100)]))
IS_DIGIT = byte_set(b"0123456789")
IS_UPPER = byte_set(bytes(range(65, 91)))
IS_STOP = byte_set(b".!?")
IS_PUNCTUATION = byte_set(bytes(x for x in range(33, 127) if not chr(x).isalnum()))


def repeated_words(words: Words, numbers: np.ndarray) -> np.ndarray:
    """Per text, the words inside windows of eight words that occur twice or more in it, the first time included."""
    n = len(numbers) - WINDOW + 1
    if n < 2:
        return np.zeros(words.rows, dtype=np.int64)
    runs, span = numbers, 1
    while span < WINDOW:  # a run of 2k words is the pair of its halves, so equal numbers mean equal words
        runs, span = pair_numbers(runs[:-span], runs[span:]), 2 * span
    whole = np.flatnonzero(words.row[:n] == words.row[WINDOW - 1 :])
    keys = pair_numbers(words.row[whole], runs[whole])
    twice = whole[np.bincount(keys)[keys] > 1] if len(whole) else whole
    edges = np.zeros(len(numbers) + 1, dtype=np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + WINDOW, -1)
    return np.bincount(words.row[np.cumsum(edges[:-1]) > 0], minlength=words.rows)


class Lines:
    """The lines of a block's texts that hold a word."""

    def __init__(self, words: Words):
        data = words.data
        cuts = np.unique(np.concatenate((words.offsets, np.flatnonzero(data == 10) + 1)))
        starts, ends = cuts[:-1], cuts[1:]
        newline = data == 10
        lengths = ends - starts - newline[ends - 1]
        self.numbers = encode_values(data[~newline], lengths)
        per_line = np.searchsorted(words.starts, ends) - np.searchsorted(words.starts, starts)
        held = per_line > 0
        self.numbers, self.starts, self.lengths, self.words = self.numbers[held], starts[held], lengths[held], per_line[held]
        self.row = np.searchsorted(words.offsets, self.starts, side="right") - 1
        self.counts = np.bincount(self.row, minlength=words.rows)

    def duplicates(self, rows: int) -> np.ndarray:
        """Per text, the lines equal to an earlier line of it."""
        if not len(self.row):
            return np.zeros(rows, dtype=np.int64)
        return np.bincount(self.row[pd.Series(pair_numbers(self.row, self.numbers)).duplicated()], minlength=rows)


def base_statistics(words: Words) -> dict[str, np.ndarray]:
    """The counts every document gets, whether a rule rejects it or not."""
    return {
        "n_words": words.counts,
        "word_chars": words.count_bytes(words.inside & ((words.data & 0xC0) != 0x80)),
        "n_symbols": words.count_bytes(IS_SYMBOL[words.data]),
        "n_dup_lines": Lines(words).duplicates(words.rows),
        "n_repeat_words": repeated_words(words, words.numbers()),
    }


def stuttered_words(words: Words, numbers: np.ndarray) -> np.ndarray:
    """Per text, the words equal to the word before them."""
    again = (numbers[1:] == numbers[:-1]) & (words.row[1:] == words.row[:-1])
    return np.bincount(words.row[1:][again], minlength=words.rows)


def words_with(words: Words, mask: np.ndarray) -> np.ndarray:
    """Per word, whether any of its bytes is marked."""
    total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
    return total[words.ends] > total[words.starts]


def document_statistics(words: Words) -> dict[str, np.ndarray]:
    """Numbers that describe a text's form and not its subject or language."""
    numbers, lines = words.numbers(), Lines(words)
    n = np.maximum(words.counts, 1)
    chars = np.maximum(words.count_bytes((words.data & 0xC0) != 0x80), 1)
    n_lines = np.maximum(lines.counts, 1)

    def share(mask: np.ndarray) -> np.ndarray:
        return words.count_bytes(mask[words.data]) / chars

    def per_text(kept: np.ndarray) -> np.ndarray:
        return np.bincount(words.row[kept], minlength=words.rows) / n

    lengths = words.ends - words.starts
    distinct = ~pd.Series(pair_numbers(words.row, numbers)).duplicated().to_numpy() if len(numbers) else np.zeros(0, dtype=bool)
    last = words.data[words.ends - 1] if len(numbers) else words.data[:0]
    return {
        "log_words": np.log1p(words.counts),
        "word_length": words.count_bytes(words.inside) / n,
        "short_words": per_text(lengths <= 2),
        "long_words": per_text(lengths >= 12),
        "letterless_words": per_text(~words_with(words, IS_LETTER[words.data])),
        "distinct_words": per_text(distinct),
        "repeated_words": repeated_words(words, numbers) / n,
        "stuttered_words": stuttered_words(words, numbers) / n,
        "words_ending_in_symbols": per_text(IS_SYMBOL[last]),
        "words_ending_in_punctuation": per_text(IS_PUNCTUATION[last]),
        "words_ending_in_stops": per_text(IS_STOP[last]),
        "symbols": share(IS_SYMBOL),
        "punctuation": share(IS_PUNCTUATION),
        "digits": share(IS_DIGIT),
        "capitals": share(IS_UPPER),
        "letters": share(IS_LETTER),
        "words_per_line": words.counts / n_lines,
        "duplicate_lines": lines.duplicates(words.rows) / n_lines,
        "log_lines": np.log1p(lines.counts),
    }
