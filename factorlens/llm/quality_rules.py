"""Quality rules as a short-circuit cascade.

Every document gets its base counts. Documents that pass the base thresholds
then meet the rules one after another, and a document that one rule rejects
is not shown to the next. The order of the rules is estimated on a sample:
the rule that rejects most documents per second of work comes first. The
order changes the work and never the verdict, which is that of all rules.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlens.llm.statistics import IS_LETTER, IS_SYMBOL, Lines, base_statistics, stuttered_words, words_with
from factorlens.llm.texts import Words, text_blocks


@dataclass(frozen=True)
class Rule:
    """``rejects`` takes the words of some texts and says for each text whether to reject it."""

    name: str
    rejects: Callable[[Words], np.ndarray]


def too_many_symbols(words: Words) -> np.ndarray:
    """More than one symbol for ten words: markup, tables and junk."""
    return 10 * words.count_bytes(IS_SYMBOL[words.data]) > words.counts


def odd_word_length(words: Words) -> np.ndarray:
    """Words of under 2 or over 15 characters on average."""
    chars = words.count_bytes(words.inside & ((words.data & 0xC0) != 0x80))
    return (chars < 2 * words.counts) | (chars > 15 * words.counts)


def few_words_with_letters(words: Words) -> np.ndarray:
    """Under seven tenths of the words hold a letter."""
    lettered = np.bincount(words.row[words_with(words, IS_LETTER[words.data])], minlength=words.rows)
    return 10 * lettered < 7 * words.counts


def stutters(words: Words) -> np.ndarray:
    """Over three tenths of the words repeat the word before them."""
    return 10 * stuttered_words(words, words.numbers()) > 3 * words.counts


def repeats_lines(words: Words) -> np.ndarray:
    """At least five lines, over half of which equal an earlier line."""
    lines = Lines(words)
    return (lines.counts >= 5) & (2 * lines.duplicates(words.rows) > lines.counts)


RULES = (
    Rule("too_many_symbols", too_many_symbols),
    Rule("odd_word_length", odd_word_length),
    Rule("few_words_with_letters", few_words_with_letters),
    Rule("stutters", stutters),
    Rule("repeats_lines", repeats_lines),
)
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def measure_rules(documents: DataFrame, rules: Sequence[Rule] = RULES, blocks: int = 1) -> list[tuple[str, int, float]]:
    """(rule, documents rejected, seconds) over the first ``blocks`` blocks of texts of each partition.

    The sample is spread over the corpus, yet no text leaves its task and
    little of each partition is read; it decides only the order of the rules.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in islice(text_blocks(batches), blocks):
            words, found = Words(block.column("text")), []
            for rule in rules:
                began = time.perf_counter()
                rejected = int(rule.rejects(words).sum())
                found.append((rule.name, rejected, time.perf_counter() - began))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], ["rule", "rejected", "seconds"])

    measured = documents.select("text").mapInArrow(measure, "rule string, rejected long, seconds double").groupBy("rule").agg(F.sum("rejected"), F.sum("seconds"))
    return [tuple(row) for row in measured.collect()]


def order_rules(measured: Iterable[tuple[str, int, float]], rules: Sequence[Rule] = RULES) -> tuple[Rule, ...]:
    """The rules by rejected documents per second, most first; unmeasured rules last, ties as given."""
    rate = {name: rejected / max(seconds, 1e-9) for name, rejected, seconds in measured}
    return tuple(sorted(rules, key=lambda rule: -rate.get(rule.name, -1.0)))


def judge(texts: pa.Array, rules: Sequence[Rule]) -> dict[str, np.ndarray]:
    """Base counts, the base verdict, the cascade's verdict and the rejecting rule of each text."""
    words = Words(texts)
    out = base_statistics(words)
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
    rejected_by = np.full(words.rows, None, dtype=object)
    left = np.flatnonzero(~out["base_failed"])
    for rule in rules:
        if not len(left):
            break
        if len(left) < words.rows:  # some were rejected since the words were found
            words = Words(texts.take(pa.array(left)))
        rejected = rule.rejects(words)
        rejected_by[left[rejected]] = rule.name
        left = left[~rejected]
    out["kept"] = np.zeros(len(texts), dtype=bool)
    out["kept"][left] = True
    out["rejected_by"] = rejected_by
    return out


JUDGED = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, rejected_by string"
)


def apply_rules(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): its counts and whether it is kept.

    ``rejected_by`` names the rule that rejected the document, the first in
    the order given; NULL where it is kept or failed the base thresholds.
    NULL and empty texts have no words and fail them. Repeated rows are
    judged each; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            out = {"doc_id": block.column("doc_id")} | {k: pa.array(v) for k, v in judge(block.column("text"), rules).items()}
            out["rejected_by"] = out["rejected_by"].cast(pa.string())
            yield pa.RecordBatch.from_pydict(out)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, JUDGED)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the cascade, its rules ordered by a sample of the same documents."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return apply_rules(documents, order_rules(measure_rules(documents))).drop("rejected_by")
