"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on the beginnings of ordinary
words and one that adds the beginnings of words that mark toxic texts. A text
is cut into windows of a few words. Where the toxic dictionary shortens a
window by clearly more than the ordinary one, the window counts as a hit, and
the share of hits, against the shares that toxic and ordinary texts had in
the training sample, gives the score.

Words are spelled before compression: each byte is written as a 16-bit hash
of the word up to it. Two spellings then share a run of bytes only where two
words begin alike, so a match of the compressor means a common beginning and
not some letters that happen to recur, and it outweighs the frame around it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlens.llm.quality_classifier import labelled_sample
from factorlens.llm.texts import Words, beginnings, fold_of, text_blocks

MAX_LABELLED = 20_000
HELD_OUT_FOLDS, HELD_OUT_FOLD = 5, 0
WINDOW_WORDS = 4
SHORTEST, LONGEST = 4, 12
ORDINARY_STARTS = 1000
TOXIC_STARTS = 1000
MIN_SHARE, MIN_DOCUMENTS, MIN_RATIO = 0.01, 3, 20
GAINS = 64
TOXIC_SCORE = 0.5


class Spelling:
    """The words of a block with, for each of their bytes, the hash of the word up to it."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts)
        self.prefix, self.starts, self.ends = beginnings(self.words)
        self.codes = (self.prefix & np.uint64(0xFFFF)).astype(np.uint16)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text row, first and last code of each window of up to four words of one text."""
        first_word = np.cumsum(self.words.counts) - self.words.counts
        place = np.arange(len(self.starts)) - first_word[self.words.row]
        first = np.flatnonzero(place % WINDOW_WORDS == 0)
        last = np.minimum(first + WINDOW_WORDS, (first_word + self.words.counts)[self.words.row[first]]) - 1
        return self.words.row[first], self.starts[first], self.ends[last]


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """A compressor primed with ``content`` that writes bare frames."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False
    )
    # A dictionary of under eight bytes is refused; the zeros match no spelling.
    dictionary = zstandard.ZstdCompressionDict(bytes(8) + content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents, the bytes a hit must save, and what windows and hits weigh in the score."""

    ordinary: bytes
    toxic: bytes
    threshold: int = GAINS
    per_hit: float = 0.0
    per_window: float = 0.0
    start: float = -2.0

    def gains(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per window its text's row and the bytes that the toxic dictionary saves over the ordinary one."""
        spelled = Spelling(texts)
        row, first, last = spelled.windows()
        data = memoryview(spelled.codes.tobytes())
        ordinary, toxic = compressor(self.ordinary).compress, compressor(self.ordinary + self.toxic).compress
        spans = zip((2 * first).tolist(), (2 * last).tolist(), strict=True)
        saved = [len(ordinary(data[a:b])) - len(toxic(data[a:b])) for a, b in spans]
        return row, np.clip(np.array(saved, dtype=np.int64), 0, GAINS)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that a text is toxic."""
        row, saved = self.gains(texts)
        windows = np.bincount(row, minlength=len(texts))
        hits = np.bincount(row[saved >= self.threshold], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(self.start + self.per_hit * hits - self.per_window * windows, -50, 50)))


def count_starts(sample: DataFrame) -> DataFrame:
    """How often each beginning of a word occurs in toxic and ordinary texts of the sample, and in how many toxic ones."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            spelled = Spelling(block.column("text"))
            lengths = spelled.ends - spelled.starts
            sized = [(np.flatnonzero(lengths >= n), n) for n in range(SHORTEST, LONGEST + 1)]
            word = np.concatenate([w for w, _ in sized])
            size = np.concatenate([np.full(len(w), n) for w, n in sized])
            toxic = block.column("label").to_numpy(zero_copy_only=False)[spelled.words.row[word]] == 1
            found = pd.DataFrame({"start": spelled.prefix[spelled.starts[word] + size - 1].astype(np.int64), "size": size, "at": spelled.starts[word], "toxic": toxic, "row": spelled.words.row[word]})
            found["texts"] = found.toxic & ~found.duplicated(["start", "row"])
            total = found.groupby("start", sort=False).agg(size=("size", "first"), at=("at", "first"), n=("toxic", "size"), toxic=("toxic", "sum"), texts=("texts", "sum")).reset_index()
            spelling = [spelled.codes[a : a + n].tobytes() for a, n in zip(total["at"], total["size"], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(total.start), pa.array(spelling, pa.binary()), *(pa.array(total[c].astype(np.int64)) for c in ("n", "toxic", "texts"))],
                ["start", "spelling", "n", "toxic", "texts"],
            )

    parts = sample.mapInArrow(run, "start long, spelling binary, n long, toxic long, texts long")
    return parts.groupBy("start").agg(F.min("spelling").alias("spelling"), (F.sum("n") - F.sum("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))


def train_dictionaries(sample: DataFrame) -> ToxicityModel:
    """Fill both dictionaries from the word beginnings of the sample, the most telling last.

    The toxic dictionary takes beginnings whose rate in toxic texts is at
    least twenty times that in ordinary ones and that a hundredth of the
    toxic texts hold. At most a thousand beginnings go into either.
    """
    starts = count_starts(sample).cache()
    toxic_texts = sample.where("label = 1").count()
    totals = starts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    ordinary = starts.where("ordinary > 0").orderBy(F.desc("ordinary"), "spelling").limit(ORDINARY_STARTS).select("spelling").collect()
    ratio = F.col("toxic") * F.lit((totals[1] or 0) + 1) / ((F.col("ordinary") + 1) * F.lit((totals[0] or 0) + 1))
    telling = starts.where((F.col("texts") >= max(MIN_DOCUMENTS, MIN_SHARE * toxic_texts)) & (ratio >= MIN_RATIO))
    toxic = telling.orderBy(F.desc("texts"), "spelling").limit(TOXIC_STARTS).select("spelling").collect()
    starts.unpersist()
    return ToxicityModel(*(b"".join(bytes(row.spelling) for row in reversed(rows)) for rows in (ordinary, toxic)))


def calibrate(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Choose the saving that tells the two kinds of windows apart best, and the weights of hits and windows.

    With hits at the rate r1 per window in toxic texts and r0 in ordinary
    ones, the log-odds of a text with h hits in w windows are those of two
    Poisson counts: h log(r1 / r0) - w (r1 - r0), from the share of toxic texts.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            row, saved = model.gains(block.column("text"))
            label = block.column("label").to_numpy(zero_copy_only=False)
            slot = np.bincount(label[row] * (GAINS + 1) + saved, minlength=2 * (GAINS + 1))
            texts = np.bincount(label, minlength=2)
            yield pa.RecordBatch.from_arrays([pa.array([slot.tolist()]), pa.array([texts.tolist()])], ["windows", "texts"])

    width = 2 * (GAINS + 1)
    sums = [F.sum(F.col("windows")[i]) for i in range(width)] + [F.sum(F.col("texts")[i]) for i in range(2)]
    found = [x or 0 for x in sample.mapInArrow(run, "windows array<long>, texts array<long>").agg(*sums).first()]
    at_least = np.array(found[:width], dtype=float).reshape(2, -1)[:, ::-1].cumsum(axis=1)[:, ::-1]
    rates = (at_least[:, 1:] + 0.5) / (at_least[:, :1] + 1000)
    apart = rates[1] * np.log(rates[1] / rates[0]) - (rates[1] - rates[0])
    apart[rates[1] <= rates[0]] = 0
    best = int(apart.argmax())
    if not apart[best]:
        return ToxicityModel(model.ordinary, model.toxic)
    r0, r1 = rates[:, best]
    return ToxicityModel(model.ordinary, model.toxic, best + 1, float(np.log(r1 / r0)), float(r1 - r0), float(np.log((found[-1] + 1) / (found[-2] + 1))))


def fit_toxicity(documents: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> ToxicityModel:
    """Train and calibrate on at most ``most`` labelled documents outside the held-out fold."""
    sample = labelled_sample(documents, labels, "toxic", HELD_OUT_FOLDS, HELD_OUT_FOLD, most)
    return calibrate(sample, train_dictionaries(sample))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic) for each row of ``documents`` (doc_id, text).

    NULL and empty texts have no windows and get the share of toxic texts.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(model.score(block.column("text")))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_ordinary(documents: DataFrame, model: ToxicityModel, most: float = TOXIC_SCORE) -> DataFrame:
    """The rows of ``documents`` that score under ``most``, with all their columns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield block.filter(pa.array(model.score(block.column("text")) < most))

    return documents.mapInArrow(run, documents.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the ids is held out from learning."""
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_toxicity(documents, fit_toxicity(documents, labels))
    held_out = fold_of(F.col("doc_id"), HELD_OUT_FOLDS) == HELD_OUT_FOLD
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
