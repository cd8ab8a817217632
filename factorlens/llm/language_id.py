"""Language identification by character language models.

Each language gets an interpolated Kneser-Ney model over character n-grams up
to four characters. The models are arrays of n-gram keys in sorted order with
their probabilities beside them, so a block of texts is scored by binary
search over its distinct n-grams. A text gets the language whose model has
the lowest cross-entropy per character, unless even that is higher than what
texts of the language showed in training.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlens.llm.texts import fold_of, text_blocks

ORDER = 4
TEXTS_PER_LANGUAGE = 2000
HELD_OUT_FOLDS, HELD_OUT_FOLD = 5, 0
UNKNOWN = "und"
SPACE, START = 32, 1
PRIVATE, PRIVATE_CODES = 0xE000, 6400
SCORED_BYTES = 1 << 20
LONGEST_LEARNED = 1 << 20
SHARPNESS = 8.0


def letter_table() -> np.ndarray:
    """For each code point: the lower-case letter, or a space for what is no letter.

    Letters that need more than 16 bits share the codes of the private use area.
    """
    table = np.full(sys.maxunicode + 1, SPACE, dtype=np.uint64)
    for code in range(len(table)):
        if chr(code).isalpha():
            low = chr(code).lower()
            letter = ord(low) if len(low) == 1 else code
            table[code] = letter if letter < 1 << 16 else PRIVATE + letter % PRIVATE_CODES
    return table


LETTERS = letter_table()


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and key of each character's 4-gram, and the number of letters of each text.

    A text is its letters in lower case with single spaces between words,
    after three start marks. A key holds the codes of the four characters, the
    last in its lowest 16 bits.
    """
    values = ["" if x is None else x for x in texts.to_pylist()]
    raw = np.frombuffer(("\x01" * 3 + ("\x01" * 3).join(values)).encode("utf-32-le", "replace"), dtype=np.uint32)
    sizes = np.array([len(x) for x in values], dtype=np.int64) + 3
    codes, row = LETTERS[raw], np.repeat(np.arange(len(values)), sizes)
    codes[np.concatenate([x + np.cumsum(sizes) - sizes for x in range(3)])] = START
    letter = codes > SPACE
    keep = letter | (codes == START) | np.concatenate(([False], letter[:-1]))
    codes, row = codes[keep], row[keep]
    key = codes.copy()
    for back in range(1, ORDER):
        key[back:] |= codes[:-back] << np.uint64(16 * back)
    scored = codes != START
    return row[scored], key[scored], np.bincount(row[codes > SPACE], minlength=len(values))


@dataclass
class Level:
    """The n-grams of one length: sorted keys, discounted probabilities, and the weight each context leaves to shorter ones."""

    keys: np.ndarray
    kept: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is in the sorted table, and its place."""
    if not len(table):
        return np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at


def build_level(keys: np.ndarray, counts: np.ndarray) -> Level:
    """Discount the counts of one length (Ney's estimate from the n-grams seen once and twice)."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order].astype(np.float64)
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    contexts, at, types = np.unique(keys >> np.uint64(16), return_inverse=True, return_counts=True)
    totals = np.bincount(at, counts, len(contexts)) if len(keys) else np.zeros(0)
    return Level(keys, (counts - discount) / totals[at] if len(keys) else counts, contexts, discount * types / totals if len(keys) else totals)


@dataclass
class CharacterModel:
    """An interpolated Kneser-Ney model of one language."""

    levels: list[Level] = field(default_factory=list)
    alphabet: int = 1

    @classmethod
    def fit(cls, keys: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """From 4-gram keys and their counts; shorter n-grams count by the characters seen before them."""
        levels = []
        for n in range(ORDER, 0, -1):
            levels.append(build_level(keys, counts))
            keys, counts = np.unique(keys & np.uint64((1 << 16 * (n - 1)) - 1), return_counts=True)
        return cls(levels[::-1], len(levels[-1].keys) + 1)

    def cost(self, keys: np.ndarray) -> np.ndarray:
        """Bits that each 4-gram's last character takes after the three before it."""
        p = np.full(len(keys), 1 / self.alphabet)
        for n, level in enumerate(self.levels, start=1):
            own = keys & np.uint64((1 << 16 * n) - 1)
            seen, at = find(level.contexts, own >> np.uint64(16))
            p[seen] *= level.left[at[seen]]
            known, at = find(level.keys, own)
            p[known] += level.kept[at[known]]
        return -np.log2(p)


@dataclass
class LanguageModels:
    languages: list[str]
    models: list[CharacterModel]
    highest: np.ndarray | None = None

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text (rows) under each language (columns), and the letters of each text."""
        row, keys, letters = grams(texts)
        number, distinct = pd.factorize(keys)
        n = np.maximum(np.bincount(row, minlength=len(texts)), 1)
        bits = [np.bincount(row, model.cost(distinct)[number], len(texts)) / n for model in self.models]
        return np.stack(bits, axis=1) if bits else np.zeros((len(texts), 0)), letters

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        bits, letters = self.entropies(texts)
        if not self.models:
            return {"lang_pred": np.full(len(texts), UNKNOWN, dtype=object), "score": np.zeros(len(texts)), "rejected": np.ones(len(texts), dtype=bool)}
        best = bits.argmin(axis=1)
        lowest = bits[np.arange(len(bits)), best]
        score = 1 / np.exp2(np.clip(-SHARPNESS * (bits - lowest[:, None]), -1000, 0)).sum(axis=1)
        language = np.array(self.languages, dtype=object)[best]
        language[letters == 0] = UNKNOWN
        rejected = letters == 0 if self.highest is None else (letters == 0) | (lowest > self.highest[best])
        return {"lang_pred": language, "score": np.where(letters == 0, 0.0, score), "rejected": rejected}


def training_texts(documents: DataFrame, most: int) -> DataFrame:
    """(text, lang) of about ``most`` documents of each language outside the held-out fold, by a hash of their id.

    Texts of over ``LONGEST_LEARNED`` characters are left out, so the n-grams of the sample are bounded too.
    """
    known = documents.where(F.col("lang").isNotNull() & (F.char_length("text") <= LONGEST_LEARNED) & (fold_of(F.col("doc_id"), HELD_OUT_FOLDS) != HELD_OUT_FOLD))
    totals = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    rates = [F.when(F.col("lang") == lang, most / n) for lang, n in sorted(totals.items())]
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    return known.where(place < F.coalesce(*rates, F.lit(0.0))).select("text", "lang")


def fit_languages(documents: DataFrame, most: int = TEXTS_PER_LANGUAGE) -> LanguageModels:
    """Models of every language in ``lang``, from about ``most`` whole texts each.

    The highest entropy at which a text still counts as its language is that
    of all but one in a thousand of its training texts, and a fifth more.
    """
    sample = training_texts(documents, most).cache()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=SCORED_BYTES):
            row, keys, _ = grams(block.column("text"))
            languages = pd.Series(block.column("lang").to_pylist(), dtype=object)
            found = pd.DataFrame({"lang": languages.to_numpy()[row], "gram": keys.astype(np.int64)}).value_counts(sort=False).reset_index(name="n")
            yield pa.RecordBatch.from_pandas(found.astype({"n": "int64"}), preserve_index=False)

    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counted.toPandas()
    models = LanguageModels([], [])
    for language, own in counts.groupby("lang"):
        models.languages.append(language)
        models.models.append(CharacterModel.fit(own.gram.to_numpy().astype(np.uint64), own.n.to_numpy()))

    place = {language: i for i, language in enumerate(models.languages)}

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=SCORED_BYTES):
            bits, _ = models.entropies(block.column("text"))
            own = np.array([place.get(x, -1) for x in block.column("lang").to_pylist()])  # texts without letters teach no language
            row = np.flatnonzero(own >= 0)
            yield pa.RecordBatch.from_arrays([block.column("lang").take(pa.array(row)), pa.array(bits[row, own[row]])], ["lang", "bits"])

    highest = dict(sample.mapInArrow(measure, "lang string, bits double").groupBy("lang").agg(F.percentile_approx("bits", 0.999)).collect())
    sample.unpersist()
    return LanguageModels(models.languages, models.models, np.array([1.2 * highest[x] for x in models.languages]))


def identify(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """doc_id, lang_pred, score and rejected for each row of ``documents`` (doc_id, text).

    ``lang_pred`` is the likeliest language, or ``und`` for texts that are
    NULL or have no letter; ``score`` (0 to 1) is its share of the weight of
    all languages. ``rejected`` marks texts unlike any learned language.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=SCORED_BYTES):
            found = models.predict(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(found["lang_pred"], pa.string()), pa.array(found["score"]), pa.array(found["rejected"])],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document; a fifth of the ids is held out from learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(documents, fit_languages(documents))
    held_out = fold_of(F.col("doc_id"), HELD_OUT_FOLDS) == HELD_OUT_FOLD
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
