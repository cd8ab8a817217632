"""Importance resampling of documents towards a target distribution.

Words and pairs of words are hashed into a fixed number of buckets. What a
bucket is worth is how much likelier it is in the target texts than in the
corpus, and a document's weight is the mean worth of its features, looked up
in one array. Weights get Gumbel noise that depends on the document's id
alone, so that taking the highest scores draws without replacement in
proportion to the weights, and the same documents again in every run.

The cut-off score is found without sorting the corpus: each round, every
partition names the median of the scores it has left, and the median of these,
weighted by how many scores each stands for, splits the rest. At least a
quarter is discarded each time. Only the winners are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlens.llm.statistics import byte_set
from factorlens.llm.tables import stored
from factorlens.llm.texts import BLOCK_BYTES, LOWER, encode_values, pair_numbers, text_blocks, text_bytes, text_parts
from factorlens.operators.ranking import rank_over

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
GAIN_SCALE = 1000
SORTED = 1 << 16
# Features are runs of letters, digits and all characters outside ASCII.
BLANK = ~byte_set(bytes([*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]))
LOWER_BYTES = LOWER.astype(np.uint8)


def features(data: np.ndarray, offsets: np.ndarray, first_row: int = 0, repeated: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of each word and each pair of neighbouring words, and the row of each word.

    ``repeated`` says that the first word belongs to the part before, so only
    the pair that it begins is new. Equal words and pairs are hashed once.
    """
    data, edge = LOWER_BYTES[data], np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    inside = ~BLANK[data]
    outside = np.concatenate(([True], ~inside, [True]))
    starts = np.flatnonzero(inside & (edge[:-1] | outside[:-2]))
    ends = np.flatnonzero(inside & (edge[1:] | outside[2:])) + 1
    row = np.searchsorted(offsets, starts, side="right") - 1 + first_row
    number = encode_values(data[inside], ends - starts)
    at = np.unique(number, return_index=True)[1]
    words = [data[a:b].tobytes() for a, b in zip(starts[at], ends[at], strict=True)]
    hashes = [zlib.crc32(word) for word in words]
    left = np.flatnonzero(row[1:] == row[:-1])
    pair = pair_numbers(number[left], number[left + 1])
    once = left[np.unique(pair, return_index=True)[1]]
    pairs = [zlib.crc32(b" " + words[b], hashes[a]) for a, b in zip(number[once].tolist(), number[once + 1].tolist(), strict=True)]
    own = slice(int(repeated), None)
    found = np.concatenate((np.array(hashes, dtype=np.int64)[number][own], np.array(pairs, dtype=np.int64)[pair]))
    return np.concatenate((row[own], row[left])), found % BUCKETS, row[own]


def feature_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``features`` of a block of texts; a last text over the block size is worked through in parts."""
    data, offsets = text_bytes(texts)
    short = len(texts) - int(offsets[-1] - offsets[-2] > BLOCK_BYTES)
    yield features(data[: offsets[short]], offsets[: short + 1])
    for number, part in enumerate(text_parts(data[offsets[short] :], BLANK, shared=1)):
        yield features(part, np.array([0, len(part)]), short, number > 0)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for block in text_blocks(batches):
            for _, bucket, _ in feature_blocks(block.column("text")):
                total += np.bincount(bucket, minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in counted.collect():  # one row per bucket
        out[bucket] = n
    return out


def bucket_gains(documents: DataFrame, target: DataFrame) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in ``target`` than in ``documents``, rounded down."""
    s, t = bucket_counts(documents), bucket_counts(target)
    ratio = (t + 1) * float(s.sum() + BUCKETS) / ((s + 1) * float(t.sum() + BUCKETS))
    return np.floor(GAIN_SCALE * np.log(ratio)).astype(np.int64)


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of each row of ``documents`` (doc_id, text); no features weigh 0."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words, count, total = np.zeros((3, block.num_rows), dtype=np.int64)
            for row, bucket, found in feature_blocks(block.column("text")):
                words += np.bincount(found, minlength=block.num_rows)
                count += np.bincount(row, minlength=block.num_rows)
                total += np.bincount(row, gains[bucket], block.num_rows).astype(np.int64)  # exact: sums stay under 2 ** 53
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *map(pa.array, (words, count, total // np.maximum(count, 1)))], ["doc_id", "n_words", "n_features", "weight"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def gumbel(doc_id: Column, seed: int = SEED) -> Column:
    """A thousand times a Gumbel number that depends on the id and the seed only, rounded down."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digits, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-GAIN_SCALE * F.log(-F.log(share)))


def medians(keys: DataFrame) -> pd.DataFrame:
    """The number of rows and the middle one of ``keys`` (down, id) in each partition."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([batch.column(c).to_numpy() for c in ("down", "id")]) for batch in batches]
        down, id = np.concatenate(parts, axis=1) if parts else np.zeros((2, 0), dtype=np.int64)
        if len(down):
            middle = np.lexsort((id, down))[(len(down) - 1) // 2]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (len(down), down[middle], id[middle])], ["n", "down", "id"])

    return keys.mapInArrow(run, "n long, down long, id long").toPandas().sort_values(["down", "id"])


def cutoff(keys: DataFrame, wanted: int) -> tuple[int, int]:
    """The ``wanted``-th row of ``keys`` (down, id) in ascending order.

    Each round splits what is left at the weighted median of the partitions'
    medians. The last ``SORTED`` rows are sorted.
    """
    left, key = keys, F.struct("down", "id")
    while (n := left.count()) > SORTED:
        found = medians(left)
        middle = found.iloc[int(np.searchsorted(found.n.cumsum(), n / 2))]
        pivot = F.struct(F.lit(int(middle.down)).alias("down"), F.lit(int(middle.id)).alias("id"))
        before, same = left.agg(F.count_if(key < pivot), F.count_if(key == pivot)).first()
        if wanted <= before:
            left = left.where(key < pivot)
        elif wanted <= before + same:
            return int(middle.down), int(middle.id)
        else:
            left, wanted = left.where(key > pivot), wanted - before - same
        left = stored(left)
    return tuple(left.orderBy("down", "id").offset(wanted - 1).first())


def resample(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and rank for each row of ``documents`` (doc_id, text).

    Of the documents with ``min_words`` words or more, ``percent`` in a
    hundred are drawn: those whose weight and noise add up to most, ties to
    the smaller doc_id. ``rank`` is their place in that order, NULL for all
    others. NULL and empty texts have no features and weigh 0; a missing
    doc_id is last among ties. Repeated rows each count.
    """
    weighed = weigh(documents, bucket_gains(documents, target))
    last = F.lit((1 << 63) - 1)
    scored = stored(weighed.withColumn("down", -(F.col("weight") + gumbel(F.col("doc_id")))).withColumn("id", F.coalesce("doc_id", last)))
    entered = F.col("n_words") >= min_words
    drawn = scored.where(entered).count() * percent // 100
    found = ["doc_id", "n_features", "weight", (-F.col("down")).alias("score")]
    if not drawn:
        return scored.select(*found, F.lit(None).cast("long").alias("rank"))
    down, id = cutoff(scored.where(entered).select("down", "id"), drawn)
    wins = entered & ((F.col("down") < down) | ((F.col("down") == down) & (F.col("id") <= id)))
    ranked = rank_over(scored.where(wins), [F.col("down").asc(), F.col("id").asc()], "rank", method="row_number")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))  # repeated rows may straddle the cut-off
    return ranked.select(*found, rank.alias("rank")).unionByName(scored.where(~wins).select(*found, F.lit(None).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents by their likeness to the benchmark texts."""
    return resample(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
