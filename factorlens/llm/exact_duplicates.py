"""Exact duplicates by composable polynomial fingerprints.

A text's fingerprint is its length and the value of its bytes as a polynomial
modulo two primes. Fingerprints compose: that of ``a + b`` follows from those
of ``a`` and ``b``, the first shifted by the length of the second. So chunks
are hashed in parallel and combined afterwards, and a huge text is dealt out
over many tasks. Texts with equal fingerprints are compared chunk by chunk
before they count as equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlens.llm.tables import null_safe_join, sifted, stored
from factorlens.llm.texts import text_blocks, text_bytes

PRIMES = (2147483647, 2147483629)
BASES = (1000003, 1299709)
ROW = 256
HUGE_CHARS = 1 << 20
COMPARED_CHARS = 1 << 16
SALT_ROWS = 1000
PRINT = ["length", "value1", "value2"]


def powers(base: int, prime: int, n: int) -> np.ndarray:
    """base ** (n - 1), ..., base, 1, modulo prime."""
    out = np.ones(1, dtype=np.int64)
    while len(out) < n:
        out = np.concatenate((out * pow(base, len(out), prime) % prime, out))
    return out[len(out) - n :]


ROW_POWERS = np.stack([powers(b, p, ROW) for b, p in zip(BASES, PRIMES, strict=True)], axis=1).astype(np.float64)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The length in bytes and the two values of each text, as columns. NULL counts as empty.

    A text is a number of rows of 256 bytes, the first filled up with zeros,
    which add nothing to a value. Rows are hashed at once by one matrix
    product (exact in doubles: sums stay under 2 ** 47) and then combined.
    """
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    rows = -(-sizes // ROW)
    ends = np.cumsum(rows)
    padded = np.zeros(int(rows.sum()) * ROW, dtype=np.uint8)
    padded[np.arange(len(data)) + np.repeat(ends * ROW - offsets[1:], sizes)] = data
    hashed = (padded.reshape(-1, ROW).astype(np.float64) @ ROW_POWERS).astype(np.int64)
    after = np.repeat(ends, rows) - 1 - np.arange(len(hashed))
    out = np.zeros((len(sizes), 3), dtype=np.int64)
    out[:, 0] = sizes
    filled = np.flatnonzero(rows)
    for k, (base, prime) in enumerate(zip(BASES, PRIMES, strict=True)):
        if len(filled):
            shift = powers(pow(base, ROW, prime), prime, int(rows.max()))[::-1]
            parts = hashed[:, k] % prime * shift[after] % prime
            out[filled, k + 1] = np.add.reduceat(parts, (ends - rows)[filled]) % prime
    return out


def combine(left: tuple[int, int, int], right: tuple[int, int, int]) -> tuple[int, int, int]:
    """The fingerprint of a text from those of its two parts."""
    values = ((x * pow(b, right[0], p) + y) % p for x, y, b, p in zip(left[1:], right[1:], BASES, PRIMES, strict=True))
    return (left[0] + right[0], *values)


def hash_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the fingerprint of ``text`` for each row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = fingerprints(block.column("text"))
            yield pa.RecordBatch.from_arrays([*(block.column(k) for k in keys), *map(pa.array, found.T)], [*keys, *PRINT])

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.select(*keys).schema)
    return rows.select(*keys, "text").mapInArrow(run, f"{kinds}, length long, value1 long, value2 long")


def chunks(text: Column, chars: int) -> Column:
    """The text cut in one pass into pieces of ``chars`` characters; an empty text is one empty piece."""
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chars}}}"), F.lit(0)))


def hash_huge(texts: DataFrame, chars: int) -> DataFrame:
    """As ``hash_rows`` for texts whose chunks are hashed by many tasks and then combined."""
    keys = ["doc_id", "text_sha256"]
    pieces = texts.select(*keys, F.posexplode(chunks(F.col("text"), chars)).alias("position", "text")).repartition("doc_id", "position")
    hashed = hash_rows(pieces, [*keys, "position"]).groupBy(*keys, "position", *PRINT).count()

    @F.udf("struct<length: long, value1: long, value2: long>")
    def whole(parts):
        return reduce(combine, ((p["length"], p["value1"], p["value2"]) for p in parts))

    joined = hashed.groupBy(*keys).agg(F.max("count").alias("rows"), F.sort_array(F.collect_list(F.struct("position", *PRINT))).alias("parts"))
    again = F.explode(F.expr("array_repeat(0, int(rows))"))  # a repeated row stays repeated
    return joined.select(*keys, whole("parts").alias("whole"), again).select(*keys, "whole.*")


def same_texts(texts: DataFrame, prints: DataFrame, chars: int = COMPARED_CHARS) -> DataFrame:
    """(doc_id, text_sha256, keep_id) of the documents whose text another row has too.

    Of each set of equal fingerprints the row with the largest doc_id leads.
    The others are compared with it chunk by chunk; those that differ form the
    next round's sets, so equal fingerprints of different texts do no harm.
    Large sets are salted: their leader is repeated once for every thousand rows.
    """
    found = None
    left = prints.groupBy("doc_id", "text_sha256", *PRINT).agg(F.count("*").alias("rows"))
    while True:
        sets = left.groupBy(*PRINT).agg(F.sum("rows").alias("size"), F.max(F.struct("doc_id", "text_sha256")).alias("leader")).where("size > 1")
        sets = stored(sets)  # so that Spark can split the join of a set that very many rows share
        members = stored(left.join(sets, PRINT).withColumn("salts", F.expr(f"int(size div {SALT_ROWS}) + 1")))
        if members.isEmpty():
            return found if found is not None else members.select("doc_id", "text_sha256", F.col("doc_id").alias("keep_id"))
        wanted = sifted(texts, F.col("doc_id"), members, F.col("doc_id"))
        pieces = null_safe_join(wanted, members, ["doc_id", "text_sha256"]).select(
            "doc_id", "text_sha256", "leader", "salts", "rows", *PRINT, F.posexplode(chunks(F.col("text"), chars)).alias("position", "piece")
        )
        is_leader = F.struct("doc_id", "text_sha256") == F.col("leader")
        leading = pieces.where(is_leader).select("leader", "position", F.col("piece").alias("led"), F.explode(F.sequence(F.lit(1), F.col("salts"))).alias("salt"))
        salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.col("salts")).cast("int") + 1)
        equal = F.bool_and(F.coalesce(F.col("piece") == F.col("led"), F.lit(False))).alias("equal")
        compared = stored(
            salted.join(leading.distinct(), ["leader", "position", "salt"], "left").groupBy("doc_id", "text_sha256", "leader", "rows", *PRINT).agg(equal)
        )
        same = compared.where("equal").select("doc_id", "text_sha256", F.col("leader.doc_id").alias("keep_id"))
        found = same if found is None else found.unionByName(same)
        left = compared.where("NOT equal").select("doc_id", "text_sha256", *PRINT, "rows")
        if left.isEmpty():
            return found


def mark_duplicates(documents: DataFrame, huge_chars: int = HUGE_CHARS) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for each row of ``documents`` (doc_id, text).

    Texts are equal when identical; NULL counts as empty, and all empty texts
    are equal. The row with the largest doc_id is kept; NULL is less than any.
    Repeated rows count in ``group_size`` and are returned as often as they
    came, all with the same verdict.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.sha2(text, 256).alias("text_sha256"))
    keys, size = ["doc_id", "text_sha256"], F.octet_length("text")
    prints = stored(hash_rows(texts.where(size <= huge_chars), keys).unionByName(hash_huge(texts.where(size > huge_chars), huge_chars)))
    same = same_texts(texts, prints)
    marked = null_safe_join(prints, same, keys, "left").select(*keys, F.coalesce("keep_id", "doc_id").alias("keep_id"))
    sizes = marked.groupBy("keep_id", "text_sha256").agg(F.count("*").alias("group_size"))
    return null_safe_join(marked, sizes, ["keep_id", "text_sha256"]).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the exact duplicates among all documents."""
    return mark_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
