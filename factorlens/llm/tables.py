"""Written intermediate tables and filtered joins of the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlens.session import work_dir

MOST_FILTER_WORDS = 1 << 22


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    Later stages then read the table, also after executors are lost, and the
    work behind it is done once.
    """
    path = work_dir(df.sparkSession, "texts", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once with a number ``name`` for each row, so that equal rows can be told apart."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()))


def unused(df: DataFrame, name: str) -> str:
    """A column name beginning with ``name`` that ``df`` does not have in any spelling of upper and lower case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def filter_words(keys: DataFrame, most: int = MOST_FILTER_WORDS) -> int:
    """The size of a filter for ``keys``: 64 bits for each, but at most 64 MB, so that it can be broadcast."""
    return min(keys.count() + 1, most)


def key_filter(keys: DataFrame, key: Column, words: int) -> DataFrame:
    """One bit for each hash value of ``keys``: at most ``words`` rows of 64 bits, whatever the size of ``keys``."""
    slots = keys.select(F.pmod(F.xxhash64(key), F.lit(words * 64)).alias("slot"))
    return slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits"))


def marked(rows: DataFrame, key: Column, keys: DataFrame, keys_key: Column, name: str, words: int | None = None) -> DataFrame:
    """``rows`` with a column ``name``: false only where the key is certainly not in ``keys``.

    The filter's bound is why it may be broadcast. Beyond a hundred million keys
    it marks more and more other rows, which costs time and changes no result.
    """
    words = words or filter_words(keys)
    at = rows.withColumn(name, F.pmod(F.xxhash64(key), F.lit(words * 64)))
    bits = key_filter(keys, keys_key, words).select(F.struct("word", "bits").alias(f"{name}_filter"))
    found = at.join(F.broadcast(bits), F.expr(f"`{name}` div 64 = `{name}_filter`.word"), "left")
    held = F.expr(f"coalesce(shiftrightunsigned(`{name}_filter`.bits, int(`{name}` % 64)) & 1, 0) = 1")
    return found.select(*(F.col(f"`{c}`") for c in rows.columns), held.alias(name))


def sifted(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column) -> DataFrame:
    """``rows`` without most of those whose key is not in ``wanted``, so that the join that follows moves few of them."""
    maybe = unused(rows, "maybe")
    return marked(rows, key, wanted, wanted_key, maybe).where(F.col(maybe)).drop(maybe)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``left`` with the other columns of ``right``, joined on ``keys``; a NULL key equals NULL."""
    other = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    return left.join(other, F.expr(" AND ".join(f"{key} <=> _{key}" for key in keys)), how).drop(*(f"_{key}" for key in keys))


def without(rows: DataFrame, dropped: DataFrame, key: str, words: int | None = None) -> DataFrame:
    """``rows`` whose ``key`` is not in the one column of ``dropped``; only rows that may be are shuffled to find out."""
    maybe = unused(rows, "maybe")
    other = unused(rows, "dropped")
    dropped = dropped.toDF(other)
    seen = marked(rows, F.col(key), dropped, F.col(other), maybe, words)
    checked = seen.where(F.col(maybe)).join(dropped, F.col(key) == F.col(other), "left_anti")
    return seen.where(~F.col(maybe)).unionByName(checked).drop(maybe)


def keep_chosen(documents: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``documents`` for which ``judge`` returns ``kept``, with all their columns.

    ``judge`` takes (doc_id, text) and returns doc_id and kept. It gets a number of the row's own as
    doc_id, as ids of documents may be NULL or shared by different texts.
    """
    row = unused(documents, "row")
    rows = numbered(documents, row)
    judged = judge(rows.select(F.col(row).alias("doc_id"), "text"))
    return without(rows, stored(judged.where("NOT kept").select("doc_id")), row).drop(row)
