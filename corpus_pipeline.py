"""Cleans a corpus for training: each stage works on what the one before it kept.

``run`` takes the documents of a folder through all stages; a caller may also
run the ``STAGES`` one by one. Between stages the documents are written as
Parquet, so a lost executor costs no more than the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlens.llm.exact_duplicates import mark_duplicates
from factorlens.llm.near_duplicates import near_duplicate_groups
from factorlens.llm.packing import pack_documents
from factorlens.llm.quality_classifier import fit_quality, keep_quality
from factorlens.llm.tables import keep_chosen, stored
from factorlens.llm.toxicity import fit_toxicity, keep_ordinary


def labelled(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The folder's documents and labels, from which the classifiers learn."""
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; each row is judged by its text alone."""
    return keep_quality(docs, fit_quality(*labelled(spark, sf_dir)))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents; each row is judged by its text alone, and NULL texts stay."""
    return keep_ordinary(docs, fit_toxicity(*labelled(spark, sf_dir)))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text, whatever the rows' ids; NULL and empty texts are the same text."""
    return keep_chosen(docs, mark_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, whatever the rows' ids; rows without words all stay."""
    return keep_chosen(docs, near_duplicate_groups)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences; returns their pieces."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the documents that all stages keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
