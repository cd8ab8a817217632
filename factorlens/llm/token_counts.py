"""Token counts by source, language and tokenizer version, kept up by signed changes.

A ledger holds the sums of each batch of changes: documents that come in count
positive, documents that go count negative, and a document whose count was
revised is taken out with its old count and put in with its new one. Totals
are the sum over the batches, so they do not depend on the order in which
batches arrive, and no document is counted again. A batch is written under its
own name and counts once it is complete; committing the same name again
changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlens.llm.tables import stored
from factorlens.llm.texts import text_blocks
from factorlens.llm.tokens import block_tokenizer
from factorlens.session import work_dir
from factorlens.sources.store import complete_attempts, new_attempt, write_once

KEYS = ["source", "lang", "tokenizer"]
SUMS = ["documents", "tokens"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, source, lang, tokenizer and n_tokens for each row of ``documents``.

    ``tokenizer`` is the vocabulary file; its name without the ending is the
    version in the counts. NULL and empty texts have no tokens.
    """
    version = os.path.splitext(os.path.basename(tokenizer))[0]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = block_tokenizer(tokenizer)
        for block in text_blocks(batches):
            _, offsets = tokens.encode(block.column("text"))
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in ("doc_id", "source", "lang")), pa.array(np.diff(offsets))], ["doc_id", "source", "lang", "n_tokens"])

    read = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    return read.mapInArrow(run, "doc_id long, source string, lang string, n_tokens long").withColumn("tokenizer", F.lit(version))


def inserted(counts: DataFrame) -> DataFrame:
    return counts.select(*KEYS, F.lit(1).alias("sign"), "n_tokens")


def deleted(counts: DataFrame) -> DataFrame:
    return counts.select(*KEYS, F.lit(-1).alias("sign"), "n_tokens")


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """The changes from ``before`` to ``after``, two versions of the counts of the same documents."""
    return deleted(before).unionByName(inserted(after))


@dataclass(frozen=True)
class TokenLedger:
    """The committed batches under ``root``, a folder that all executors reach."""

    spark: SparkSession
    root: str

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add the sums of ``changes`` under the name ``batch``; False if that batch is there already.

        Changes are summed before they are shuffled, so a source that holds
        much of the corpus is no burden. A run that stopped part-way left no
        complete folder and is simply repeated.
        """
        if batch in complete_attempts(self.spark, self.root, "batch"):
            return False
        sums = changes.groupBy(*KEYS).agg(F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).cast("long").alias("tokens"))
        write_once(sums, os.path.join(self.root, f"batch={batch}", f"attempt={new_attempt()}"))
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of each source, language and tokenizer that has documents left."""
        folders = sorted(complete_attempts(self.spark, self.root, "batch").values())
        if not folders:
            return self.spark.createDataFrame([], TOTALS)
        sums = self.spark.read.schema(TOTALS).parquet(*folders).groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS))
        return sums.where("documents <> 0 OR tokens <> 0")


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The totals of all documents, from a new ledger.

    About half of the documents are then taken out, entered again before they
    are counted, and revised to their right counts. These batches cancel out,
    so the totals cover every row of the table.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counts = stored(count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer))
    some = counts.where(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)
    uncounted = some.withColumn("n_tokens", F.lit(0))
    ledger = TokenLedger(spark, work_dir(spark, "token-ledger", new_attempt()))
    ledger.commit("load", inserted(counts))
    ledger.commit("removal", deleted(some))
    ledger.commit("return", inserted(uncounted))
    ledger.commit("revision", revised(uncounted, some))
    return ledger.totals()
