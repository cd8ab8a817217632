"""A versioned, write-once home for the five stored tables.

Plain Parquet has no transactions, MERGE or keys, so the loader never
rewrites what it reads and never deletes anything. Every run of a batch is an
*attempt* with its own id, and writes only folders of that attempt::

    <table>/batch_id=<b>/attempt=<a>/       dimensions (sectors, securities):
                                            the whole new table as of batch b
    <table>/batch_id=<b>/attempt=<a>/       facts: only the rows batch b added
    quarantine/<feed>/batch_id=<b>/attempt=<a>/
    violations/batch_id=<b>/attempt=<a>/
    load_status/batch_id=<b>/attempt=<a>/   written last: the commit mark

An attempt is committed once its status folder is complete (Spark's
``_SUCCESS`` marker). ``base`` is the folder of the tables as they were
before any batch (read only); ``open_store`` records it in the store, so that
later batches may land in any folder. Attempt ids start with a number above that of
every batch committed before, so they sort by commit: a batch is computed from
the base plus *every* batch committed so far, whatever their dates, and a late
batch sees the ids and keys of newer ones. An attempt that stopped part-way is
finished by running the batch again; the stopped attempt's folders are simply
never read, and a reader never sees an uncommitted batch. One load runs at a
time.

Batch ids are names, such as a date with a digest of the batch's rows. Listing
committed attempts touches one small marker per batch, never data.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from factorlens.sources import schemas
from factorlens.sources.tables import Tables, scan_table, table_path

DIMENSIONS = ("sectors", "securities")
FACTS = ("daily_prices", "fundamentals", "analyst_estimates")
STATUS = "load_status"
BATCH = "batch_id"
ATTEMPT = "attempt"

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("prices_added", T.LongType()),
        T.StructField("fundamentals_added", T.LongType()),
        T.StructField("estimates_added", T.LongType()),
    ]
)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    p, fs = _fs(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file and not a folder."""
    p, fs = _fs(spark, path)
    return fs.getFileStatus(p).isFile()


def new_attempt() -> str:
    return uuid.uuid4().hex


def complete_attempts(spark: SparkSession, folder: str, key: str) -> dict[str, str]:
    """``{key value: folder}`` of one complete attempt per key under
    ``folder/<key>=*/attempt=*/``.

    An attempt is complete when Spark wrote its ``_SUCCESS`` marker. When a
    key has several complete attempts (a replay that also finished), they
    hold the same rows, and the smallest attempt id is taken.
    """
    pattern, fs = _fs(spark, os.path.join(folder, f"{key}=*", f"{ATTEMPT}=*", "_SUCCESS"))
    found: dict[str, str] = {}
    for status in fs.globStatus(pattern) or []:
        attempt_dir = status.getPath().getParent()
        value = attempt_dir.getParent().getName().split("=", 1)[1]
        path = attempt_dir.toString()
        if value not in found or path < found[value]:
            found[value] = path
    return found


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a folder that must not exist yet, and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Store:
    spark: SparkSession
    root: str
    base: str
    attempt: str = field(default_factory=new_attempt)

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def committed(self) -> dict[str, str]:
        """``{batch id: committed attempt id}`` for every committed batch."""
        status = complete_attempts(self.spark, self.path(STATUS), BATCH)
        return {b: p.rstrip("/").rsplit("=", 1)[1] for b, p in status.items()}

    def is_committed(self, batch_id: str) -> bool:
        return batch_id in self.committed()

    def history(self) -> list[tuple[str, str]]:
        """(batch id, attempt id) of every committed batch in the order of their commits."""
        return sorted(self.committed().items(), key=lambda item: item[1])

    def next_attempt(self) -> Store:
        """This store with an attempt id that sorts after all committed ones."""
        last = max((int(attempt.split("-")[0]) for _, attempt in self.history()), default=0)
        return replace(self, attempt=f"{last + 1:08d}-{new_attempt()}")

    def attempt_path(self, table: str, batch_id: str, attempt: str) -> str:
        return self.path(table, f"{BATCH}={batch_id}", f"{ATTEMPT}={attempt}")

    def batch_path(self, table: str, batch_id: str) -> str:
        """This attempt's folder of ``table`` for ``batch_id``."""
        return self.attempt_path(table, batch_id, self.attempt)

    def _latest_dimension(self, table: str, batches: list[tuple[str, str]]) -> DataFrame:
        for batch_id, attempt in reversed(batches):
            path = self.attempt_path(table, batch_id, attempt)
            if path_exists(self.spark, path):
                return self.spark.read.schema(schemas.STORED[table]).parquet(path)
        return scan_table(self.spark, self.base, table)

    def _facts(self, table: str, batches: list[tuple[str, str]]) -> DataFrame:
        base = scan_table(self.spark, self.base, table)
        paths = [self.attempt_path(table, b, a) for b, a in batches]
        paths = [p for p in paths if path_exists(self.spark, p)]
        if not paths:
            return base
        return base.unionByName(self.spark.read.schema(schemas.STORED[table]).parquet(*paths))

    def tables(self, upto: str | None = None) -> Tables:
        """The stored tables after every committed batch, or after ``upto`` and those committed before it."""
        batches = self.history()
        if upto is not None:
            batches = batches[: [b for b, _ in batches].index(upto) + 1]
        parts = {t: self._latest_dimension(t, batches) for t in DIMENSIONS}
        parts.update({t: self._facts(t, batches) for t in FACTS})
        return Tables(**parts)

    def table(self, name: str, upto: str | None = None) -> DataFrame:
        """One table after every committed batch, or up to ``upto``."""
        return getattr(self.tables(upto), name)

    def write_batch(self, df: DataFrame, table: str, batch_id: str) -> DataFrame:
        """Write this attempt's folder of ``table`` for ``batch_id`` and read it back."""
        return write_once(df, self.batch_path(table, batch_id))

    def read_batch(self, table: str, batch_id: str, schema: T.StructType) -> DataFrame:
        """``table``'s folder of the committed attempt of ``batch_id``."""
        attempt = self.committed()[batch_id]
        return self.spark.read.schema(schema).parquet(self.attempt_path(table, batch_id, attempt))


def create_tables(spark: SparkSession, folder: str) -> None:
    """Create the five stored tables, without rows, in a new ``folder``."""
    for name, schema in schemas.STORED.items():
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(table_path(folder, name))


def open_store(spark: SparkSession, root: str, folder: str) -> Store:
    """The store under ``root``, whatever folder its next batch lands in.

    A new store starts from the tables in ``folder``, or from empty ones if
    ``folder`` holds none, and writes down which: a store is never read
    against the tables of another batch's folder.
    """
    started = complete_attempts(spark, os.path.join(root, "start"), "from")
    if not started:
        base, kind = folder, "landed"
        if not path_exists(spark, table_path(folder, DIMENSIONS[0])):
            base, kind = os.path.join(root, "empty", new_attempt()), "empty"
            create_tables(spark, base)
        path, fs = _fs(spark, base)
        place = spark.createDataFrame([(fs.makeQualified(path).toString(),)], "folder string")
        write_once(place, os.path.join(root, "start", f"from={kind}", f"{ATTEMPT}={new_attempt()}"))
        started = complete_attempts(spark, os.path.join(root, "start"), "from")
    return Store(spark, root, spark.read.schema("folder string").parquet(min(started.values())).first().folder)


def compact(store: Store, folder: str) -> Tables:
    """Write the store's committed state as plain tables in a new ``folder``.

    The result is a base for a fresh store: every committed batch folded in,
    one dataset per table (``<folder>/<name>.parquet``), facts ordered by
    security and date. Nothing in the old store is changed or removed.
    """
    spark = store.spark
    for name, df in store.tables().as_dict().items():
        out = df
        if name in FACTS:
            date_col = schemas.FACT_DATE_COLUMN[name]
            out = df.repartitionByRange("security_id", date_col).sortWithinPartitions("security_id", date_col)
        out.write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))
    return Tables.load(spark, folder)
