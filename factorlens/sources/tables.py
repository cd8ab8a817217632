"""Readers for the stored tables and the landed vendor feeds.

A folder holds one Parquet dataset per table (``<dir>/<name>.parquet``). Every
read declares its schema, so Spark never infers types and Parquet pushdown and
column pruning apply to whatever a screen selects.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlens.sources import schemas


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schemas.STORED[name]).parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed vendor feed with its declared schema.

    ``fmt`` may be ``parquet``, ``csv`` (with a header row) or ``json``; the
    schema is the same for all three.
    """
    reader = spark.read.schema(schemas.FEEDS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    path = table_path(folder, name) if fmt == "parquet" else os.path.join(folder, f"{name}.{fmt}")
    return reader.load(path)


def read_profiles(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_feed(spark, folder, "profiles", fmt)


def read_price_bars(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_feed(spark, folder, "price_bars", fmt)


def read_statements(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_feed(spark, folder, "statements", fmt)


def read_wide_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Read statements delivered as wide sheets, one column per quarter, into the rows of ``read_statements``.

    ``folder`` has the Parquet files of each statement in a sub-folder
    ``income`` or ``balance``, with a row per symbol and line item. The date columns differ
    from file to file; files with the same columns are read together. Every quarter
    of a sheet counts as reported for each of its symbols, also where its cells are empty.
    """
    parts = [spark.createDataFrame([], schemas.STATEMENTS)]
    for statement in ("income", "balance"):
        sheets: dict[tuple[str, ...], list[str]] = {}
        for path in data_files(spark, os.path.join(folder, statement)):
            sheets.setdefault(tuple(sorted(spark.read.parquet(path).columns)), []).append(path)
        for columns, paths in sorted(sheets.items()):
            periods = [c for c in columns if c not in ("symbol", "line_item")]
            schema = T.StructType([T.StructField(c, T.StringType() if c not in periods else T.DoubleType()) for c in columns])
            long = spark.read.schema(schema).parquet(*paths).unpivot(["symbol", "line_item"], [F.col(f"`{c}`") for c in periods], "period_end", "value")
            typed = long.select("symbol", F.lit(statement).alias("statement"), F.col("period_end").cast("date").alias("period_end"), "line_item", "value")
            parts.append(typed)
    return reduce(DataFrame.unionByName, parts)


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """The Parquet files anywhere under ``folder``, none if it does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    found, files = [], fs.listFiles(path, True) if fs.exists(path) else None
    while files is not None and files.hasNext():
        name = files.next().getPath()
        if name.getName().endswith(".parquet"):
            found.append(name.toString())
    return sorted(found)


def read_earnings(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_feed(spark, folder, "earnings", fmt)


@dataclass(frozen=True)
class Tables:
    """The five stored tables a screen reads."""

    sectors: DataFrame
    securities: DataFrame
    daily_prices: DataFrame
    fundamentals: DataFrame
    analyst_estimates: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Tables":
        return cls(**{name: scan_table(spark, folder, name) for name in schemas.STORED})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.STORED}


@dataclass(frozen=True)
class Feeds:
    """One landed vendor batch: four feeds, every field nullable."""

    profiles: DataFrame
    price_bars: DataFrame
    statements: DataFrame
    earnings: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "Feeds":
        return cls(**{name: read_feed(spark, folder, name, fmt) for name in schemas.FEEDS})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.FEEDS}


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Select a stored table's declared columns, in order, with its types.

    Decimals round to their scale. A value that does not fit its type fails
    the job and names the column, so none is lost unnoticed; rows that break
    the table's rules are listed by
    :func:`factorlens.plans.maintenance.validate_stored_tables`.
    """

    def fitted(field: T.StructField) -> Column:
        value = F.col(field.name)
        cast = value.try_cast(field.dataType)
        message = F.concat(F.lit(f"{name}.{field.name} does not fit {field.dataType.simpleString()}: "), value.cast("string"))
        return F.when(value.isNotNull() & cast.isNull(), F.raise_error(message)).otherwise(cast).alias(field.name)

    return df.select(*map(fitted, schemas.STORED[name].fields))


def export_result(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a screen's rows for delivery to a new folder, keeping its sort order.

    ``fmt`` is ``parquet``, ``csv`` (with a header row) or ``json``. A sorted
    DataFrame is written as ordered part files.
    """
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
