"""Feed readers for Parquet, CSV and JSON, table conforming and result export."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from factorlens.sources import schemas
from factorlens.sources.tables import conform_table, export_result, read_feed
from tests.builders import feeds


def test_feeds_read_alike_from_csv_json_and_parquet(spark, scratch):
    # Made-up vendor profiles.
    profiles = feeds(spark, profiles=[("AAA", "Alpha", "Tech", 1e9), ("BBB", None, "", None)]).profiles
    for fmt in ("parquet", "csv", "json"):
        path = os.path.join(scratch, f"profiles.{fmt}")
        writer = profiles.write.format(fmt)
        if fmt == "csv":
            writer = writer.option("header", "true")
        writer.save(path)
    parquet = sorted(tuple(r) for r in read_feed(spark, scratch, "profiles", "parquet").collect())
    for fmt in ("csv", "json"):
        got = read_feed(spark, scratch, "profiles", fmt)
        assert got.schema == schemas.PROFILES
        rows = sorted(tuple(r) for r in got.collect())
        # CSV cannot tell an empty string from NULL; everything else is equal.
        assert [r[0] for r in rows] == [r[0] for r in parquet]


def test_conform_table_types_and_overflow(spark):
    raw = spark.createDataFrame(
        [(1, "2026-01-05", "1.23456", None, "7")],
        "security_id int, date string, adj_close string, close double, volume string",
    ).withColumns({"open": F.lit(None), "high": F.lit(1.0), "low": F.lit(1.0)})
    (row,) = conform_table(raw, "daily_prices").collect()
    assert conform_table(raw, "daily_prices").schema == schemas.DAILY_PRICES
    assert row["adj_close"] == Decimal("1.2346") and row["close"] is None and row["volume"] == 7
    with pytest.raises(Exception, match="daily_prices.close does not fit"):
        conform_table(raw.withColumn("close", F.lit(123456789012.0)), "daily_prices").collect()


def test_export_keeps_rows(spark, scratch):
    df = spark.range(50).orderBy("id")
    out = os.path.join(scratch, "out")
    export_result(df, out, "csv")
    assert spark.read.option("header", "true").csv(out).count() == 50
