"""Table sinks and the day split on small hand-made rows (made up for the tests)."""

import datetime as dt
import glob

import pytest

from bazaar.operators.layers import report_rows
from bazaar.sources import tables
from bazaar.sources.tables import open_folders, overwrite_partitioned, overwrite_table, read_partition, write_verified
from tests.fixtures import landed_lines


def test_overwrite_is_idempotent(spark, scratch):
    df = report_rows(landed_lines(spark))
    overwrite_table(df, f"{scratch}/t")
    overwrite_table(df, f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 8


def test_overwriting_the_table_being_read_is_refused(spark, scratch):
    overwrite_table(report_rows(landed_lines(spark)), f"{scratch}/t")
    current = spark.read.parquet(f"{scratch}/t")
    with pytest.raises(ValueError):
        overwrite_table(current.where("qty = '1'"), f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 8


def test_verified_write_reports_both_counts(spark, scratch):
    report = write_verified(report_rows(landed_lines(spark)), f"{scratch}/v")
    assert (report.rows_written, report.rows_read) == (8, 8)


def test_partitioned_write_and_partition_read(spark, scratch):
    df = report_rows(landed_lines(spark))
    overwrite_partitioned(df, f"{scratch}/p", ["category"])
    got = read_partition(spark, f"{scratch}/p", "category", "kurta", df.schema)
    assert sorted(r["index"] for r in got.collect()) == [1, 4, 5]
    assert read_partition(spark, f"{scratch}/p", "category", "KURTA", df.schema).count() == 0


def test_landed_at_is_kept_as_an_instant(spark):
    row = landed_lines(spark).select("landed_at").first()
    assert row.landed_at == dt.datetime(2022, 4, 3, 6, 0, 0)


def test_folders_stay_open_only_during_the_write(spark, scratch):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with open_folders(spark, 2):
        assert int(spark.conf.get(name)) > 2
        rows = spark.range(100).selectExpr("id", "id % 2 AS side").coalesce(1)
        rows.write.partitionBy("side").parquet(f"{scratch}/t")
    assert spark.conf.get(name) == before
    stored = spark.read.parquet(f"{scratch}/t").groupBy("side").count().orderBy("side")
    assert [tuple(row) for row in stored.collect()] == [(0, 50), (1, 50)]


def test_rows_are_shuffled_only_for_many_folders(spark, scratch, monkeypatch):
    rows = spark.range(0, 4000, 1, 4).selectExpr("id", "CAST(id % 2 AS STRING) AS side")

    def files(name: str) -> int:
        assert write_verified(rows, f"{scratch}/{name}", partition_by=["side"]).rows_read == 4000
        return len(glob.glob(f"{scratch}/{name}/side=0/*.parquet"))

    assert files("few") == 4  # one of each task
    monkeypatch.setattr(tables, "MOST_OPEN_FOLDERS", 1)
    assert files("many") == 1
