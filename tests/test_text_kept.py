"""Text comes back from every sink and report exactly as it went in."""

import pytest
from pyspark.sql import functions as F

from bazaar.operators.profile import crosstab_share
from bazaar.sources import storage
from bazaar.sources.tables import overwrite_partitioned, read_csv, read_partition, unmark_text, write_verified


def test_empty_and_missing_partition_values_stay_apart(spark, scratch):
    rows = [(1, ""), (2, None), (3, "Set")]
    df = spark.createDataFrame(rows, "id long, category string")
    overwrite_partitioned(df, f"{scratch}/t", ["category"])
    found = spark.read.parquet(f"{scratch}/t").withColumn("category", unmark_text(F.col("category")))
    assert sorted(map(tuple, found.select("id", "category").collect())) == rows
    for number, value in rows:
        assert [r.id for r in read_partition(spark, f"{scratch}/t", "category", value).collect()] == [number]
    assert write_verified(df, f"{scratch}/v", partition_by=["category"]).rows_written == 3


def test_csv_with_columns_in_another_order_is_refused(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as f:
        f.write("b,a\n1,2\n")
    with pytest.raises(Exception, match="CSV header"):
        read_csv(spark, f"{scratch}/a.csv", schema=spark.createDataFrame([], "a string, b string").schema).collect()


def test_shares_tell_similar_names_apart(spark):
    rows = [("x", "Shipped"), ("x", "SHIPPED"), ("x", "in transit."), ("x", "a`b"), ("y", "Shipped"), ("y", None)]
    found = crosstab_share(spark.createDataFrame(rows, "kind string, status string"), "kind", "status").collect()
    assert {(r.kind, r.status): r.share_pct for r in found} == {
        **{("x", status): 25.0 for _, status in rows[:4]},
        **{("y", status): 0.0 for _, status in rows[1:4]},
        ("y", "Shipped"): 100.0,
    }


def test_clusters_need_a_shared_folder(monkeypatch):
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="share"):
        storage.shared_root(Session())
