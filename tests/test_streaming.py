"""Streaming ingestion of small landed files written by the test (all content made up)."""

import gzip
import os
import time

import pytest

from bazaar.schema import RAW_HEADERS, REPORT_COLUMNS
from bazaar.streaming.ingest import BRONZE_COLUMNS, BronzeWriter, ingest_available, read_bronze


def line(i, order="O-1", sku="S1", status="Shipped", category="Set"):
    values = {c: None for c in REPORT_COLUMNS}
    values.update(index=str(i), order_id=order, date="04-01-22", status=status, fulfilment="Amazon",
                  sales_channel="Storefront", sku=sku, category=category, size="M", asin="A-1", qty="1",
                  amount="10.00", b2b="False")
    return values


def cell(value):
    """CSV text of one field: NULL as nothing, empty text as a quoted empty field."""
    if value is None:
        return ""
    if value == "" or any(ch in value for ch in ',"\n'):
        return '"' + value.replace('"', '""') + '"'
    return value


def write_file(folder, name, rows, header=RAW_HEADERS, mtime=None):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    norm = [h.strip().lower().replace(" ", "_").replace("-", "_").replace(":", "") for h in header]
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(cell(r[n.lstrip("﻿")]) for n in norm) + "\n")
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


def ingest(spark, root):
    return ingest_available(spark, f"{root}/landing/*/*", f"{root}/bronze", f"{root}/checkpoint", timeout=300)


def bronze(spark, root):
    return read_bronze(spark, f"{root}/bronze").select(*BRONZE_COLUMNS)


def test_rerun_adds_nothing_and_new_file_adds_its_rows(spark, scratch):
    now = time.time()
    write_file(f"{scratch}/landing/1", "sales_a.csv", [line(0), line(1, sku="S2"), line(2)], mtime=now - 100)
    ingest(spark, scratch)
    ingest(spark, scratch)
    assert bronze(spark, scratch).count() == 3
    write_file(f"{scratch}/landing/2", "sales_b.csv", [line(i, order=f"O-{i}") for i in range(3, 8)], mtime=now - 50)
    ingest(spark, scratch)
    b = bronze(spark, scratch)
    assert b.count() == 8
    assert {r.source_file for r in b.select("source_file").distinct().collect()} == {"sales_a.csv", "sales_b.csv"}
    # An ingested file edited in place is not read again.
    write_file(f"{scratch}/landing/1", "sales_a.csv", [line(0), line(1), line(2), line(9)], mtime=now - 10)
    ingest(spark, scratch)
    assert bronze(spark, scratch).count() == 8


def test_redelivered_name_is_skipped(spark, scratch):
    now = time.time()
    write_file(f"{scratch}/landing/1", "sales_a.csv", [line(0), line(1)], mtime=now - 100)
    write_file(f"{scratch}/landing/2", "sales_a.csv", [line(0), line(1), line(5)], mtime=now - 50)
    ingest(spark, scratch)
    assert sorted(r["index"] for r in bronze(spark, scratch).collect()) == [0, 1]
    write_file(f"{scratch}/landing/3", "sales_a.csv", [line(7)], mtime=now - 5)
    ingest(spark, scratch)
    assert bronze(spark, scratch).count() == 2


def test_reordered_header_lands_by_name(spark, scratch):
    header = list(RAW_HEADERS)
    header[3], header[4] = header[4], header[3]
    header = [h.upper() for h in header]
    header[0] = "﻿" + header[0]
    write_file(f"{scratch}/landing/1", "sales_r.csv", [line(0, status="Cancelled")], header=header)
    ingest(spark, scratch)
    row = bronze(spark, scratch).collect()[0]
    assert (row.status, row.fulfilment, row["index"]) == ("Cancelled", "Amazon", 0)


def test_empty_landing_zone_ingests_nothing(spark, scratch):
    os.makedirs(f"{scratch}/landing", exist_ok=True)
    report = ingest(spark, scratch)
    assert report.batches == ()


def test_plain_append_stream_with_lineage(spark, scratch):
    from bazaar.sources.tables import read_csv
    from bazaar.streaming.ingest import add_lineage, append_stream

    write_file(f"{scratch}/landing/1", "sales_a.csv", [line(0), line(1)])
    schema = read_csv(spark, f"{scratch}/landing/1").schema
    stream = spark.readStream.schema(schema).options(header="true", quote='"', escape='"').csv(f"{scratch}/landing/*")
    query = append_stream(add_lineage(stream), f"{scratch}/out", f"{scratch}/out_checkpoint")
    query.awaitTermination(300)
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == 2
    assert {r.source_file for r in out.select("source_file").collect()} == {"sales_a.csv"}
    assert read_csv(spark, f"{scratch}/landing/1", infer=True).schema["index"].dataType.simpleString() == "int"


@pytest.mark.parametrize("options, expected", [({}, 2), ({"max_file_age": "7d"}, 1)])
def test_old_files_are_ingested_unless_an_age_is_set(spark, scratch, options, expected):
    now = time.time()
    write_file(f"{scratch}/landing/1", "sales_new.csv", [line(0)], mtime=now)
    ingest_available(spark, f"{scratch}/landing/*/*", f"{scratch}/bronze", f"{scratch}/checkpoint",
                     timeout=300, **options)
    write_file(f"{scratch}/landing/2", "sales_old.csv", [line(1, order="O-2")], mtime=now - 30 * 86400)
    ingest_available(spark, f"{scratch}/landing/*/*", f"{scratch}/bronze", f"{scratch}/checkpoint",
                     timeout=300, **options)
    assert bronze(spark, scratch).count() == expected


def test_line_breaks_and_row_counts(spark, scratch):
    r = line(0)
    r["ship_city"] = "NEW\nTOWN"
    write_file(f"{scratch}/landing/1", "sales_b.csv", [r, line(1)])
    assert ingest(spark, scratch).rows == 2
    assert {x.ship_city for x in bronze(spark, scratch).collect()} >= {"NEW\nTOWN"}


def test_few_tasks_look_up_many_files(spark, scratch, monkeypatch):
    name, take, during = "spark.sql.sources.parallelPartitionDiscovery.parallelism", BronzeWriter._take, []
    before = spark.conf.get(name)

    def noting(self, *args):
        during.append(int(self.spark.conf.get(name)))
        return take(self, *args)

    monkeypatch.setattr(BronzeWriter, "_take", noting)
    for i in range(50):
        write_file(f"{scratch}/landing/1", f"sales_{i}.csv", [line(i)])
    ingest(spark, scratch)
    assert bronze(spark, scratch).count() == 50
    assert during and max(during) < 50
    assert spark.conf.get(name) == before


def test_compressed_file_is_a_delivery_of_its_plain_name(spark, scratch):
    now = time.time()
    plain = write_file(f"{scratch}/plain", "sales_a.csv", [line(0), line(1, status="Shipped\nlate")])
    os.makedirs(f"{scratch}/landing/1")
    with open(plain, "rb") as source, gzip.open(f"{scratch}/landing/1/sales_a.csv.gz", "wb") as target:
        target.write(source.read())
    os.utime(f"{scratch}/landing/1/sales_a.csv.gz", (now - 100, now - 100))
    write_file(f"{scratch}/landing/2", "sales_a.csv", [line(7)], mtime=now - 50)
    ingest(spark, scratch)
    found = sorted((r["index"], r.status, r.source_file) for r in bronze(spark, scratch).collect())
    assert found == [(0, "Shipped", "sales_a.csv"), (1, "Shipped\nlate", "sales_a.csv")]


def test_lines_of_a_batch_are_kept_uncompressed(spark, scratch, monkeypatch):
    name = "spark.sql.inMemoryColumnarStorage.compressed"
    found, take = [], BronzeWriter._take

    def watched(writer, *args):
        found.append(spark.conf.get(name))
        return take(writer, *args)

    monkeypatch.setattr(BronzeWriter, "_take", watched)
    before = spark.conf.get(name)
    write_file(f"{scratch}/landing/1", "sales_a.csv", [line(0), line(1)])
    ingest(spark, scratch)
    assert (found, spark.conf.get(name)) == (["false"], before)
    assert bronze(spark, scratch).count() == 2
