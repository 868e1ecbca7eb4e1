"""Cleaning and gold tables on eight hand-made lines with every kind of flaw."""

import datetime as dt

from bazaar.operators import clean, marts, profile
from bazaar.operators.layers import bronze_rows
from tests.fixtures import landed_lines


def silver(spark):
    return clean.silver_rows(bronze_rows(landed_lines(spark)))


def test_silver_keeps_lowest_index_per_line(spark):
    rows = silver(spark).orderBy("index").select("index", "ship_postal_code").collect()
    assert [(r["index"], r.ship_postal_code) for r in rows] == [
        (0, "400081"), (1, "400081"), (3, "560085"), (4, None), (5, "12345"), (6, "600001"),
    ]


def test_silver_types_and_defaults(spark):
    by_index = {r["index"]: r for r in silver(spark).collect()}
    assert by_index[4].status == "Unknown"
    assert by_index[3].courier_status == "Unknown"
    assert by_index[3].amount == 0.0 and by_index[3].currency == "INR"
    assert by_index[5].qty is None and by_index[5].date is None
    assert by_index[0].date == dt.date(2022, 4, 1)
    assert silver(spark).columns == list(clean.SALES_SPEC.columns)


def test_daily_revenue(spark):
    rows = [tuple(r) for r in marts.daily_revenue(silver(spark)).collect()]
    assert rows == [
        (None, 10.0, None, 1, 1),
        (dt.date(2022, 4, 1), 150.35, 3, 1, 2),
        (dt.date(2022, 4, 2), 25.0, 2, 2, 2),
    ]


def test_category_revenue(spark):
    rows = [tuple(r) for r in marts.category_revenue(silver(spark)).collect()]
    assert rows == [("Set", 105.1, 2, 2, 2), ("kurta", 80.25, 3, 3, 3)]


def test_status_fulfillment(spark):
    rows = [tuple(r) for r in marts.status_fulfillment(silver(spark)).collect()]
    assert rows == [("Cancelled", "Merchant", 1, 0.0), ("Shipped", "Amazon", 2, 165.35), ("Unknown", "Merchant", 1, 20.0)]


def test_gold_tables_share_total_revenue(spark):
    s = silver(spark)
    totals = [
        round(sum(r.total_revenue for r in t.collect()), 2)
        for t in (marts.daily_revenue(s), marts.category_revenue(s), marts.status_fulfillment(s))
    ]
    assert totals[0] == totals[1] == totals[2] == 185.35


def test_cleaning_twice_changes_nothing(spark):
    once = silver(spark)
    twice = clean.deduplicate(once, clean.SALES_SPEC.key, clean.SALES_SPEC.survivor_order)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_result_does_not_depend_on_partitioning(spark):
    base = landed_lines(spark)
    a = marts.daily_revenue(clean.silver_rows(bronze_rows(base))).collect()
    b = marts.daily_revenue(clean.silver_rows(bronze_rows(base.repartition(7, "sku")))).collect()
    assert a == b


def test_keep_latest_prefers_later_delivery(spark):
    first = landed_lines(spark)
    # A later file carries line O-1/S1 again with a new status and a higher index.
    later = landed_lines(
        spark,
        rows=[(9, "O-1", "04-01-22", "Shipped - Delivered to Buyer", "Amazon", "S1", "Set", "Shipped", "1", "INR",
               "100.10", "MH", "400081.0")],
        landing_file="sales_04_05_22_0000.csv",
        landed_at=dt.datetime(2022, 4, 6, 6, 0, 0),
    )
    latest = clean.keep_latest(bronze_rows(first.unionByName(later)))
    row = latest.where("order_id = 'O-1' AND sku = 'S1'").collect()[0]
    assert (row["index"], row.status) == (9, "Shipped - Delivered to Buyer")
    first_kept = clean.silver_rows(bronze_rows(first.unionByName(later)))
    assert first_kept.where("order_id = 'O-1' AND sku = 'S1'").collect()[0]["index"] == 0


def test_redelivered_file_counts_once(spark):
    first = landed_lines(spark)
    again = landed_lines(spark, landed_at=dt.datetime(2022, 4, 9, 6, 0, 0))
    assert bronze_rows(first.unionByName(again)).count() == 8


def test_quarantine_split_accounts_for_every_row(spark):
    bronze = bronze_rows(landed_lines(spark))
    accepted, rejected = clean.split_malformed(bronze)
    reasons = {r["index"]: r.reasons for r in rejected.collect()}
    assert reasons == {5: ["date", "qty"]}
    assert accepted.count() + rejected.count() == 8


def test_address_rules(spark):
    s = silver(spark)
    filled = {r["index"]: r for r in clean.fill_missing_address(s).collect()}
    assert filled[4].ship_state == "UNKNOWN" and filled[4].ship_postal_code == "UNKNOWN"
    assert 4 not in {r["index"] for r in clean.drop_missing_address(s).collect()}


def test_same_silver_with_ansi_on_and_off(spark):
    results = {}
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results[ansi] = sorted(map(tuple, silver(spark).collect()), key=repr)
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert results["true"] == results["false"]


def test_whole_rows_are_shuffled_only_where_keys_repeat(spark):
    single, repeated = clean.split_repeated(bronze_rows(landed_lines(spark)), ["order_id", "sku"])
    assert sorted(r["index"] for r in single.collect()) == [1, 3, 4, 5]
    assert sorted(r["index"] for r in repeated.collect()) == [0, 2, 6, 7]


def test_many_repeated_keys_give_the_same_silver(spark, monkeypatch):
    lines = bronze_rows(landed_lines(spark))
    expected = [sorted(map(str, make(lines).collect())) for make in (clean.silver_rows, clean.keep_latest)]
    monkeypatch.setattr(clean, "MOST_REPEATED_KEYS", 1)
    assert [sorted(map(str, make(lines).collect())) for make in (clean.silver_rows, clean.keep_latest)] == expected


def test_duplicate_counts_shuffle_keys_not_rows(spark):
    rows = spark.createDataFrame([("a", None, "x"), ("a", None, "x"), ("a", "", "x"), (None, "a", "x")], "k string, v string, w string")
    counts = profile.duplicate_counts(rows, {"row": ["k", "v", "w"], "k": ["k"], "w": ["w"]})
    assert {r.check: r.duplicate_count for r in counts.collect()} == {"row": 1, "k": 2, "w": 3}
    assert "hashpartitioning(k#" not in counts._jdf.queryExecution().executedPlan().toString()
