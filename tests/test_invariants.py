"""Invariants between layers, and the same answers on the shuffle fallback and on skewed keys."""

import datetime as dt

from bazaar.operators import clean, joins, marts, profile
from bazaar.operators.layers import bronze_rows
from bazaar.plans import reports as r
from tests.fixtures import landed_lines


def test_bronze_minus_silver_is_the_line_key_surplus(spark, small_dir):
    bronze = r.bronze(spark, small_dir)
    surplus = profile.duplicate_counts(bronze, {"order_sku": ["order_id", "sku"]}).first().duplicate_count
    assert bronze.count() - r.silver(spark, small_dir).count() == surplus


def test_gold_tables_agree_on_total_revenue(spark, small_dir):
    silver = r.silver(spark, small_dir)
    totals = {
        name: round(sum(row.total_revenue for row in build(silver).collect()), 2)
        for name, build in (("daily", marts.daily_revenue), ("category", marts.category_revenue),
                            ("status", marts.status_fulfillment))
    }
    assert len(set(totals.values())) == 1


def test_silver_keys_are_unique(spark, small_dir):
    silver = r.silver(spark, small_dir)
    assert silver.count() == silver.select("order_id", "sku").distinct().count()


def _skewed_lines(spark):
    # Made-up lines: a third of them share one order line (NULL order, one sku).
    rows = []
    for i in range(300):
        hot = i % 3 == 0
        rows.append((i, None if hot else f"O-{i % 40}", "04-01-22", "Shipped", "Amazon",
                     "S-HOT" if hot else f"S{i % 7}", "Set", "Shipped", "1", "INR", f"{10 + i}.00", "MH", "1.0"))
    cols = ["index", "order_id", "date", "status", "fulfilment", "sku", "category", "courier_status", "qty",
            "currency", "amount", "ship_state", "ship_postal_code"]
    return landed_lines(spark, rows=rows, columns=cols, landed_at=dt.datetime(2022, 4, 2, 5, 0, 0))


def _as_set(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_skewed_keys_broadcast_and_shuffle_agree(spark):
    lines = _skewed_lines(spark)
    broadcast = _as_set(profile.duplicate_rows(bronze_rows(lines).drop("landed_at"), ["order_id", "sku"], ["index"]))
    silver_b = _as_set(clean.silver_rows(bronze_rows(lines)))
    old = joins.BROADCAST_ROW_LIMIT
    joins.BROADCAST_ROW_LIMIT = -1
    try:
        shuffled = _as_set(profile.duplicate_rows(bronze_rows(lines).drop("landed_at"), ["order_id", "sku"], ["index"]))
        silver_s = _as_set(clean.silver_rows(bronze_rows(lines)))
    finally:
        joins.BROADCAST_ROW_LIMIT = old
    assert broadcast == shuffled and silver_b == silver_s
    hot = [row for row in broadcast if row[7] == "S-HOT"]
    assert len(hot) == 100 and all(row[-1] == 100 for row in hot)
    survivor = [row for row in silver_b if row[6] == "S-HOT"]
    assert len(survivor) == 1 and survivor[0][0] == 0


def test_fallback_path_gives_the_same_daily_revenue(spark, small_dir):
    want = _as_set(r.daily_revenue_report(spark, small_dir))
    old = joins.BROADCAST_ROW_LIMIT
    joins.BROADCAST_ROW_LIMIT = -1
    try:
        got = _as_set(r.daily_revenue_report(spark, small_dir))
    finally:
        joins.BROADCAST_ROW_LIMIT = old
    assert got == want
