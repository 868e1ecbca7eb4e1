"""Approximate profiles stay within their stated error of the exact answers."""

import bisect

from pyspark.sql import functions as F

from bazaar.plans import reports as r


def test_approx_daily_orders_within_five_percent(spark, small_dir):
    approx = {row["date"]: row for row in r.approx_daily_orders_report(spark, small_dir).collect()}
    exact = {row["date"]: row for row in r.daily_revenue_report(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    for day, row in exact.items():
        want = row["unique_orders"]
        got = approx[day]["unique_orders_approx"]
        assert got == want if want == 0 else abs(got - want) <= 0.05 * want
        assert approx[day]["order_lines"] == row["order_lines"]


def test_approx_column_profile_within_five_percent(spark, small_dir):
    approx = {row["column"]: row for row in r.approx_column_profile_report(spark, small_dir).collect()}
    exact = {row["column"]: row for row in r.column_profile_report(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    for col, row in exact.items():
        a = approx[col]
        assert (a["dtype"], a["non_null_count"], a["null_count"]) == (row["dtype"], row["non_null_count"], row["null_count"])
        want, got = row["unique_count"], a["unique_count_approx"]
        assert got == want if want < 10 else abs(got - want) <= 0.05 * want


def _rank_ok(values, got, q, slack):
    """``got`` is one of ``values`` and its rank range lies within ``slack`` of
    q * (n - 1). A fractional target rank is at least half a rank from every
    value, so the slack is never below one half."""
    slack = max(slack, 0.5)
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got) - 1
    target = q * (len(values) - 1)
    return got in values and (lo - slack <= target <= hi + slack)


def test_approx_quartiles_are_values_near_their_rank(spark, small_dir):
    raw = r.raw_report(spark, small_dir)
    from bazaar.functions import parse_number

    rows = {row["column"]: row for row in r.approx_quartiles_report(spark, small_dir).collect()}
    for col in ("qty", "amount"):
        values = sorted(x[0] for x in raw.select(parse_number(col)).collect() if x[0] is not None)
        row = rows[col]
        assert row["count"] == len(values)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(values, row[name], q, 0.01 * len(values))


def test_approx_median_per_category(spark, small_dir):
    silver = r.silver(spark, small_dir, ["category", "amount"]).collect()
    groups = {}
    for row in silver:
        groups.setdefault(row["category"], []).append(row["amount"])
    for row in r.approx_amount_median_report(spark, small_dir).collect():
        values = sorted(groups[row["category"]])
        assert row["lines"] == len(values)
        assert abs(row["mean_amount"] - sum(values) / len(values)) < 1e-6
        assert _rank_ok(values, row["median_approx"], 0.5, 0.01 * len(values))


def test_source_system_tag_keeps_bronze_rows(spark, small_dir):
    tagged = r.source_system_tagged(spark, small_dir)
    assert {row[0] for row in tagged.select("source_system").distinct().collect()} == {"sales_report"}
    bronze = r.bronze(spark, small_dir).drop("landed_at")
    assert tagged.drop("source_system", "ingest_timestamp").exceptAll(bronze).count() == 0
    assert tagged.count() == bronze.count()
