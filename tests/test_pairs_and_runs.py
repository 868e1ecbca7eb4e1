"""Product pairs, run audits and exact quantiles against plain comparisons. All rows are made up."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations
from statistics import quantiles

import pytest
from pyspark.sql import functions as F

from bazaar.operators.lineage import run_audit
from bazaar.operators.products import bought_together
from bazaar.operators.quantiles import count_values, exact_quantiles
from bazaar.operators.running import totals_before


@pytest.mark.parametrize("block", [1000, 7])
def test_every_pair_of_products_is_counted(spark, block):
    pick = random.Random(1)
    skus = [f"S{i}" for i in range(60)] + ["é", "a", "B"]
    baskets = {f"O{i}": pick.choices(skus, k=pick.randint(1, 4)) for i in range(200)} | {"huge": skus, None: skus[:3], "": ["a", "B", None]}
    rows = [(order, sku) for order, own in baskets.items() for sku in own * 2]
    sets = [{*own} - {None} for order, own in baskets.items() if order is not None]
    pairs = Counter(pair for own in sets for pair in combinations(sorted(own), 2))
    sold = Counter(sku for own in sets for sku in own)
    found = {(r.sku_a, r.sku_b): tuple(r)[2:] for r in bought_together(spark.createDataFrame(rows, "order_id string, sku string"), block).collect()}
    assert found.keys() == pairs.keys()
    for (a, b), n in pairs.items():
        assert found[a, b] == (n, sold[a], sold[b], pytest.approx(n * len(sets) / (sold[a] * sold[b])))


def test_run_audit_matches_comparing_all_runs(spark):
    pick = random.Random(2)
    start = dt.datetime(2022, 4, 1)
    runs, results = [], []
    for run in range(120):
        begun = start + dt.timedelta(hours=pick.randint(0, 60))
        runs.append((run, "scheduled", begun))
        if run % 9:
            ended = None if run % 7 == 0 else begun + dt.timedelta(hours=pick.choice([-1, 0, 0, 1, 5, 30]))
            results.append((run, ended, pick.choice(["succeeded", "failed", "failed", "Succeeded", None])))
    results.append((999, start, "succeeded"))
    known = {run: (ended, outcome) for run, ended, outcome in results}
    spans = {run: (begun, known[run][0]) for run, _, begun in runs if run in known and known[run][0] and known[run][0] >= begun}
    wins = [(begun, run) for run, _, begun in runs if known.get(run, (0, 0))[1] == "succeeded"]
    found = run_audit(
        spark.createDataFrame(runs, "run_id bigint, trigger string, started_at timestamp"),
        spark.createDataFrame(results, "run_id bigint, ended_at timestamp, outcome string"),
    )
    rows = {r.run_id: r for r in found.collect()}
    assert len(rows) == len(runs)
    for run, _, begun in runs:
        row, (a, b) = rows[run], spans.get(run, (begun, None))
        overlapping = sum(x < b and a < y for other, (x, y) in spans.items() if other != run) if b else None
        outcome = known.get(run, (None, None))[1] or "unknown"
        recovered = None if outcome == "succeeded" else min((w for w in wins if w[0] > begun), default=(None, None))[1]
        assert (row.outcome, row.overlapping_runs, row.recovered_by) == (outcome, overlapping, recovered)
        assert row.duration_s == ((b - a).total_seconds() if b else None)


def test_quantiles_of_even_hot_and_tiny_groups(spark):
    pick = random.Random(3)
    groups = {"hot": [pick.gauss(0, 9) for _ in range(5000)], None: [1.0, 2.0], "one": [4.0], "ties": [1.0] * 50 + [2.0] * 50, "none": [None]}
    df = spark.createDataFrame([(name, x) for name, own in groups.items() for x in own], "g string, x double")
    found = dict(exact_quantiles(count_values(df, ["g"], "x"), ["g"], "x", [0.25, 0.5, 0.75]).collect())
    assert found.pop("one") == [4.0, 4.0, 4.0]
    assert found == {name: pytest.approx(quantiles(own, n=4, method="inclusive")) for name, own in groups.items() if len(own) > 1}


def test_totals_before_reach_across_ranges(spark):
    rows = [(i, i % 5, i if i % 50 == 0 else None) for i in range(400)]
    found = totals_before(spark.createDataFrame(rows, "at int, n int, mark int"), "at", ("n",), ("mark",)).orderBy("at").collect()
    total, mark = 0, None
    for row, (_, n, own) in zip(found, rows):
        assert (row.n_before, row.mark_before) == (total, mark)
        total, mark = total + n, own if own is not None else mark
    assert totals_before(spark.createDataFrame(rows[:0], "at int, n int"), "at", ("n",)).select(F.count("*")).first()[0] == 0
