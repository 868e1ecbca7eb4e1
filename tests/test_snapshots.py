"""Snapshots of silver after each ingest run, on lines made up for the tests."""

from bazaar.operators.layers import bronze_rows
from bazaar.operators.products import product_abc
from bazaar.plans import jobs
from tests.fixtures import landed_lines


def _lines(spark, *rows):
    return bronze_rows(landed_lines(spark, rows=rows, columns=["index", "order_id", "sku", "amount"]))


def _orders(spark, root, run):
    return sorted(r.order_id for r in jobs.read_snapshot(spark, root, run).collect())


def test_a_rewritten_run_changes_only_its_own_snapshot(spark, scratch):
    first, second = _lines(spark, (1, "O-1", "a", "1")), _lines(spark, (2, "O-2", "a", "1"))
    jobs.publish_snapshot(first, scratch, 1)
    jobs.publish_snapshot(second, scratch, 2)
    assert (_orders(spark, scratch, 1), _orders(spark, scratch, 2)) == (["O-1"], ["O-1", "O-2"])
    jobs.publish_snapshot(_lines(spark, (3, "O-3", "a", "1")), scratch, 1)
    assert (_orders(spark, scratch, 1), _orders(spark, scratch, 2)) == (["O-3"], ["O-1", "O-2"])
    jobs.publish_snapshot(second.limit(0), scratch, 1)
    assert (_orders(spark, scratch, 0), _orders(spark, scratch, 1), _orders(spark, scratch, 9)) == ([], [], ["O-1", "O-2"])


def test_products_that_cross_a_limit_keep_the_better_class(spark):
    rows = [("b", 40.0), ("a", 40.0), ("c", 15.0), (None, 5.0), ("d", 0.0)]
    found = product_abc(spark.createDataFrame(rows, "sku string, amount double")).orderBy("revenue_rank").collect()
    assert [tuple(r) for r in found] == [
        ("a", 40.0, 1, 0.4, "A"),
        ("b", 40.0, 2, 0.8, "A"),
        ("c", 15.0, 3, 0.95, "B"),
        (None, 5.0, 4, 1.0, "C"),
        ("d", 0.0, 5, 1.0, "C"),
    ]
    unsold = product_abc(spark.createDataFrame([("a", 0.0)], "sku string, amount double")).first()
    assert (unsold.cumulative_share, unsold.abc_class) == (None, "C")
