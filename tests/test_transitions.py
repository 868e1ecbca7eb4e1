import datetime as dt

from bazaar.operators.lineage import status_transitions


def test_transitions_follow_landing_order(spark):
    day = lambda d, h=0: dt.datetime(2022, 4, d, h)
    rows = [
        ("o1", "s", day(1), 1, "Pending"),
        ("o1", "s", day(1), 1, "Pending"),
        ("o1", "s", day(2, 12), 5, "Shipped"),
        ("o1", "s", day(3), 9, "Shipped"),
        ("o2", "s", day(4), 3, "Shipped"),
        ("o2", "s", day(4), 2, "Pending"),
        ("o2", "s", day(5), 4, None),
        (None, "s", day(1), 6, "Pending"),
        (None, "s", day(2), 7, "Shipped"),
    ]
    bronze = spark.createDataFrame(rows, "order_id string, sku string, landed_at timestamp, index long, status string")
    found = sorted(tuple(r) for r in status_transitions(bronze).collect())
    assert found == [("Pending", "Shipped", 2, 2, 0.75, 1.5), ("Shipped", "Unknown", 1, 1, 1.0, 1.0)]
