"""Spark-native pipeline and analytics for an order-line sales report.

Daily report files stream into an append-only bronze table with lineage, are
cleaned into a typed, deduplicated silver table partitioned by category, and
feed gold revenue tables and data-quality profiles. Every operator is a lazy
DataFrame transformation built from Spark's own expressions.
"""

__version__ = "0.1.0"
