"""Moving a pipeline's stored layers to another table format."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.digests import row_digest
from bazaar.plans.jobs import GOLD_TABLES, Layout, read_silver
from bazaar.sources.storage import read_text, write_text
from bazaar.sources.tables import overwrite_partitioned, overwrite_table, read_table


def differing_rows(a: DataFrame, b: DataFrame) -> int:
    """How many rows one table holds and the other lacks. Repeated rows count as often as they occur, NULL equals NULL,
    and empty text is not NULL. Columns are matched by name; other names or types raise.

    Rows are compared by two 64-bit hashes over all values and over which of them are NULL. Where the sums of all hashes
    are the same, no row differs. Otherwise the hashes are shuffled to count those that do.
    """
    if sorted(a.dtypes) != sorted(b.dtypes):
        raise ValueError(f"the tables differ in their columns: {sorted({*a.dtypes} ^ {*b.dtypes})}")

    def digests(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*(h.alias(f"h{i}") for i, h in enumerate(row_digest(a.columns))), F.lit(sign).cast("long").alias("n"))

    def sums(df: DataFrame) -> Row:
        # decimals, as a sum of 64-bit hashes outgrows a long
        return digests(df, 1).agg(F.sum("n"), *(F.sum(F.col(h).cast("decimal(20,0)")) for h in ("h0", "h1"))).first()

    if sums(a) == sums(b):
        return 0
    surplus = digests(a, 1).unionByName(digests(b, -1)).groupBy("h0", "h1").agg(F.sum("n").alias("n"))
    return surplus.agg(F.sum(F.abs("n"))).first()[0] or 0


def current_layout(spark: SparkSession, root: str) -> Layout:
    """The layers under ``root`` in the format that they were last moved to."""
    return Layout(root, read_text(spark, f"{root}/table_format") or Layout.fmt)


def change_format(spark: SparkSession, layout: Layout, fmt: str = "orc") -> DataFrame:
    """Write bronze, silver and gold again in ``fmt`` and compare each with the old table: ``layer, format, rows,
    differing_rows``. ``rows`` is the count read back.

    Only when no row differs in any layer does ``current_layout`` point to the new tables. The old ones are kept. Ingestion
    goes on from its checkpoint. No job should write to the layers meanwhile.
    """
    moved = replace(layout, fmt=fmt)
    if moved.silver == layout.silver:
        raise ValueError(f"the layers are stored as {fmt} already")

    def bronze(at: Layout) -> DataFrame:
        return read_table(spark, at.bronze, at.fmt)

    overwrite_partitioned(bronze(layout), moved.bronze, ["ingest_batch"], fmt, same_folders=True)
    silver = read_silver(spark, layout.silver, layout.fmt)
    overwrite_partitioned(silver, moved.silver, ["category"], fmt, same_folders=True)
    pairs = {"bronze": (bronze(layout), bronze(moved))}
    pairs["silver"] = tuple(read_silver(spark, at.silver, at.fmt) for at in (layout, moved))
    for name in GOLD_TABLES:
        overwrite_table(read_table(spark, layout.gold(name), layout.fmt), moved.gold(name), fmt)
        pairs[name] = tuple(read_table(spark, at.gold(name), at.fmt) for at in (layout, moved))
    report = [(name, fmt, new.count(), differing_rows(old, new)) for name, (old, new) in pairs.items()]
    if changed := [name for name, _, _, differing in report if differing]:
        raise RuntimeError(f"rows changed on the way to {fmt}, so {layout.fmt} stays in use: {changed}")
    write_text(spark, f"{layout.root}/table_format", fmt)
    return spark.createDataFrame(report, "layer string, format string, rows bigint, differing_rows bigint")
