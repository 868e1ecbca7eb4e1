"""Batch scans and sinks of whole tables addressed by path (any Hadoop URI)."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.sources.storage import session_setting


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = False
) -> DataFrame:
    """Batch scan of CSV files with a header. Without a schema every column is
    text unless ``infer`` asks Spark to sample types (an extra pass over the data).
    Quotes are doubled inside quoted fields, which may hold line breaks, and white space is kept. One task reads
    each file."""
    reader = spark.read.options(
        header="true",
        quote='"',
        escape='"',
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        multiLine="true",
    )
    if schema is not None:
        # a header in another order than the schema fails instead of swapping values
        reader = reader.schema(schema).option("enforceSchema", "false")
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_table(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None
) -> DataFrame:
    """Full scan of a layer by path. Empty text and NULL come back from partition values as they were written. A declared
    schema also keeps digits in them as text ('007')."""
    stored = _stored_table(spark, path, fmt, schema)
    texts = [name for name in _partition_columns(stored) if stored.schema[name].dataType == T.StringType()]
    return stored.withColumns({name: unmark_text(F.col(name)) for name in texts}) if texts else stored


def _stored_table(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None) -> DataFrame:
    """A table with its partition values as the folders name them."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def _relations(df: DataFrame) -> list:
    """The JVM's description of each file table that ``df`` reads. PySpark has no public call for it."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    found = [leaves.apply(i) for i in range(leaves.size())]
    found = [leaf.relation() for leaf in found if leaf.getClass().getSimpleName() == "LogicalRelation"]
    return [relation for relation in found if relation.getClass().getSimpleName() == "HadoopFsRelation"]


def _partition_columns(df: DataFrame) -> list[str]:
    return [name for relation in _relations(df) for name in relation.partitionSchema().fieldNames()]


def _location(uri: str) -> tuple[str, str]:
    parts = urlparse(uri)
    return parts.netloc, parts.path.rstrip("/")


def input_roots(df: DataFrame) -> list[str]:
    """The folders and files that the scans of ``df`` were opened with, not the files below them."""
    paths = [relation.location().rootPaths() for relation in _relations(df)]
    return [found.apply(i).toString() for found in paths for i in range(found.size())]


def refuse_self_overwrite(df: DataFrame, path: str) -> None:
    """Raise when ``df`` reads ``path``, a folder below it or a folder that holds it.

    Overwriting a path-based table first deletes its files, so a plan that
    reads the same table would destroy it before reading it.
    """
    target_host, target = _location(path)
    for uri in input_roots(df):
        host, root = _location(uri)
        if (not target_host or host == target_host) and f"{root}/".startswith(f"{target}/") | f"{target}/".startswith(f"{root}/"):
            raise ValueError(f"refusing to overwrite {path}: the data being written is read from it")


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a table, so a rerun does not add rows. A plan that reads the target
    itself is refused."""
    refuse_self_overwrite(df, path)
    df.write.format(fmt).mode("overwrite").save(path)


# Folder names can't tell empty text from NULL. Text that a folder couldn't give back gets this mark in front.
TEXT_MARK = "__EMPTY__"
# The folder name that Spark takes for NULL.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def mark_text(value: Column) -> Column:
    """Text as a folder name that ``unmark_text`` turns back into just this text."""
    unclear = (value == "") | value.startswith(TEXT_MARK) | (value == NULL_FOLDER)
    return F.when(unclear, F.concat(F.lit(TEXT_MARK), value)).otherwise(value)


def unmark_text(value: Column) -> Column:
    return F.when(value.startswith(TEXT_MARK), F.substring(value, len(TEXT_MARK) + 1, 2**31 - 1)).otherwise(value)


def open_folders(spark: SparkSession, most: int) -> AbstractContextManager[None]:
    """Meanwhile, each task of a partitioned write keeps up to ``most`` folders open at once. It then needn't sort its rows
    by folder first, for which wide rows would go to disk. Each open folder takes memory for one file."""
    # tasks begin to sort once they reach the number set
    return session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", most + 1)


# A partitioned write leaves its rows where they are if it makes at most this many folders.
MOST_OPEN_FOLDERS = 64


def _few_values(df: DataFrame, by: list[str]) -> bool:
    return df.select(*by).distinct().limit(MOST_OPEN_FOLDERS + 1).count() <= MOST_OPEN_FOLDERS


def _partitioned(df: DataFrame, by: list[str], stay: bool) -> DataFrame:
    """Rows for a write with one folder per value of ``by``, with text marked where a folder name would lose it.

    Rows that ``stay`` aren't shuffled. Others are first dealt out by value, which spares every task from leaving a small
    file in each of many folders."""
    texts = [name for name, kind in df.dtypes if name in by and kind == "string"]
    marked = df.withColumns({name: mark_text(F.col(name)) for name in texts})
    return marked if stay else marked.hint("rebalance", *by)


def overwrite_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet", same_folders: bool = False) -> None:
    """Replace a whole table with one folder per value of ``by`` (NULL included).

    Where there are many values, rows are rebalanced on them first, so each folder gets few
    files, while adaptive execution splits a dominant value over several tasks. ``same_folders`` says that ``df`` reads
    a table that has these folders already, so that each task has rows of few of them.
    ``read_table`` and ``read_partition`` give all text back as written.
    A plan that reads the target itself is refused.
    """
    refuse_self_overwrite(df, path)
    rows = _partitioned(df, by, same_folders or _few_values(df, by))
    with open_folders(df.sparkSession, MOST_OPEN_FOLDERS):
        rows.write.format(fmt).mode("overwrite").partitionBy(*by).save(path)


def read_partition(
    spark: SparkSession,
    path: str,
    column: str,
    value: object,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Rows of one partition value. The equality reaches the file listing as a
    partition filter, so the other values' folders are never opened."""
    return read_table(spark, path, fmt, schema).where(F.col(column).eqNullSafe(F.lit(value)))


@dataclass(frozen=True)
class WriteReport:
    path: str
    rows_written: int
    rows_read: int


def write_verified(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    values_from: DataFrame | None = None,
) -> WriteReport:
    """Overwrite a table, read it back and compare row counts.

    ``values_from`` may name a table that has all values of ``partition_by`` and is cheaper to look through than ``df``.

    The written count is observed on the write itself, after the last shuffle, so
    tasks that Spark repeats before it aren't counted twice. The read count comes
    from the table as stored. A difference raises.
    """
    refuse_self_overwrite(df, path)
    obs = Observation("write")
    dealt = df
    if partition_by:
        dealt = _partitioned(df, partition_by, _few_values(df if values_from is None else values_from, partition_by))
    writer = dealt.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode("overwrite")
    if partition_by:
        with open_folders(df.sparkSession, MOST_OPEN_FOLDERS):
            writer.partitionBy(*partition_by).save(path)
    else:
        writer.save(path)
    written = int(obs.get["rows"])
    read = df.sparkSession.read.format(fmt).load(path).count()
    if written != read:
        raise RuntimeError(f"{path}: wrote {written} rows but read back {read}")
    return WriteReport(path, written, read)
