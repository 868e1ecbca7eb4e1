"""Stream landed report files into an append-only bronze table.

The landing zone is watched by Spark's file source, which hands over each new file
once, in modification-time order. A micro-batch first decides on its files, one row each, and
then reads the lines of those that it takes. Every file's first record names its columns, so a file with reordered columns
lands correctly.

Guarantees:

* **A file name lands once.** A name delivered again (in a later batch, or
  twice within one batch) is skipped; the earliest good delivery wins, so a refused file can be mended and
  sent again. A log next to the stream's checkpoint has one entry per file that was taken or refused.
* **Files may be compressed.** ``sales.csv.gz`` is a delivery of ``sales.csv``.
* **Bad files don't get in.** A file is refused if it's empty, if its header isn't the report's column names once
  each, or if a record has more or fewer cells. It stops the stream, or is set aside whole where a folder for
  refused files is given, and the stream goes on.
* **Retries are idempotent.** Each micro-batch overwrites its own
  ``ingest_batch=<id>`` folder of bronze, so a batch replayed after a failure
  replaces its own output instead of adding to it.
* **Lineage.** ``source_file`` is the delivered file name, ``ingest_timestamp``
  the time the micro-batch was written, one value per micro-batch.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bazaar.functions import file_name_of
from bazaar.schema import REPORT_COLUMNS, normalize_name, positional_text_schema
from bazaar.sources.report_csv import CSV_READ_OPTIONS, HeaderError
from bazaar.sources.storage import empty_files, session_setting
from bazaar.streaming.file_log import FileEntry, FileLog

BRONZE_COLUMNS = [*REPORT_COLUMNS, "source_file", "ingest_timestamp"]

# Spark's file source passes over files this much older than the newest one it has
# seen. A long age keeps old deliveries that arrive late; in return the stream remembers
# the names of all files it has read, about 200 bytes each in the driver and the checkpoint.
MAX_FILE_AGE = "36500d"

# Files taken per micro-batch; bounds the per-batch header table that is
# broadcast to the tasks reading the batch.
MAX_FILES_PER_TRIGGER = 1000

# Settings of the session while a stream runs.
INGEST_SETTINGS = {
    # Tasks that look up a micro-batch's files. By default Spark starts one for each file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": 32,
    # A micro-batch's lines are kept for two reads only. Compressing them takes longer than that saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def tag_source_system(df: DataFrame, name: str = "sales_report") -> DataFrame:
    """Adds a third lineage column naming the system the rows came from."""
    return df.withColumn("source_system", F.lit(name))


def stream_landed_files(
    spark: SparkSession,
    landing_path: str,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """A streaming DataFrame with one row for each file landing under ``landing_path`` (a folder or
    glob): its path, as Spark reads it and as it names it, its modification time in seconds and its size. No content is read.

    Files older than the newest one seen by more than ``max_file_age`` are skipped after the
    first batch. A shorter age bounds what the stream has to remember.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .option("maxFileAge", max_file_age)
        .load(landing_path)
        .selectExpr("path", "_metadata.file_path AS file", "unix_micros(modificationTime) / 1e6D AS file_time", "length")
    )


def add_lineage(df: DataFrame) -> DataFrame:
    """Adds ``ingest_timestamp`` (one value per micro-batch) and ``source_file`` (the
    file name each row was read from) to a file-source DataFrame."""
    return df.withColumns(
        {"ingest_timestamp": F.current_timestamp(), "source_file": file_name_of(F.col("_metadata.file_path"))}
    )


def append_stream(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", available_now: bool = True):
    """Append every micro-batch of a streaming DataFrame to a table with Spark's
    exactly-once file sink; returns the started query."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


File = Row("path", "file", "file_time", "length", "name")
LINES_SCHEMA = positional_text_schema().add("_misfit", T.StringType())


def _exact(paths: list[str]) -> list[str]:
    """Paths whose special characters aren't taken for a pattern."""
    return [re.sub(r"([\\*?{}\[\]])", r"\\\1", path) for path in paths]


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every record of some CSV files as text cells, in each file's order by ``_row``. ``_misfit`` holds
    the record itself where it hasn't as many cells as the report."""
    reader = spark.read.schema(LINES_SCHEMA).options(**CSV_READ_OPTIONS).option("columnNameOfCorruptRecord", "_misfit")
    return reader.csv(_exact(paths)).selectExpr("*", "_metadata.file_path AS _file", "monotonically_increasing_id() AS _row")


def _header_names(first: Row | None) -> list[str]:
    """The normalised names in a file's first record."""
    if first is None:
        return []
    *cells, misfit = first
    if misfit is not None:
        cells = next(csv.reader([misfit]), [])
    return [normalize_name(cell or "") for cell in cells]


def _judge(entry: FileEntry, size: int, found: Row | None) -> list[str]:
    """Note in ``entry`` what a file holds and what is wrong with it; returns its header names."""
    names = _header_names(found and found.first)
    seen: set[str] = set()
    entry.missing_names = [name for name in REPORT_COLUMNS if name not in names]
    for name in names:
        if name in seen or name not in REPORT_COLUMNS:
            entry.extra_names.append(name)
        seen.add(name)
    if size == 0:
        entry.problem = "empty"
    elif entry.missing_names or entry.extra_names:
        entry.problem = "names"
    elif found.misfits:
        entry.problem = "cells"
    else:
        entry.rows = found.records - 1
    return names


@dataclass
class BronzeWriter:
    """The ``foreachBatch`` body: decide on the files, then write the lines of those that are taken.

    Facts on the files come to the driver, one row each for at most ``maxFilesPerTrigger`` of them. The lines are read
    once and kept until they're written.
    """

    spark: SparkSession
    landing_path: str
    bronze_path: str
    log: FileLog
    refused_path: str | None = None
    fmt: str = "parquet"
    index_type: str = "bigint"
    batches: list[int] = field(default_factory=list)
    rows: int = 0
    empty_listed: bool = False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        landed = batch.withColumn("name", F.regexp_replace(file_name_of("file"), r"\.gz$", "")).collect()
        if self.refused_path and not self.empty_listed:
            # the stream ends with the files that had landed at its start, so one look at the folder is enough
            landed += [File(path, path, at, 0, name) for path, name, at in empty_files(self.spark, self.landing_path)]
        taken, refused = self.log.known([file.name for file in landed], batch_id)
        new = [file for file in landed if file.name not in taken and file.file not in refused]
        files = sorted(new, key=lambda f: (f.file_time, f.file))
        entries = [FileEntry(f.name, f.file, f.file_time, batch_id) for f in files]
        lines = None
        try:
            if filled := [f.path for f in files if f.length]:
                lines = _read_lines(self.spark, filled).persist()
            entries = self._take(batch_id, files, entries, lines)
        finally:
            if lines is not None:
                lines.unpersist()
        self.log.add(batch_id, entries)
        self.empty_listed = True
        self.batches.append(batch_id)
        self.rows += sum(entry.rows for entry in entries)

    def _take(self, batch_id: int, files: list[Row], entries: list[FileEntry], lines: DataFrame | None) -> list[FileEntry]:
        """Write the lines of good files and set bad ones aside. Returns the entries to log, which leave out
        repeated deliveries."""
        found = {}
        if lines is not None:
            first = f"min_by(struct({', '.join(LINES_SCHEMA.names)}), _row) AS first"
            facts = lines.groupBy("_file").agg(
                F.expr(first), F.expr("min(_row) AS start"), F.expr("count(*) AS records"), F.expr("count(_misfit) AS misfits")
            )
            found = {r["_file"]: r for r in facts.collect()}
        written_at = dt.datetime.now(dt.timezone.utc)
        taken: dict[str, tuple] = {}
        refused, logged = [], []
        for file, entry in zip(files, entries):
            facts = found.get(file.file)
            names = _judge(entry, file.length, facts)
            if entry.problem:
                refused.append((file, entry))
            elif file.name in taken:
                continue
            else:
                places = [names.index(name) + 1 for name in REPORT_COLUMNS]
                taken[file.name] = (file.file, facts.start, places, file.name, written_at)
            logged.append(entry)
        if refused:
            self._refuse(batch_id, refused)
        if lines is None:
            return logged
        # The write time travels in this table rather than as a literal, so that all micro-batches run the same generated code.
        chosen = self.spark.createDataFrame(
            [*taken.values()], "_file string, _start bigint, _places array<int>, source_file string, ingest_timestamp timestamp"
        )
        cells = f"array({', '.join(LINES_SCHEMA.names[:-1])})"
        named = [f"element_at({cells}, _places[{i}]) AS `{name}`" for i, name in enumerate(REPORT_COLUMNS)]
        named[0] = f"try_cast(element_at({cells}, _places[0]) AS {self.index_type}) AS `index`"
        out = lines.join(F.broadcast(chosen), "_file").where("_row > _start")
        out = out.selectExpr(*named, "source_file", "ingest_timestamp")
        # readers of the table see the batch as a partition column
        out.write.format(self.fmt).mode("overwrite").save(f"{self.bronze_path.rstrip('/')}/ingest_batch={batch_id}")
        return logged

    def _refuse(self, batch_id: int, refused: list[tuple[Row, FileEntry]]) -> None:
        """Set files aside whole, with the reason, or stop the stream."""
        if self.refused_path is None:
            first = [(e.file_path, e.problem, e.missing_names, e.extra_names) for _, e in refused[:20]]
            raise HeaderError(f"files that aren't the report (problem, missing names, extra names): {first}")
        reasons = [(file.file, file.name, entry.problem, file.file_time) for file, entry in refused]
        reasons = self.spark.createDataFrame(reasons, "file string, source_file string, problem string, file_time double")
        if filled := _exact([file.path for file, _ in refused if file.length]):
            whole = self.spark.read.format("binaryFile").load(filled).selectExpr("_metadata.file_path AS file", "content")
        else:
            whole = self.spark.createDataFrame([], "file string, content binary")
        kept = reasons.join(whole, "file", "left")
        kept = kept.selectExpr("source_file", "problem", "timestamp_seconds(file_time) AS file_time", "content")
        kept.write.mode("overwrite").parquet(f"{self.refused_path.rstrip('/')}/ingest_batch={batch_id}")


@dataclass(frozen=True)
class IngestReport:
    """The micro-batches of one run, and the lines they added to bronze."""

    batches: tuple[int, ...]
    rows: int


def file_log(spark: SparkSession, checkpoint: str) -> FileLog:
    """The log of the stream that keeps its checkpoint there."""
    return FileLog(spark, f"{checkpoint.rstrip('/')}/ingested_files")


def start_ingest(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    checkpoint: str,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
    max_file_age: str = MAX_FILE_AGE,
    refused_path: str | None = None,
    fmt: str = "parquet",
    index_type: str = "bigint",
) -> tuple[StreamingQuery, BronzeWriter]:
    """Start the ingest stream on everything landed now, then stop by itself."""
    writer = BronzeWriter(spark, landing_path, bronze_path, file_log(spark, checkpoint), refused_path, fmt, index_type)
    query = (
        stream_landed_files(spark, landing_path, max_files_per_trigger, max_file_age)
        .writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return query, writer


def ingest_available(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    checkpoint: str,
    timeout: float | None = None,
    **options,
) -> IngestReport:
    """Ingest every file landed so far and return once it is done.

    Restarting on the same checkpoint resumes: files already read are not read
    again and names already handled are skipped. Raises if the stream fails or
    the timeout (seconds) expires first. ``options`` are those of ``start_ingest``: ``refused_path`` is the folder for
    refused files, ``fmt`` the format of bronze, and ``index_type`` ``string`` keeps row numbers as written.
    """
    with ExitStack() as settings:
        for name, value in INGEST_SETTINGS.items():
            settings.enter_context(session_setting(spark, name, value))
        query, writer = start_ingest(spark, landing_path, bronze_path, checkpoint, **options)
        try:
            finished = query.awaitTermination(timeout) if timeout is not None else query.awaitTermination()
            if timeout is not None and not finished:
                raise TimeoutError(f"ingestion of {landing_path} did not finish within {timeout} s")
        finally:
            if query.isActive:
                query.stop()
    return IngestReport(tuple(writer.batches), writer.rows)


def read_bronze(spark: SparkSession, bronze_path: str, fmt: str = "parquet") -> DataFrame:
    """The bronze table with its ingestion batch."""
    return spark.read.format(fmt).load(bronze_path)
