"""Quality rules for documents, judged together with the host that a document comes from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.rows import keep_rows
from bazaar.operators.joins import broadcast_if_small

SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 3


def _repeated_words(rows: DataFrame) -> DataFrame:
    """``rows`` with n_repeat_words: how many of ``words`` lie in a three-word window found twice or more.

    Each window becomes one number, its hash above its place. Once these are
    sorted, equal windows are neighbours, and neighbours are compared word by word.
    """
    words = F.col("words")
    rows = rows.withColumn("bits", F.length(F.bin(F.size(words))))
    pack = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.call_function(
            "shiftleft", F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW))), F.col("bits")
        ).bitwiseOR(i.cast("long")),
    )
    rows = rows.withColumn("windows", F.sort_array(pack))
    rows = rows.withColumn("mask", F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1)

    def same(a: Column, b: Column) -> Column:
        hashes = F.call_function("shiftright", a.bitwiseXOR(b), F.col("bits")) == 0
        i, j = (x.bitwiseAND(F.col("mask")).cast("int") for x in (a, b))
        for k in range(WINDOW):
            hashes = hashes & (F.get(words, i + k) == F.get(words, j + k))
        return F.coalesce(hashes, F.lit(False))

    windows = F.col("windows")
    found = F.filter(windows, lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1)))
    rows = rows.withColumn("found", F.sort_array(F.transform(found, lambda x: x.bitwiseAND(F.col("mask")))))
    starts = F.col("found")
    steps = F.transform(starts, lambda x, i: F.least(F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
    return rows.withColumn("n_repeat_words", F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b))


def text_measures(docs: DataFrame, text_col: str, keep: dict[str, Column]) -> DataFrame:
    """The columns ``keep`` and, for each whole text: n_words, word_chars, n_symbols,
    n_lines (lines with a word), n_dup_lines (those that equal an earlier one) and n_repeat_words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(*(c.alias(name) for name, c in keep.items()), text.alias("text"))
    rows = rows.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.trim(line, F.lit(SPACES))) > 0)
    rows = _repeated_words(rows.withColumn("lines", lines))
    return rows.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """``host, failure_rate`` from rows of ``host, failed``.

    Each host's share of failing documents is shrunk towards the corpus by a beta
    prior. The prior's mean and strength are those that the spread between hosts
    suggests, so a host with few documents is judged mostly like an average one.
    """
    hosts = judged.where("host is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("failed")
    )
    rate = F.col("failed") / F.col("n")
    one = hosts.agg(
        F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n")).alias("noise")
    ).first()
    mean = one["mean"] or 0.0
    binomial = mean * (1 - mean)
    between = max((one["spread"] or 0.0) - binomial * (one["noise"] or 0.0), 1e-4)
    strength = max(binomial / between - 1, 1.0)
    return hosts.select("host", ((F.col("failed") + mean * strength) / (F.col("n") + strength)).alias("failure_rate"))


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    least_words: int = 50,
    repeated_percent: int = 50,
    symbol_percent: int = 10,
    line_percent: int = 50,
    host_limit: float = 0.7,
) -> DataFrame:
    """For every row: its id, the measures of its text, base_failed, failure_rate of its host, and kept.

    base_failed is set with fewer than ``least_words`` words, or when more than
    ``repeated_percent`` of them lie in repeated three-word windows. A document fails by itself if it
    is set, if there are more than ``symbol_percent`` symbols to 100 words, or if more than
    ``line_percent`` of the lines repeat an earlier one. It is also dropped when its host's shrunk rate of
    such failures exceeds ``host_limit``.

    Null text has no words, so it fails. A document without a host is judged by its text alone.
    Repeated rows are judged each by itself. An empty table gives an empty result.
    """
    measured = text_measures(docs, text_col, {"id": F.col(id_col), "host": F.col(host_col)})
    base_failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeated_percent * F.col("n_words"))
    symbols = 100 * F.col("n_symbols") > symbol_percent * F.col("n_words")
    lines = 100 * F.col("n_dup_lines") > line_percent * F.col("n_lines")
    judged = measured.withColumn("base_failed", base_failed).withColumn("failed", F.col("base_failed") | symbols | lines)
    judged = judged.drop("n_lines").checkpoint()
    rates = broadcast_if_small(host_rates(judged))
    good_host = F.coalesce(F.col("failure_rate") <= host_limit, F.lit(True))
    return (
        judged.join(rates, "host", "left")
        .withColumn("kept", ~F.col("failed") & good_host)
        .withColumnRenamed("id", id_col)
        .drop("host", "failed")
    )


def without_poor_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """The rows that pass, with all their columns. Rows that share an id are judged each by its own text."""
    return keep_rows(docs, id_col, lambda rows, key: judge_quality(rows, key, text_col, host_col))
