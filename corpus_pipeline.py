"""From raw documents to packed training sequences, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.exact_duplicates import without_exact_duplicates
from bazaar.llm.near_duplicates import without_near_duplicates
from bazaar.llm.packing import pack_documents
from bazaar.llm.quality_rules import without_poor_documents
from bazaar.llm.queries import tokenizer_file
from bazaar.llm.secret_scan import without_secrets
from bazaar.sources.storage import fresh_path
from bazaar.sources.tables import load_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose source mostly fails them."""
    return without_poor_documents(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return without_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and other secrets."""
    return without_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    packed = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``. Each stage's result is stored under the
    session's checkpoint folder and read back by the next one."""
    docs, root = load_table(spark, sf_dir, "documents"), fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
