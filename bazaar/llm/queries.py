"""Corpus jobs over a folder of tables, with digests that make whole results easy to compare."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.byte_bpe import decode_ids, encode_texts
from bazaar.llm.exact_duplicates import exact_duplicates
from bazaar.llm.lexical_search import search_documents
from bazaar.llm.main_text import extract_main_text
from bazaar.llm.near_duplicates import near_duplicates
from bazaar.llm.packing import pack_documents
from bazaar.llm.quality_classifier import score_quality
from bazaar.llm.quality_rules import judge_quality
from bazaar.llm.repeated_passages import without_repeated_passages
from bazaar.llm.secret_scan import KNOWN_FORMS, scan_secrets
from bazaar.llm.sharding import balance_shards
from bazaar.llm.token_alignment import align_tokens, score_links
from bazaar.sources.tables import load_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates(load_table(spark, tables_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts, of which the one with the largest id stays."""
    return exact_duplicates(load_table(spark, tables_dir, "documents"), keep_largest=True)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of what they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = decode_ids(encode_texts(load_table(spark, tables_dir, "documents"), ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's measures and whether it passes the quality rules."""
    return judge_quality(load_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets: counts and a digest for the known forms, and all places."""
    found = scan_secrets(load_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")

    known = F.filter("spans", lambda s: s["rank"] < len(KNOWN_FORMS))
    return found.select(
        "doc_id",
        *(count(rank).alias(f"n_{kind}") for rank, (kind, *_) in enumerate(KNOWN_FORMS)),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(load_table(spark, tables_dir, "pages"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document. A quarter of the ids is held out of training."""
    labels = load_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_quality(load_table(spark, tables_dir, "documents"), labels.where(~held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    packed = pack_documents(load_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    columns = ["doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"]
    return packed.select(*columns)


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of the rest."""
    cut = without_repeated_passages(load_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def shard_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard, one of 16 of near equal size, and the slot in it that each document gets."""
    placed = balance_shards(load_table(spark, tables_dir, "documents"), shards=16)
    never = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", never, "tokens")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two vocabularies' tokens line up in each document, and how common its pairs of ids are."""
    docs = load_table(spark, tables_dir, "documents")
    aligned = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    counts = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return scored.select(*counts, "groups_sha256")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, by weighted terms."""
    return search_documents(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"), k=20)
