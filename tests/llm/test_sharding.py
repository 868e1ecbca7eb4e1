import random
import zlib

import pytest
from pyspark.sql import functions as F

from bazaar.llm.sharding import balance_shards


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: a third of all rows are copies of one short text, and lengths vary much."""
    pick = random.Random(4)
    texts = ["common"] * 3000 + [None, ""] + [f"{i} " + "wörd " * min(int(pick.paretovariate(1.1)), 200) for i in range(6000)]
    texts += [text for text in texts[-500:] for _ in range(3)]
    pick.shuffle(texts)
    return [(i // 2 if i < 10 else i, text, "x") for i, text in enumerate(texts)]


def test_shards_are_near_equal_and_keep_copies_together(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)
    placed = balance_shards(docs, shards=8).toPandas()
    assert len(placed) == len(rows)
    texts = [(i, (text or "").encode()) for i, text, _ in rows]
    expected = sorted((i, len(text) + 1, zlib.crc32(text)) for i, text in texts)
    assert sorted(zip(placed.doc_id, placed["size"], placed.text_crc32)) == expected
    by_shard = placed.groupby("shard")
    assert all(sorted(own.slot) == [*range(len(own))] for _, own in by_shard)
    for sums in (by_shard["size"].sum(), by_shard.tokens.sum(), by_shard.size()):
        assert len(sums) == 8 and sums.max() < 1.05 * sums.mean() and sums.min() > 0.95 * sums.mean()
    homes = placed.groupby("text_crc32").shard.nunique()
    assert homes.pop(zlib.crc32(b"common")) == 8 and (homes == 1).all()


def test_given_token_counts_an_empty_table_and_one_row(spark, rows):
    docs = spark.createDataFrame(rows[:50], "doc_id long, text string, shard string")
    assert balance_shards(docs.where("false")).count() == 0
    assert [tuple(r) for r in balance_shards(docs.limit(1), tokens=F.lit(7)).select("tokens", "slot").collect()] == [(7, 0)]
