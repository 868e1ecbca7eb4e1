import math
import random
import re
from collections import Counter

import pytest

from bazaar.llm.lexical_search import build_index, search, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def best_by_hand(docs, queries, k):
    """Every document's score for every query."""
    counted = [(i, Counter(terms(text))) for i, text in docs]
    counted = [(i, held) for i, held in counted if held]
    n, words = len(counted), sum(held.total() for _, held in counted)
    df = Counter(term for _, held in counted for term in held)
    found = []
    for query, text in queries:
        scores = []
        for i, held in counted:
            factor = 75 + 25 * held.total() * n // words
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1))) * (10**9 * held[term] // (1000 * held[term] + 12 * factor))
                for term in terms(text)
                if term in held
            )
            if score > 0:
                scores.append((-score, i))
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of words that are common or rare, with copies, ties and odd ones."""
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(pick.choices(words, [1 / (i + 1) for i in range(400)], k=pick.randint(1, 300))) for _ in range(500)]
    texts += [None, "", "?!", "ÉTÉ été Été", "日本語 w1", "w399 " * 5000, *["w7 W8-w9 rare"] * 60]
    return [(3 * i - 40, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def queries():
    return [(1, "w7 w8, W9 rare RARE"), (2, None), (3, "..."), (4, "nowhere"), (5, "w399"), (6, "w0 w1 w2 w300 w300"), (7, "ÉTÉ 日本語")]


@pytest.mark.parametrize("terms_per_pass", [16_384, 4])
def test_search_matches_scoring_every_document(spark, rows, queries, terms_per_pass):
    docs = spark.createDataFrame([(i, text, 0) for i, text in rows], "doc_id long, text string, score int").repartition(4)
    index = build_index(docs).checkpoint()
    found = search(index, spark.createDataFrame(queries, "item_id int, text string"), k=7, terms_per_pass=terms_per_pass)
    assert sorted(map(tuple, found.collect())) == best_by_hand(rows, queries, 7)


def test_empty_tables_and_repeated_queries(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    asked = spark.createDataFrame([(1, "w5"), (1, "w5"), (None, "w6")], "item_id int, text string")
    assert search_documents(docs.where("false"), asked).count() == 0
    assert search_documents(docs, asked.where("false")).count() == 0
    assert {*search_documents(docs, asked, k=3).groupBy("item_id").count().collect()} == {(1, 3), (None, 3)}
