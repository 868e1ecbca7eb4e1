import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import repeated_passages
from bazaar.llm.components import connected_components
from bazaar.llm.exact_duplicates import exact_duplicates, without_exact_duplicates
from bazaar.llm.near_duplicates import near_duplicates, signatures, similar_groups, without_near_duplicates
from bazaar.llm.quality_rules import without_poor_documents
from bazaar.llm.repeated_passages import without_repeated_passages
from bazaar.operators import joins

SCHEMA = "doc_id long, text string, prefix string, id int"


def prose(seed, n):
    return [f"w{(seed * 7919 + i * i * 31 + i) % 9973}" for i in range(n)]


def edited(words, *places):
    return [f"new{i}" if i in places else word for i, word in enumerate(words)]


@pytest.fixture(scope="module")
def rows():
    """Texts made up for these tests: copies, near copies, shared passages, and odd ones."""
    base, other, passage = prose(1, 300), prose(2, 300), prose(3, 80)
    texts = [
        None,
        "",
        " \n",
        "one",
        *[" ".join(base)] * 12,
        " ".join(edited(base, 40)),
        " ".join(edited(base, 200, 250)),
        " ".join(other),
        " ".join(prose(4, 60) + passage + prose(5, 20)),
        " ".join(prose(6, 90) + passage),
        " ".join(["la"] * 130),
        " ".join(["la"] * 70),
        " ".join(prose(7, 30_000)),
    ]
    return [(i, text, "x", None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("keep_largest", [False, True])
def test_exact_duplicates_match_grouping_by_text(docs, rows, keep_largest):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    expected = {
        (i, (max if keep_largest else min)(ids), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    found = exact_duplicates(docs, keep_largest=keep_largest).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_rows_that_stay_keep_their_columns(docs, rows):
    kept = without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({text or "" for _, text, *_ in rows})
    assert without_near_duplicates(docs).columns == docs.columns


def test_near_duplicates_join_edited_copies_only(docs):
    classes = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert len(classes) == docs.count()
    assert {classes[i] for i in range(4, 18)} == {4}
    assert {classes[i] for i in (0, 1, 2)} == {0}
    for alone in (3, 18, 19, 20, 23):
        assert [i for i, c in classes.items() if c == classes[alone]] == [alone]


@pytest.mark.parametrize("block", [2048, 100])
def test_large_groups_of_edited_copies_match_brute_force(spark, block):
    # made-up texts: each copy edits an earlier one, so that many are similar to few others
    rng, texts = random.Random(5), []
    for family in range(4):
        copies = [[f"f{family}w{i}" for i in range(150)]]
        while len(copies) < 400:
            words = list(copies[rng.randrange(len(copies))])
            for _ in range(rng.choice([1, 2, 3, 4])):
                words[rng.randrange(len(words))] = f"e{rng.randrange(10**9)}"
            copies.append(words)
        texts += [" ".join(words) for words in copies]
    order = rng.sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame([(i, texts[at]) for i, at in enumerate(order)], "doc_id long, text string")
    signed = signatures(docs, "doc_id", "text").checkpoint()
    signs = np.array([list(r.signature) for r in signed.orderBy("id").collect()], dtype=np.uint8)

    component = np.arange(len(signs))
    for i, sign in enumerate(signs):
        same = signs == sign
        shares_band = same.reshape(len(signs), -1, 8).all(axis=2).any(axis=1)
        # 0.8 less a standard error of 0.025, and the 1 in 256 of others that look equal
        linked = np.unique(component[shares_band & (same.mean(axis=1) >= 0.8 + 0.2 / 256 - 0.025)])
        component[np.isin(component, linked)] = linked[0]
    found = {r.node: r.component for r in similar_groups(signed, 0.8, block).collect()}
    assert [found.get(i, i) for i in range(len(signs))] == component.tolist()
    assert len(set(component.tolist())) > 4


def test_repeated_passages_match_brute_force(docs, rows):
    first, expected = {}, {}
    for i, text, *_ in rows:
        words = (text or "").split()
        gone = set()
        for j in range(len(words) - 49):
            if first.setdefault(tuple(words[j : j + 50]), i) != i:
                gone.update(range(j, j + 50))
        expected[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in without_repeated_passages(docs).collect()}
    assert found == expected
    assert Counter(bool(removed) for _, removed, _ in found.values())[True] >= 13


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    one, two, near = " ".join(prose(1, 300)), " ".join(prose(2, 300)), " ".join(edited(prose(1, 300), 40))
    # made-up rows: equal rows, one id with different texts, null ids
    rows = [(5, one, "a"), (5, one, "b"), (5, two, "c"), (3, near, "d"), (None, two, "e"), (None, "short", "f"), (5, "x " * 90, "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    texts = {source: text for _, text, source in rows}

    def stay(kept):
        found = [r.source for r in kept.collect()]
        assert kept.columns == docs.columns and len(set(found)) == len(found)
        return sorted(texts[source] for source in found)

    assert stay(without_exact_duplicates(docs)) == sorted({*texts.values()})
    stayed = stay(without_near_duplicates(docs))
    assert len(stayed) == 4 and {two, "short", "x " * 90} < {*stayed}
    assert stay(without_poor_documents(docs)) == sorted([one, one, two, two, near])


def test_passages_are_cut_from_the_text_that_repeats_them(spark):
    passage, own = prose(3, 80), prose(8, 200)
    rows = [(1, " ".join(passage)), (2, " ".join(prose(4, 60) + passage)), (2, " ".join(own)), (2, " ".join(passage + own))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in without_repeated_passages(docs).collect())
    rest = " ".join(own)
    assert found == sorted([(1, 80, 0, rows[0][1]), (2, 140, 80, " ".join(prose(4, 60))), (2, 200, 0, rest), (2, 280, 80, rest)])


def test_results_are_the_same_without_broadcasts(monkeypatch, spark, docs):
    def results():
        near = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
        exact = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates(docs).collect()}
        return near, exact, {r.doc_id: r.kept_text for r in without_repeated_passages(docs).collect()}

    before = results()
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", -1)
    monkeypatch.setattr(repeated_passages, "MOST_SENT_ITEMS", -1)
    assert results() == before


def test_links_of_a_node_with_very_many_are_split(monkeypatch, spark):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", -1)
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    plans, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint

    def noted(self, *args):
        self.collect()
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return checkpoint(self, *args)

    monkeypatch.setattr(frame, "checkpoint", noted)
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        links = spark.range(1, 60_000, numPartitions=6).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
        found = connected_components(links)
        assert found.where("component = 0").count() == 60_000 == found.count()
    finally:
        for key in small:
            spark.conf.unset(key)
    assert any("skew=true" in plan for plan in plans)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(empty).count() == 0
    assert near_duplicates(empty).count() == 0
    assert without_repeated_passages(empty).count() == 0


def test_long_copies_are_compared_by_runs_of_windows(spark, monkeypatch):
    text = prose(21, 2000)
    changed = [*text[:1000], "changed", *text[1001:]]
    docs = spark.createDataFrame([(i, " ".join(changed if i == 9 else text)) for i in range(10)], "doc_id long, text string")
    sizes = []
    map_texts = repeated_passages._map_texts

    def counted(rows, schema, make):
        found = map_texts(rows, schema, make)
        sizes.append(found.count())
        return found

    monkeypatch.setattr(repeated_passages, "_map_texts", counted)
    removed = {r.doc_id: r.n_removed for r in without_repeated_passages(docs).collect()}
    assert removed == {0: 0, **dict.fromkeys(range(1, 9), 2000), 9: 1999}
    assert sum(sizes[:2]) < 5000  # of 19,510 windows
