import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from bazaar.llm.packing import byte_characters
from bazaar.llm.queries import tokenizer_file
from bazaar.llm.token_alignment import align_tokens, common_ends, score_links

# made up: odd characters, long runs, repeated rows, and a text that one tokenizer can't give back
TEXTS = [
    None,
    "",
    " ",
    "Hello,  world\n\n it's 123",
    "▁ can't be given back",
    "<unk> <s> <|endoftext|> \x00 <0x41>",
    "日本語 😀😀 é ﬁ 　 Σας",
    "x" * 9000,
    " " * 700 + "!" * 500,
    "one word",
    "one word",
    "word by word " * 3000,
    "".join(map(chr, range(1, 2000))),
]


@pytest.fixture(scope="module")
def paths():
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(3)


def groups_by_hand(text, paths):
    """(ids of A, ids of B) for each group, token by token."""
    if not text:
        return []
    a = Tokenizer.from_file(paths[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    as_byte = {c: i for i, c in byte_characters().items()}
    own_a = [(i, bytes(as_byte[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids]
    own_b = [
        (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
        for i in b.encode(text)
    ]
    if not all(b"".join(token for _, token in own) == f" {text}".encode() for own in (own_a, own_b)):
        return []
    ends_a, ends_b = ([*accumulate(len(token) for _, token in own)] for own in (own_a, own_b))
    groups, at_a, at_b = [], 0, 0
    for end in sorted({*ends_a} & {*ends_b}):
        next_a, next_b = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append(([i for i, _ in own_a[at_a:next_a]], [i for i, _ in own_b[at_b:next_b]]))
        at_a, at_b = next_a, next_b
    return groups


def test_common_ends_of_random_lists():
    pick = random.Random(5)
    for most in (1, 5, 50, 3000):
        a, b = (sorted({*pick.sample(range(most + 20), min(n, most)), most + 30}) for n in (most // 2, most))
        for x, y in ((a, b), (b, a)):
            at_x, at_y = common_ends(np.array(x), np.array(y))
            assert [x[i] for i in at_x] == [y[i] for i in at_y] == sorted({*x} & {*y})


@pytest.mark.parametrize("links_per_pass", [4_000_000, 100])
def test_groups_and_links_match_a_token_by_token_version(docs, paths, links_per_pass):
    aligned = align_tokens(docs, *paths)
    by_hand = [groups_by_hand(text, paths) for text in TEXTS]
    links = [Counter((a, b) for own_a, own_b in groups for a in own_a for b in own_b) for groups in by_hand]
    docs_with = Counter(pair for found in links for pair in found)
    best = {}
    for (a, _), n in docs_with.items():
        best[a] = max(best.get(a, 0), n)
    rows = {row.doc_id: row for row in aligned.collect()}
    scored = {row.doc_id: row for row in score_links(aligned.drop("groups"), links_per_pass).collect()}
    assert len(rows) == len(scored) == len(TEXTS)
    for i, (groups, found) in enumerate(zip(by_hand, links)):
        row, sums = rows[i], scored[i]
        assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert dict(zip(zip(row.link_a, row.link_b), row.link_n)) == found
        assert sums.n_links == found.total()
        assert sums.count_sum == sum(n * docs_with[pair] for pair, n in found.items())
        assert sums.n_best == sum(n for pair, n in found.items() if docs_with[pair] == best[pair[0]])


def test_no_documents(docs, paths):
    assert score_links(align_tokens(docs.where("false"), *paths)).count() == 0
