import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from bazaar.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts, read_ranks
from bazaar.llm.packing import pack_documents
from bazaar.llm.queries import tokenizer_file

TEXTS = [
    None,
    "",
    "Hello,  world\n\n it's 123",
    "▁ <unk> <s> <|endoftext|> \x00",
    "日本語 😀😀 é é Σας",
    "a" * 3000,
    "Straße. (ok). _x_ ÉTÉ, I'll",
    "word " * 9000,
    "".join(map(chr, range(1, 3000))),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    other = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    for row in decode_ids(encode_texts(docs, path), path).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == other.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_pieces_cover_every_token_once_and_fill_sequences(docs):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = pack_documents(docs.coalesce(1), path, end_id=2, size=512).toPandas()
    for doc_id, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), dtype="<u4").tolist()
        assert ids == tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids + [2]
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(ids)).all()
    assert set(pieces.doc_id) == set(range(len(TEXTS)))
    filled = pieces.sort_values("offset").groupby("sequence_id")
    assert all((own.offset == own.length.cumsum() - own.length).all() for _, own in filled)
    assert sorted(filled.length.sum())[1:] == [512] * (filled.ngroups - 1)


def test_no_documents_give_no_pieces(docs):
    assert pack_documents(docs.where("false"), tokenizer_file("word_bpe_49k.json"), end_id=2).count() == 0
