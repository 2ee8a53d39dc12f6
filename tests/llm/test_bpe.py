import os
import random

import pytest
import tiktoken

from martforge.llm import bpe
from tests.llm.rows import ODD_TEXTS, documents, sentence


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(bpe.rank_file(os.environ["TOKENIZER_DIR"]))


def test_ids_equal_those_of_the_library(spark, ranks):
    draw = random.Random(3)
    texts = ODD_TEXTS + [sentence(draw, n) for n in (1, 50, 4000)] + ["".join(chr(draw.randrange(32, 0x2FFF)) for _ in range(3000))] + ["same"] * 5
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode_documents(documents(spark, texts), ranks)
    found = {r.doc_id: r for r in bpe.decode_documents(encoded, ranks).collect()}
    assert [found[i].token_ids for i in range(len(texts))] == [plain.encode_ordinary(t or "") for t in texts]
    assert [bytes(found[i].decoded) for i in range(len(texts))] == [(t or "").encode() for t in texts]


def test_digests_of_null_lists_and_empty_tables(spark, ranks):
    rows = spark.createDataFrame([(1, None), (2, []), (None, [5])], "doc_id bigint, token_ids array<int>")
    assert sorted((r.doc_id or 0, r.n_tokens) for r in bpe.round_trip_digests(rows, ranks).collect()) == [(0, 1), (1, 0), (2, 0)]
    assert bpe.encode_documents(documents(spark, ["x"]).limit(0), ranks).collect() == []


def test_packed_numbers_come_back():
    import numpy as np

    for values in ([], [0], [254, 255, 256, 1 << 31], list(range(1000))):
        assert bpe.unpack(bpe.pack(np.array(values, dtype=np.uint32))).tolist() == values


def test_every_character_is_split_as_by_the_library(spark, ranks):
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1 " for c in every[i:i + 20_000]) for i in range(0, len(every), 20_000)]
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r.token_ids for r in bpe.encode_documents(documents(spark, texts), ranks).collect()}
    for i, text in enumerate(texts):
        assert found[i] == plain.encode_ordinary(text), i
