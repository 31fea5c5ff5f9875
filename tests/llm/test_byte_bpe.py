import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from lodestar.llm.byte_bpe import SPLIT_PATTERN, TreeBpe, decode_tokens, encode_texts, read_ranks

PARTS = ["a", "the", "'", "'s", "'re", " ", "  ", "\n", " \n", "\t", "12", "...", "é", "ß", "中文", " ", "　",
         "😀", "re", "ll", "Z", "́", "\r"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_any_tree_gives_the_tokens_of_the_whole_text(ranks, library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["a" * 3000, " " * 3000, "中" * 2000, "'" * 999, ""]
    for leaf in (5, 64):
        tree = TreeBpe(ranks, leaf_chars=leaf)
        for text in texts:
            tokens = tree.encode(text)
            assert tokens == library.encode_ordinary(text)
            assert tree.decode(tokens) == text.encode()


def test_documents_round_trip(spark, library):
    long = "Many words, and 17 numbers. " * 2000
    rows = [(1, "A text.", 0), (2, None, 0), (3, "", 0), (4, long, 0), (4, long, 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, token_ids int")
    got = decode_tokens(encode_texts(docs)).collect()
    assert len(got) == len(rows)
    texts = {i: t or "" for i, t, _ in rows}
    for row in got:
        ids = library.encode_ordinary(texts[row.doc_id])
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.n_tokens == len(ids)
        assert hashlib.sha256(row.decoded).digest() == hashlib.sha256(texts[row.doc_id].encode()).digest()
    assert decode_tokens(encode_texts(docs.limit(0))).count() == 0
