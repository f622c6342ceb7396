from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from lectern.llm import bpe
from tests.llm.rows import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library):
    rng = random.Random(1)
    mixed = ["".join(rng.choice("aab é\t\n😀tionhe's 12.") for _ in range(rng.randrange(400))) for _ in range(60)]
    long = ["".join(rng.choice("abtioneras") for _ in range(3000)), "ab" * 20000, "<|endoftext|> it's"]
    docs = documents(spark, ODD_TEXTS + mixed + long)
    rows = bpe.decode_tokens(bpe.encode_texts(docs, ranks), ranks).collect()
    assert len(rows) == len(ODD_TEXTS + mixed + long)
    for row in rows:
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_long_and_short_pieces_follow_one_rule(ranks):
    codec = bpe.Codec(bpe.parse_ranks(ranks))
    rng = random.Random(2)
    for _ in range(200):
        piece = "".join(rng.choice("aabhetion") for _ in range(rng.randrange(1, 60)))
        assert np.frombuffer(codec.encode_all([piece])[0], "<u4").tolist() == codec.encode_piece(piece.encode())


def test_empty_table_and_taken_name(spark, ranks):
    docs = documents(spark, ["a"])
    assert bpe.encode_texts(docs.limit(0), ranks).count() == 0
    with pytest.raises(ValueError, match="exists"):
        bpe.encode_texts(docs, ranks, out="band")
