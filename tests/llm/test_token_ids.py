"""Token ids against the tokenizer's own file. All texts are made up for the test."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dimvault.llm import packing
from dimvault.llm.tokens import Encoder

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizer folder")
PARTS = [" ", "  ", "\n", "\t", " ", "　", "\r\n", "don't", "we'LL", "'s", "x1y22", "Straße", "naïve", "é", "漢字", "🙂🙂", "٣٤", "$%&",
         "<|endoftext|>", "<|endof", "\x00", "‍", "a" * 50, "the", "The", "1234567", "..."]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    joined = lambda n: rng.choice(["", " "]).join(rng.choice(PARTS) for _ in range(n))
    return ["", " ", "\n ", *(joined(rng.randrange(1, 40)) for _ in range(400)), joined(3000)]


def test_ids_equal_those_of_the_tokenizer_file(tokenizer, texts):
    ours = [np.frombuffer(ids, "<u4").tolist() for ids in Encoder(FOLDER).encode(texts)]
    for text, ids in zip(texts, ours, strict=True):
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_packed_pieces_hold_the_ids_of_their_place(spark, tokenizer, texts):
    rows = packing.pack_documents(spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string"), FOLDER, 128).collect()
    whole = {k: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4") for k, text in [*enumerate(texts), (-1, "")]}
    covered = dict.fromkeys(whole, 0)
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        ids = whole[row["doc_id"]][row["start"]:row["start"] + row["length"]]
        assert row["start"] == covered[row["doc_id"]] and row["ids_crc32"] == zlib.crc32(ids.tobytes())
        covered[row["doc_id"]] += row["length"]
    assert covered == {k: len(ids) for k, ids in whole.items()}
