"""Token ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridspark.llm import byte_bpe
from gridspark.llm.perfect_hash import PerfectHash


@pytest.fixture(scope="module")
def own(ranks):
    return byte_bpe.ByteBPE(ranks)


@pytest.fixture(scope="module")
def reference(own):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})


@pytest.mark.parametrize("text", ["", " ", "a" * 3000, "zq" * 2000, "\n\n  x\t", "<|endoftext|> it's", "日本語 ñandú 🙂🙂", "\x00\x7f", "1234567890 %%%%%", "it's we'll'd 'sabc 's\n't ''s '", "\x1c\x85\u3000 a\n b  c \n\nd"])
def test_ids(own, reference, text):
    assert own.encode(text).tolist() == reference.encode_ordinary(text)
    assert own.decode(own.encode(text)) == text.encode()


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"])))
def test_any_text(own, reference, text):
    assert own.encode(text).tolist() == reference.encode_ordinary(text)


def test_corpus(spark, odd_corpus, ranks, reference):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    assert byte_bpe.read_ranks(spark, path) == ranks
    ids, both = byte_bpe.encode(F.col("text"), ranks), byte_bpe.encode_and_decode(F.col("text"), ranks)
    found = odd_corpus.select("text", ids.alias("ids"), both.alias("both"))
    for row in found.withColumn("back", byte_bpe.decode(F.col("ids"), ranks)).collect():
        assert row["both"]["ids"] == row["ids"] and row["both"]["decoded"] == row["back"]
        assert row["ids"] == reference.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]) == (row["text"] or "").encode()


def test_decoding_does_not_encode_again(spark, ranks):
    texts = spark.createDataFrame([("a b",), (None,)], "text string")
    encoded = texts.select(byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    both = encoded.select("ids", byte_bpe.decode(F.col("ids"), ranks).alias("back"))
    steps = [line for line in both._jdf.queryExecution().executedPlan().toString().splitlines() if "ArrowEvalPython" in line]
    assert sum(line.count("ids_of(") for line in steps) == 1
    assert [bytes(row["back"]) for row in both.collect()] == [b"a b", b""]


def test_null_ids_decode_to_no_bytes(spark, ranks):
    ids = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [bytes(row[0]) for row in ids.select(byte_bpe.decode(F.col("ids"), ranks)).collect()] == [b"", b""]


@pytest.mark.parametrize("n", [0, 1, 5000])
def test_perfect_hash_numbers_its_keys(n):
    keys = np.unique(np.random.default_rng(3).integers(0, 2**63, n).astype(np.uint64))
    hashed = PerfectHash(keys)
    assert sorted(hashed(keys)) == list(range(len(keys)))
    assert hashed(keys + np.uint64(1)).max(initial=-1) < max(1, len(keys))
