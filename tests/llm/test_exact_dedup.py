"""Exact deduplication against a plain-Python grouping, and over several batches."""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict

import pytest

from gridspark.llm.exact_dedup import DigestIndex, drop_copies

WHITE = dict.fromkeys(map(ord, " \t\n\x0b\x0c\r"))


@pytest.fixture
def index(spark):
    return DigestIndex(spark, f"digests_{uuid.uuid4().hex}", buckets=4)


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(WHITE)].append((-len(text or ""), doc_id))
    return {
        doc_id: (min(members)[1], len(members), min(members)[1] == doc_id, hashlib.sha256(text.encode()).digest())
        for text, members in groups.items() for _, doc_id in members
    }


def decisions(found):
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], bytes(r["digest"])) for r in found.collect()}


def test_odd_texts(index, make_docs):
    texts = ["a b", "ab", "a  b", None, "", " \n", "A b", "a b", "x" * 200_000, "x" * 200_000 + "\r", "é", "é"]
    assert decisions(index.add(make_docs(texts))) == expected(list(enumerate(texts)))


def test_corpus(index, corpus):
    assert decisions(index.add(corpus)) == expected([(r["doc_id"], r["text"]) for r in corpus.select("doc_id", "text").collect()])


def test_later_batch_meets_the_index(index, make_docs):
    index.add(make_docs(["one", "two"]))
    later = make_docs(["t w o", "three", "three"], first=10)
    assert {i: d[:3] for i, d in decisions(index.add(later)).items()} == {10: (1, 1, False), 11: (11, 2, True), 12: (11, 2, False)}
    assert index.spark.table(index.table).count() == 3


def test_repeating_a_batch_adds_nothing(index, make_docs):
    docs = make_docs(["one", "two", "one"])
    first = decisions(index.add(docs))
    assert decisions(index.add(docs)) == first
    assert index.spark.table(index.table).count() == 2


def test_drop_copies_keeps_columns(index, make_docs):
    kept = drop_copies(index, make_docs(["a", "a ", None, ""]))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_rows_that_share_an_id_are_judged_by_their_text(index, make_docs):
    docs = make_docs(["same"]).union(make_docs(["same", "other"], first=5)).union(make_docs(["unique", "other"], first=5))
    kept = drop_copies(index, docs)
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(0, "same"), (5, "unique"), (6, "other")]


def test_empty_table(index, make_docs):
    assert index.add(make_docs([])).count() == 0
