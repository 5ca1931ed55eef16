"""Removed byte spans against a plain search for every string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from gridspark.llm import suffix_dedup
from gridspark.llm.suffix_array import common_prefixes, suffix_array


def plain(texts, length):
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for raw in raws:
        gone = bytearray(len(raw) + 1)
        for i in range(len(raw) - length + 1):
            if seen[raw[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((len(raw), kept, len(raw) - len(kept), sum(g and not gone[i - 1] if i else g for i, g in enumerate(gone))))
    return out


def check(docs, length):
    rows = [r["text"] for r in docs.orderBy("doc_id").collect()]
    found = suffix_dedup.cut_repeats(docs, length).orderBy("doc_id").collect()
    assert [(r["n_bytes"], bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in found] == plain(rows, length)


def test_suffix_order():
    rng = random.Random(1)
    for n in [0, 1, 2, 3, *range(5, 60)]:
        block = bytes(rng.choice(b"ab\xff") for _ in range(n))
        order = suffix_array(block, 100)
        assert order.tolist() == sorted(range(n), key=lambda i: block[i:])
        shared = [next((k for k in range(n) if block[i + k : i + k + 1] != block[j + k : j + k + 1] or i + k >= n), n) for i, j in zip(order, order[1:])]
        assert common_prefixes(block, order, 100).tolist() == shared


@pytest.fixture
def odd_texts():
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(6))
    passage = " ".join(word() for _ in range(60))
    fresh = lambda n: " ".join(word() for _ in range(n))
    return [
        None, "", "short", "short", passage, passage + "x", fresh(40) + passage[:150] + fresh(40), fresh(30) + passage[100:] + fresh(3),
        "ab" * 120, "z" * 201, "z" * 199, fresh(20) * 2, fresh(100), passage[:200], passage[3:203], *(fresh(12) + passage[50:330] + fresh(9) for _ in range(12)),
    ]


def test_odd_texts(make_docs, odd_texts):
    check(make_docs(odd_texts), 200)


def test_anchor_spread_over_several_arrays(make_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "ANCHOR_BYTES", 900)
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 500)
    check(make_docs(odd_texts), 200)


def test_long_texts_around_one_anchor(make_docs, monkeypatch):
    """A text of one short period, and rows that share all but a number, each over several pieces and arrays."""
    monkeypatch.setattr(suffix_dedup, "ANCHOR_BYTES", 100_000)
    rows = "".join(f"{'row by row ' * 13}{i:06d};" for i in range(900))
    check(make_docs(["0," * 60_000, rows, "x" + rows[70_000:90_000]]), 400)


def test_very_long_periodic_text(make_docs):
    found = suffix_dedup.cut_repeats(make_docs(["0," * 10_000_000])).head()
    assert (found["n_removed"], found["n_spans"]) == (20_000_000, 1)


def test_corpus(corpus):
    check(corpus, 400)


def test_empty_table(make_docs):
    assert suffix_dedup.cut_repeats(make_docs([])).count() == 0
