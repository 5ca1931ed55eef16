"""SimHash fingerprints and groups against plain-Python versions."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from gridspark.llm import simhash


def plain_fingerprint(text, k=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def plain_groups(prints, radius):
    group = {i: i for i in prints}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius:
            low, high = sorted((top(a), top(b)))
            group[high] = low
    return {i: top(i) for i in prints}


def check(docs, radius=4):
    rows = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows.items()}
    found = simhash.near_duplicates(docs, radius=radius).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == plain_groups(prints, radius)


def test_odd_texts(make_docs):
    check(make_docs([None, "", " \n", "one", "ONE", "one two three", "É é", "é é", "a b c d e", "w " * 30_000, "a b c d", "a b c d"]))


def test_corpus(corpus):
    check(corpus)


def test_empty_table(make_docs):
    assert simhash.near_duplicates(make_docs([])).count() == 0


@pytest.mark.parametrize("radius", [1, 4, 5])
def test_every_close_pair_shares_a_mask(radius):
    masks, rng = simhash.covering_masks(radius), random.Random(5)
    for _ in range(3000):
        apart = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(not apart & m for m in masks)
    assert min((m % 2**64).bit_count() for m in masks) >= 20


@pytest.mark.parametrize("bucket", [simhash.BUCKET, 2])
def test_groups_link_over_others(spark, monkeypatch, bucket):
    """Fingerprints in a chain of small steps, a dense ball and far singles, in whole buckets and in split ones."""
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = random.Random(7)
    prints = {0, *((1 << i) - 1 for i in range(1, 40, 3))}
    prints |= {0x0F0F << 40 ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(200)} | {rng.getrandbits(63) for _ in range(50)}
    signed = {p - 2**64 if p >> 63 else p for p in prints}
    found = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4).collect()
    wanted = plain_groups({p: p for p in sorted(signed)}, 4)
    linked = {p: p for p in signed}

    def top(p):
        while linked[p] != p:
            p = linked[p]
        return p

    for r in found:
        assert ((r["src"] ^ r["dst"]) % 2**64).bit_count() <= 4
        low, high = sorted((top(r["src"]), top(r["dst"])))
        linked[high] = low
    assert {p: top(p) for p in signed} == wanted


def test_pieces_cover_the_rest_of_each_mask():
    for mask in simhash.covering_masks(4):
        pieces = [p % 2**64 for p in simhash.rest_pieces(mask, 4)]
        assert len(pieces) == 5 and sum(pieces) == ~mask % 2**64 and min(p.bit_count() for p in pieces) >= 5


def test_rows_that_share_an_id_are_judged_by_their_text(make_docs):
    docs = make_docs(["a b c d e"]).union(make_docs(["A b c d e"], first=5)).union(make_docs(["x y z"], first=5))
    docs = docs.union(make_docs(["a b c D e"]).selectExpr("cast(null as long) as doc_id", "text", "lang", "source", "n_chars"))
    kept = simhash.drop_near_duplicates(docs)
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(0, "a b c d e"), (5, "x y z")]


def test_one_of_each_group_stays(make_docs):
    kept = simhash.drop_near_duplicates(make_docs(["a b c d e", "x y z", "A B C D E", None, ""]))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3]
