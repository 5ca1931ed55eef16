"""Collocations against a plain version that counts every phrase. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from gridspark.llm import phrases


def plain_collocations(rows, min_count, top, percent=50):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        kept = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < min_count:
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]], phrase))
        long = [(p, f[p]) for *_, p in kept if len(p) == 3]
        covered = {pair for p, n in long for pair in (p[:2], p[1:]) if 100 * n >= percent * f[pair]}
        kept = sorted(k for k in kept if k[-1] not in covered)[:top]
        found += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r, _) in enumerate(kept, 1)]
    return sorted(found)


def check(docs, min_count, top):
    rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    found = sorted(tuple(r) for r in phrases.collocations(docs, min_count, top).collect())
    assert found == plain_collocations(rows, min_count, top)
    return found


@pytest.mark.parametrize("top", [3, 40, 5000])
def test_random_texts(spark, top, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 50)
    monkeypatch.setattr(phrases, "WORDS_HELD", 100)
    rng = random.Random(top)
    words = ["new", "York", "CITY", "é", "É", "a\xa0b", "the", "of", "in", "x.", ",y", "z\n", "w\t"]
    weights = [rng.random() ** 3 for _ in words]
    texts = [(rng.choice(["en", None, "fr"]), " ".join(rng.choices(words, weights, k=rng.randrange(300)))) for _ in range(60)]
    check(spark.createDataFrame(texts, "lang string, text string"), 4, top)


def test_falling_threshold(spark):
    """Pairs that are all pieces of longer phrases leave too few at the first threshold."""
    texts = [("en", " ".join(f"{w}{i}" for w in "abc")) for i in range(40) for _ in range(5)] + [("en", f"d e{i % 9}") for i in range(90)]
    check(spark.createDataFrame(texts, "lang string, text string"), 5, 30)
    check(spark.createDataFrame(texts, "lang string, text string"), 5, 42)


@pytest.mark.parametrize("top", [50, 2000])
def test_corpus(corpus, top):
    assert check(corpus, 10, top)


def test_odd_corpus(odd_corpus):
    assert check(odd_corpus.withColumn("phrase", odd_corpus["text"]).withColumn("n", odd_corpus["lang"]), 10, 100)


def test_nothing_to_count(spark):
    assert check(spark.createDataFrame([], "lang string, text string"), 1, 5) == []
    assert check(spark.createDataFrame([("en", None), ("en", ""), (None, " . ")], "lang string, text string"), 1, 5) == []
    assert len(check(spark.createDataFrame([("en", "a b"), ("fr", "a")], "lang string, text string"), 1, 5)) == 1


def test_counts_beyond_64_bits(spark):
    part = spark.createDataFrame([("en", "a", 3 * 10**12), ("en", "b", 3 * 10**12)], "lang string, phrase string, n long")
    found = phrases._scored(spark.createDataFrame([("en", "a b", 2 * 10**12)], "lang string, phrase string, n long"), part)
    assert [r.score for r in found.collect()] == [444444]
