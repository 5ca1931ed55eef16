"""Lines shared by many documents against a plain count."""

from __future__ import annotations

from collections import Counter

from gridspark.llm import line_dedup

WHITE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE))


def check(docs, min_docs):
    rows = {r["doc_id"]: (r["text"] or "").split("\n") for r in docs.select("doc_id", "text").collect()}
    count = Counter(k for lines in rows.values() for k in {key(line) for line in lines})
    wanted = {}
    for doc_id, lines in rows.items():
        kept = [line for line in lines if not key(line) or count[key(line)] < min_docs]
        wanted[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    found = line_dedup.drop_common_lines(docs, min_docs).collect()
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in found} == wanted
    assert len(found) == len(rows)
    return sum(n for _, n, _ in wanted.values())


def test_odd_texts(make_docs, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK_CHARS", 50)
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 5)
    texts = [None, "", "\n\n", "Common \nown", "common\ncommon\r\nÉ", "\tCOMMON\né ", "é\nÉ", " \n x", "É", "common" * 5000, "É\n" * 3000]
    assert check(make_docs(texts), 3) > 3000


def test_corpus(corpus, odd_corpus):
    assert check(corpus, 10) > 0
    assert check(odd_corpus.dropDuplicates(["doc_id"]), 10) > 0


def test_empty_table(make_docs):
    assert line_dedup.drop_common_lines(make_docs([])).count() == 0
