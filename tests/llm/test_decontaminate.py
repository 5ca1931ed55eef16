"""Benchmark passages in documents against a plain search for every window."""

from __future__ import annotations

import re

from gridspark.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, items, n=10):
    windows = {}
    for item_id, text in items:
        item = words(text)
        for i in range(max(1, len(item) - n + 1) if item else 0):
            windows.setdefault(tuple(item[i : i + n]), set()).add(str(item_id))
    sizes = {len(w) for w in windows}
    out = {}
    for doc_id, text in docs:
        tokens, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(tokens) - size + 1):
                if who := windows.get(tuple(tokens[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= who
        out[doc_id] = (len(tokens), len(hit), sorted(found))
    return out


def check(docs, items):
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.contamination(docs, items).collect()}
    assert found == plain([(r["doc_id"], r["text"]) for r in docs.collect()], [(r["item_id"], r["text"]) for r in items.collect()])
    return found


def test_odd_rows(spark, make_docs):
    ten = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame(
        [(1, ten + " eleven"), (2, None), (3, ""), (4, "Zwölf"), (5, "two  THREE-four"), (10, "a a a a a a a a a a a a"), (1, ten), (6, "É b"), (7, "?!")],
        "item_id long, text string",
    )
    docs = make_docs([
        None, "", ten, ten.upper() + " ... eleven", "zero " + ten, ten[:-4], ten.replace("six", "6"), "ZWölf zwölf ZWÖLF", "two three; four two three",
        "a " * 9, "a " * 25, "é b É B", "x " * 20_000 + ten, ten, ten[4:] + " eleven",
    ])
    assert check(docs, items)[12][1] == 10


def test_capitals_whose_lower_case_depends_on_what_follows(spark, make_docs):
    items = spark.createDataFrame([(1, "ΑΣ ΒΣ")], "item_id long, text string")
    assert check(make_docs(["ΑΣ'Α", "x ΑΣ.ΒΣ'Α"]), items)[1][1] == 2


def test_corpus(spark, corpus, sf001):
    found = check(corpus, spark.read.parquet(f"{sf001}/benchmark.parquet"))
    assert sum(hit > 0 for _, hit, _ in found.values()) > 10


def test_empty_tables(spark, make_docs):
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert decontaminate.contamination(make_docs([]), items).count() == 0
    assert decontaminate.contamination(make_docs(["a b c"]), items.limit(0)).head()["n_hit"] == 0


def test_proximity(spark, make_docs):
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    docs = make_docs(["red very green very blue", "red " + "x " * 9 + "green", "red green blue"])
    near = decontaminate.phrase_matches(docs, items, slack=2)
    assert {r["doc"]["id"] for r in near.collect()} == {0, 2}


def test_clean_documents_stay(spark, make_docs):
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    kept = decontaminate.drop_contaminated(make_docs(["a red green blue car", "red green", None]), items)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2] and kept.columns[:2] == ["doc_id", "text"]
