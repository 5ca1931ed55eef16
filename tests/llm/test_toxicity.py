"""Nearest examples against a comparison with all, and held-out accuracy. The insults are invented words."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from gridspark.llm import jobs, toxicity


def test_nearest_is_exact():
    rng = np.random.default_rng(4)
    vectors = np.where(rng.random((700, 40)) < 0.1, rng.random((700, 40)), 0)
    vectors /= np.maximum(np.sqrt((vectors**2).sum(1, keepdims=True)), 1e-12)
    rows, terms = np.nonzero(vectors)
    index = toxicity.BlockMaxIndex(rows, terms, vectors[rows, terms], 700, 40)
    for vector in vectors[:200]:
        own = np.flatnonzero(vector)
        ((found, cosines),) = index.nearest_of_each([(own, vector[own])], 9)
        wanted = np.sort(vectors @ vector)[::-1][:9]
        assert np.allclose(cosines, wanted[wanted > 0])
        assert np.allclose(vectors[found] @ vector, cosines)


def test_nearest_is_exact_for_rare_terms():
    rng = np.random.default_rng(5)
    vectors = np.where(rng.random((3000, 300)) < np.where(np.arange(300) < 20, 0.2, 0.02), rng.random((3000, 300)), 0)
    vectors /= np.maximum(np.sqrt((vectors**2).sum(1, keepdims=True)), 1e-12)
    rows, terms = np.nonzero(vectors)
    index = toxicity.BlockMaxIndex(rows, terms, vectors[rows, terms], 3000, 300)
    for vector in vectors[:200]:
        own = np.flatnonzero(vector)
        ((found, cosines),) = index.nearest_of_each([(own, vector[own])], 9)
        assert np.allclose(cosines, np.sort(vectors @ vector)[::-1][:9])
        assert np.allclose(vectors[found] @ vector, cosines)


def test_calibration_never_falls():
    steps, rates = toxicity.monotone_rates(np.array([0.1, 0.2, 0.3, 0.9]), np.array([0, 1, 0, 1]))
    assert (np.diff(rates) > 0).all() and steps[0] == -np.inf


def test_insults_are_found_and_copies_mislead_nobody(make_docs, spark):
    rng = random.Random(6)
    word = lambda: "w" + str(rng.randrange(500))
    clean = lambda: " ".join(word() for _ in range(60))
    toxic = lambda: " ".join(rng.choice([word(), word(), "grobnik", "Flumph!"]) for _ in range(30))
    much_copied = toxic() + " rareword otherword"
    texts = [clean() for _ in range(200)] + [toxic() for _ in range(60)] + [much_copied] * 40
    docs = make_docs([*texts, clean() + " rareword otherword", toxic(), None, "", "x " * 50_000])
    labels = spark.createDataFrame([(i, int(i >= 200)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert b"grobnik" in model.terms and b"rareword" not in model.terms
    scored = docs.where("doc_id >= 300").select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t")).orderBy("doc_id").collect()
    assert [r["t"]["score"] >= 0.5 for r in scored] == [False, True, False, False, False]
    assert scored[1]["t"]["evidence"][0]["toxic"] == 1


def test_rare_insults_are_found(make_docs, spark):
    rng = random.Random(8)
    clean = lambda: [f"w{rng.randrange(500)}" for _ in range(40)]
    toxic = lambda i: " ".join([*clean(), *(f"insult{(i + k) % 40}" for k in range(4))])  # each in four labelled texts
    docs = make_docs([*(" ".join(clean()) for _ in range(200)), *(toxic(i) for i in range(40)), *(toxic(i) for i in range(0, 40, 4)), " ".join(clean())])
    labels = spark.createDataFrame([(i, int(i >= 200)) for i in range(240)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scored = docs.where("doc_id >= 240").select("doc_id", toxicity.toxicity(F.col("text"), model)["score"].alias("s")).orderBy("doc_id").collect()
    assert [r["s"] >= 0.5 for r in scored] == [True] * 10 + [False]


def test_without_labels(make_docs, spark):
    docs = make_docs(["a", None])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r[0] for r in docs.select(toxicity.toxicity(F.col("text"), model)["score"]).collect()] == [0.5, 0.5]


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    found = jobs.document_toxicity(spark, folder).where("held_out").join(jobs.table(spark, folder, "labels"), "doc_id")
    share = found.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).collect()
    share = dict(map(tuple, share))
    assert share[0] > 0.98 and share[1] > 0.8
