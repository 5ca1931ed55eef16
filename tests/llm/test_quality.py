"""Quality scores: held-out accuracy, and texts of every odd kind."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridspark.llm import jobs, quality


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    found = jobs.document_quality(spark, folder).where("held_out").join(jobs.table(spark, folder, "labels"), "doc_id")
    share = dict(map(tuple, found.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).collect()))
    assert share[0] > 0.95 and share[1] > 0.95


def test_odd_texts_get_a_score(spark, odd_corpus, odd, make_docs):
    model = quality.fit_quality(odd_corpus, jobs.table(spark, odd, "labels"))
    docs = make_docs([None, "", "\n", "é", "x" * 300_000])
    scores = [r[0] for r in docs.select(quality.quality_score(F.col("text"), model)).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]


def test_without_labels(spark, make_docs):
    docs = make_docs(["a", "b"])
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r[0] for r in docs.select(quality.quality_score(F.col("text"), model)).collect()] == [0.5, 0.5]
    assert docs.limit(0).select(quality.quality_score(F.col("text"), model)).count() == 0


def test_labels_that_list_every_document(spark, corpus, sf001):
    """All documents count as web text, so nothing is missing when each has a label."""
    labels = jobs.table(spark, sf001, "labels")
    listed = corpus.join(labels, "doc_id").select(*corpus.columns)
    model = quality.fit_quality(listed, labels)
    found = listed.join(labels, "doc_id").select("quality", quality.quality_score(F.col("text"), model).alias("score")).collect()
    right = [(r.score >= 0.5) == r.quality for r in found]
    assert any(r.quality == 0 for r in found) and sum(right) > 0.95 * len(right)


def test_every_document_takes_part(spark, corpus, sf001, monkeypatch):
    """The model after all documents differs from that of the sample, and repeats exactly."""
    labels = jobs.table(spark, sf001, "labels")
    fit = lambda docs: quality.fit_quality(docs, labels, sample_rows=50)
    whole, again = fit(corpus), fit(corpus)
    assert abs(whole.weights - again.weights).max() < 1e-9
    monkeypatch.setattr(quality, "learn_on", lambda docs, text_col, model, positive: model)
    assert abs(whole.weights - fit(corpus).weights).max() > 1e-4
