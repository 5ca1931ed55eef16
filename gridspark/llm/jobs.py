"""Jobs over a folder of landed tables, one for each operator, with production settings.

Each takes (spark, folder) and returns one row per document, page or
conversation, with digests in place of long outputs so that results of two
runs can be compared.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import byte_bpe, decontaminate, line_dedup, phrases, prefix_trie, quality, secret_scan, simhash, suffix_dedup, toxicity, url_filter
from gridspark.llm.exact_dedup import DigestIndex

#: Rank file of the multilingual vocabulary, in the folder that TOKENIZER_DIR names.
RANKS = "byte_bpe_multi_50k.tiktoken"
#: host, path, verdict
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def tokenizer_ranks(spark: SparkSession) -> bytes:
    return byte_bpe.read_ranks(spark, f"file://{os.environ['TOKENIZER_DIR']}/{RANKS}")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings of 400 or more that occur elsewhere too."""
    found = suffix_dedup.cut_repeats(table(spark, folder, "documents"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside 10-word passages of benchmark items, and which items."""
    found = decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        sha256(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every text and the text decoded from them, as digests."""
    found = byte_bpe.encode_and_decode(F.col("text"), tokenizer_ranks(spark))
    return table(spark, folder, "documents").select("doc_id", found.alias("found")).select(
        "doc_id", F.size("found.ids").cast("long").alias("n_tokens"), sha256(F.array_join("found.ids", ",")).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents have."""
    found = line_dedup.drop_common_lines(table(spark, folder, "documents"), min_docs=10)
    return found.select("doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document with its nearest examples; labels of one fold in five are held out of the fit."""
    docs, held_out = table(spark, folder, "documents"), in_fold(5, 0)
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, starting from an empty digest index."""
    index = DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}")
    found = index.add(table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; labels of one fold in three are held out of the fit."""
    docs, held_out = table(spark, folder, "documents"), in_fold(3, 1)
    model = quality.fit_quality(docs, table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for each page, by the longest rule that fits its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every shared or single opening of the conversations, with the bytes that a cache of openings saves."""
    trie = prefix_trie.prefix_trie(turns, conversations)
    found = trie.nodes.withColumnRenamed("saved_bytes", "saved_tokens").join(
        prefix_trie.end_digests(trie.ends), ["conv_id", "depth"], "left"
    )
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", sha256(F.lit(""))))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language."""
    return phrases.collocations(table(spark, folder, "documents"), min_count=10, top=2000, covered_percent=50)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in each document; the digest covers the spans of known forms only."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", secret_scan.secrets(F.col("text"), secret_scan.identifier_dictionary(docs)).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != secret_scan.NOVEL)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.FORMS]
    return found.select("doc_id", *counts, sha256(listed(known)).alias("base_sha256"), listed(F.col("found")).alias("spans"))
