"""A text corpus from raw documents to token ids, in stages.

Each stage takes (spark, docs, folder of landed tables) and returns the
documents that it keeps, with the columns they came with; the last adds the
token ids. `run` writes every stage's result to the session's shared folder as
Parquet and reads it back, so a run that is given a name can be stopped and goes
on after the last stage that ended.

A null text counts as an empty one in every stage. Rows that are repeated whole
are one document from the exact dedup on. No stage needs any documents, labels
or benchmark items to be there: without them it keeps all that it gets.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import byte_bpe, decontaminate, jobs, quality, simhash
from gridspark.llm.exact_dedup import DigestIndex, drop_copies
from gridspark.session import Folder, checkpoint_root


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier scores at 0.5 or more."""
    model = quality.fit_quality(docs, jobs.table(spark, folder, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.5)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text, white space aside, is not kept under another id."""
    return drop_copies(DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints link at four or fewer differing bits."""
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a 10-word passage of any benchmark item."""
    return decontaminate.drop_contaminated(docs, jobs.table(spark, folder, "benchmark"), window=10)


def add_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their byte-level BPE `token_ids`; `decodes` tells whether these give the text back, byte for byte.

    Columns of these names are replaced.
    """
    coded = docs.select("*", byte_bpe.encode_and_decode(F.col("text"), jobs.tokenizer_ranks(spark)).alias("__coded"))
    same = F.col("__coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.withColumns({"token_ids": F.col("__coded.ids"), "decodes": same}).drop("__coded")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_of_equal_texts),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_uncontaminated),
    ("byte-level BPE encoding and decoding", add_token_ids),
]


def run(spark: SparkSession, sf_dir: str, name: str | None = None) -> DataFrame:
    """All stages over `documents`. A later run of the same `name` starts from what the earlier ones completed."""
    docs, root = jobs.table(spark, sf_dir, "documents"), f"{checkpoint_root(spark)}/corpus-{name or uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = Folder(spark, root).written(f"stage{number}-")
        if not path:
            path = f"{root}/stage{number}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
