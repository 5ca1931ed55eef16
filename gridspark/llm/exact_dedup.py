"""Exact deduplication against a persistent index of text digests.

The index is a catalog table bucketed and sorted by digest, with one row per
distinct text seen so far. A batch of documents is reduced to one row per
digest, anti-joined with the index by a sort-merge join that reads the index
without shuffling it, and what is new is appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.texts import without_white_space
from gridspark.session import Staging


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without white space; null counts as the empty text."""
    return F.unhex(F.sha2(without_white_space(F.coalesce(text, F.lit(""))).cast("binary"), 256))


class DigestIndex:
    """Digests of all texts seen, in the catalog table `table`, with the document that stays for each.

    Texts are equal when they are identical without white space; null counts
    as the empty text. `buckets` is fixed when the table is made: plan for a
    few hundred MB of digests (about 50 bytes each) per bucket.
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int = 32):
        self.spark, self.table, self.buckets = spark, table, buckets

    def _open(self, id_type: str) -> DataFrame:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
        )
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Index a batch and return a decision per row: id, keep_id, group_size, kept, digest.

        A text already in the index keeps its document. Of equal new texts,
        the one with the most code points stays, then the smallest id (a null
        id comes last). group_size counts the rows of this batch with the text.
        Rows that share an id and a text are one document: they stay or go
        together. An empty batch adds nothing and returns no rows.

        A text that many documents share is counted by partial aggregation,
        and the only join that meets its rows one by one is between two
        shuffled sides, which adaptive execution splits.
        """
        staging = Staging(self.spark)
        text = F.coalesce(F.col(text_col), F.lit(""))
        rows = staging.write(
            docs.select(
                F.col(id_col).alias("id"), F.length(text).alias("points"),
                text_digest(text).alias("digest"),
            )
        )
        texts = staging.write(
            rows.groupBy("digest").agg(
                F.count(F.lit(1)).alias("group_size"),
                F.min(F.struct((-F.col("points")).alias("p"), F.col("id").isNull().alias("n"), "id"))["id"].alias("first_id"),
            )
        )
        index = self._open(rows.schema["id"].dataType.simpleString())
        new = texts.join(index.hint("merge"), "digest", "left_anti").select("digest", F.col("first_id").alias("keep_id"))
        (
            new.repartition(self.buckets, "digest").write.format("parquet").mode("append")
            .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table)
        )
        kept = staging.write(texts.join(self.spark.table(self.table).hint("merge"), "digest").select("digest", "keep_id", "group_size"))
        return rows.join(kept, "digest").select(
            F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
        )


def drop_copies(index: DigestIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of a batch whose text is neither in the index nor kept under another id; all columns stay.

    Rows that share an id and a text become one. Rows that share an id but not
    the text are judged each by its own text.
    """
    gone = index.add(docs, id_col, text_col).where(~F.col("kept")).select(F.col(id_col).alias("__gone"), F.col("digest").alias("__text"))
    marked = docs.withColumn("__digest", text_digest(F.col(text_col)))
    kept = marked.join(gone, marked[id_col].eqNullSafe(gone["__gone"]) & (marked["__digest"] == gone["__text"]), "left_anti")
    # Only what stays is shuffled, and sorted once there rather than on both sides of the shuffle.
    return kept.repartition(id_col, "__digest").dropDuplicates([id_col, "__digest"]).drop("__digest")
