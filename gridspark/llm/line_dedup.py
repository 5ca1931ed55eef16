"""Removal of lines that many documents share, looked up in a sharded minimal perfect hash.

All distinct lines are numbered by minimal perfect hashes, one per shard, that
index two flat arrays: a 32-bit fingerprint and the number of documents. A
line costs about nine bytes, whatever its length. Documents are grouped into
blocks; a block asks each shard once for each of its distinct lines, so a line
that every document has is asked for once a block, and texts never meet a
table of lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.perfect_hash import PerfectHash
from gridspark.llm.texts import row_key
from gridspark.session import Staging

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SHARD_LINES = 500_000
BLOCK_CHARS = 4_000_000


def line_hash(line: bytes) -> bytes:
    """16 bytes for a line's key: the line without white space at its ends, A-Z in lower case; empty for an empty key."""
    key = line.strip(WHITE_SPACE).lower()
    return xxhash.xxh3_128_digest(key) if key else b""


def _halves(hashes: list[bytes]) -> list[pa.Array]:
    return [pa.array(half) for half in np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T.copy()]


def document_lines(docs: DataFrame) -> DataFrame:
    """(block, key, mark): the distinct non-empty lines of each document of `docs` (block, text)."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, hashes = [], []
            for block, text in zip(batch.column("block").to_pylist(), batch.column("text")):
                own = {line_hash(line) for line in (text.as_py() or "").encode().split(b"\n")} - {b""}
                blocks.append(np.full(len(own), block, np.int64))
                hashes += own
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(blocks)), *_halves(hashes)], ["block", "key", "mark"])

    return docs.select("block", "text").mapInArrow(lines, "block long, key long, mark long")


def line_index(counts: DataFrame) -> DataFrame:
    """One row per shard with its perfect hash and arrays, from `counts` (shard, key, mark, docs)."""

    def build(lines: pa.Table) -> pa.Table:
        keys = lines["key"].to_numpy().view(np.uint64)
        hashed = PerfectHash(keys)
        marks, docs = np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.uint32)
        at = hashed(keys)
        marks[at] = lines["mark"].to_numpy().astype(np.uint32)
        docs[at] = np.minimum(lines["docs"].to_numpy(), 2**32 - 1)
        return pa.table({
            "shard": lines["shard"][:1], "sizes": [hashed.sizes], "words": [hashed.words.tobytes()], "marks": [marks.tobytes()], "docs": [docs.tobytes()],
        })

    return counts.groupBy("shard").applyInArrow(build, "shard long, sizes array<long>, words binary, marks binary, docs binary")


def _probe(index: DataFrame, asked: DataFrame, min_docs: int) -> DataFrame:
    """The rows of `asked` (shard, block, key, mark) whose line at least `min_docs` documents have."""

    def probe(shard: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(shard) or not len(rows):
            return rows.select(["block", "key", "mark"]).slice(0, 0)
        (row,) = shard.to_pylist()
        hashed = PerfectHash.restore(row["sizes"], np.frombuffer(row["words"], np.uint64))
        at = hashed(rows["key"].to_numpy().view(np.uint64))
        known = np.frombuffer(row["marks"], np.uint32)[at] == rows["mark"].to_numpy().astype(np.uint32)
        often = known & (np.frombuffer(row["docs"], np.uint32)[at] >= min_docs)
        return rows.select(["block", "key", "mark"]).filter(pa.array(often))

    return index.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(probe, "block long, key long, mark long")


def drop_common_lines(docs: DataFrame, min_docs: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, its text without lines that `min_docs` documents or more have, n_lines and n_dropped.

    Lines end at \\n only. They are alike when equal without white space at
    their ends and with A-Z in lower case; a document counts once for a line,
    however often it has it. Lines of white space only are never dropped. A
    null or empty text is one empty line and comes back empty. Rows repeated
    under one id count as documents of their own.

    Lines are told apart by 64 bits within a shard that other bits choose, and
    checked by 32 more.
    """
    staging = Staging(docs.sparkSession)
    size = docs.agg(F.sum(F.length(text_col))).head()[0] or 0
    block = F.pmod(F.xxhash64(row_key(F.col(id_col), F.col(text_col))), F.lit(size // BLOCK_CHARS + 1))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), block.alias("block"))
    lines = staging.write(document_lines(texts).groupBy("block", "key", "mark").agg(F.count(F.lit(1)).alias("docs")))
    shards = lines.count() // SHARD_LINES + 1
    sharded = lines.withColumn("shard", F.pmod(F.shiftright("mark", 32), F.lit(shards)))
    counts = sharded.groupBy("shard", "key").agg(F.first("mark").alias("mark"), F.sum("docs").alias("docs"))
    index = staging.write(line_index(counts))
    common = _probe(index, sharded.select("shard", "block", "key", "mark"), min_docs)

    def clean(documents: pa.Table, dropped: pa.Table) -> pa.Table:
        halves = np.stack([dropped["key"].to_numpy(), dropped["mark"].to_numpy()], axis=1) if len(dropped) else np.zeros((0, 2), np.int64)
        gone = {row.tobytes() for row in halves}
        texts, sizes, losses = [], [], []
        for text in documents["text"]:
            own = (text.as_py() or "").encode().split(b"\n")
            kept = [line for line in own if line_hash(line) not in gone]
            texts.append(b"\n".join(kept).decode())
            sizes.append(len(own))
            losses.append(len(own) - len(kept))
        return pa.table({"id": documents["id"], "text": pa.array(texts, pa.string()), "n_lines": pa.array(sizes, pa.int64()), "n_dropped": pa.array(losses, pa.int64())})

    id_type = texts.schema["id"].dataType.simpleString()
    cleaned = texts.groupBy("block").cogroup(common.groupBy("block")).applyInArrow(clean, f"id {id_type}, text string, n_lines long, n_dropped long")
    return cleaned.withColumnsRenamed({"id": id_col, "text": text_col})
