"""SimHash near-duplicate detection with covering locality-sensitive hashing.

A fingerprint takes, bit by bit, the majority over the hashes of a text's word
shingles. To find all fingerprints within a radius of each other, every one is
entered into 2^(radius+1) - 1 tables, each under a fixed half of its bits. The
bit masks are built so that any two fingerprints within the radius agree on at
least one whole mask: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.texts import row_key
from gridspark.operators.components import connected_components
from gridspark.session import Staging

BITS = 64
#: Fingerprints that share a masked half beyond which they are also told apart by pieces of the other half.
BUCKET = 8192


def fingerprint_of(text: str, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles (XXH64, seed 42); 0 for a text without words."""
    words = text.encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], spaces + 1))
    ends = np.append(spaces, len(joined))
    width = min(shingle, len(words)) - 1
    hashes = np.array(
        [xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts[: len(starts) - width].tolist(), ends[width:].tolist())],
        np.uint64,
    )
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 4096):  # a long text's bits come in parts of 256 kB
        bits = np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """long: the fingerprint of each text. Words are split at ASCII white space, A-Z in lower case; a text of
    fewer words than a shingle is one shingle, and a null or empty text has fingerprint 0."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py() or "", shingle) for t in texts], pa.int64())

    return fingerprints(text)


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that two fingerprints within `radius` agree on all bits of at least one of them.

    Bit i gets a non-zero vector m(i) of radius+1 bits, and mask v holds the
    bits with an odd number of ones in m(i) & v. At most `radius` differing
    bits span too few dimensions, so some v is orthogonal to all of theirs.
    Beyond a radius of 5 there would be more vectors than bits, and masks of
    very different sizes.
    """
    if not 0 <= radius <= 5:
        raise ValueError("the radius must be from 0 to 5 bits")
    vectors = [i % (2 ** (radius + 1) - 1) + 1 for i in range(BITS)]
    masks = [sum(((m & v).bit_count() & 1) << i for i, m in enumerate(vectors)) for v in range(1, 2 ** (radius + 1))]
    return [_signed(m) for m in masks]


def _signed(mask: int) -> int:
    return mask - 2**BITS if mask >> (BITS - 1) else mask


def rest_pieces(mask: int, radius: int) -> list[int]:
    """The bits outside a mask in radius+1 pieces. Fingerprints within `radius` that agree on the mask agree on one of them."""
    rest = [b for b in range(BITS) if not mask >> b & 1]
    return [_signed(sum(1 << b for b in rest[i :: radius + 1])) for i in range(radius + 1)]


def _links_within(bucket: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect what is within `radius` inside a bucket, as few as a spanning forest has."""
    waiting: list[int] = []
    while len(bucket):
        if not waiting:
            waiting, bucket = [bucket[0]], bucket[1:]
        centre = waiting.pop()
        near = np.bitwise_count((bucket ^ centre).view(np.uint64)) <= radius  # signed numbers would lose their sign
        if near.any():
            yield int(centre), bucket[near]
            waiting.extend(bucket[near])
            bucket = bucket[~near]


def links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """(src, dst): links that join every two distinct `fingerprint`s within `radius`, directly or over others.

    A bucket holds distinct fingerprints only, eight bytes each, and yields
    fewer links than it has members, never all its pairs. Large buckets are
    split: their members meet where a piece of the remaining bits is equal too.
    """
    masks = covering_masks(radius)
    halves = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    entries = fingerprints.select("fingerprint", F.inline(halves))
    large = Staging(fingerprints.sparkSession).write(
        entries.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > BUCKET)
    )
    pieces = F.get(F.array(*[F.array(*map(F.lit, rest_pieces(m, radius))) for m in masks]), F.col("mask"))
    finer = F.transform(pieces, lambda p, i: F.struct(i.alias("piece"), F.col("fingerprint").bitwiseAND(p).alias("rest")))
    whole = F.array(F.struct(F.lit(0).alias("piece"), F.lit(0).cast("long").alias("rest")))
    buckets = (
        entries.join(large, ["mask", "bits"], "left")
        .select("fingerprint", "mask", "bits", F.inline(F.when(F.col("size").isNull(), whole).otherwise(finer)))
        .groupBy("mask", "bits", "piece", "rest").agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1).select("members")
    )

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for members in batch.column(0):
                for centre, near in _links_within(members.values.to_numpy(), radius):
                    src.append(np.full(len(near), centre))
                    dst.append(near)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], ["src", "dst"])

    return buckets.mapInArrow(connect, "src long, dst long").distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, radius: int) -> DataFrame:
    """(row, fingerprint, first): the key of each row and of the row with the smallest id in its group, null ids last."""
    staging = Staging(docs.sparkSession)
    marked = staging.write(
        docs.select(row_key(F.col(id_col), F.col(text_col)).alias("row"), fingerprint(F.col(text_col), shingle).alias("fingerprint"))
    )
    distinct = staging.write(marked.groupBy("fingerprint").agg(F.min(F.struct(F.col("row.id").isNull().alias("last"), "row")).alias("first")))
    labels = connected_components(links(distinct, radius))
    grouped = distinct.join(labels, distinct["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")
    )
    smallest = grouped.groupBy("label").agg(F.min("first")["row"].alias("first"))
    components = staging.write(grouped.drop("first").join(smallest, "label").select("fingerprint", "first"))
    return marked.join(components, "fingerprint").select("row", "fingerprint", "first")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Each row's id, fingerprint and component_id: the smallest id that links of at most `radius` bits reach.

    Texts without words share fingerprint 0 and link like any other. A null id
    keeps its links but names no component; a component of null ids only has a
    null component_id. An empty table gives an empty result.
    """
    found = _grouped(docs, id_col, text_col, shingle, radius)
    return found.select(F.col("row.id").alias(id_col), "fingerprint", F.col("first.id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """The document with the smallest id of each component, with all its columns.

    A null id comes last. Rows that share an id but not the text are documents
    of their own; rows that share both are one and stay or go together.
    """
    gone = _grouped(docs, id_col, text_col, shingle, radius).where(F.col("row") != F.col("first")).select(F.col("row").alias("__gone"))
    return docs.join(gone, row_key(docs[id_col], docs[text_col]) == gone["__gone"], "left_anti")
