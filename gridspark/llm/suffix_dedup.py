"""Removal of long byte strings that occur more than once, by distributed suffix arrays.

One suffix array over a whole corpus would have to be sorted in one piece.
Instead, texts are cut into stretches that bring equal strings together: each
string of the wanted length has an anchor, the piece of it with the smallest
hash, and equal strings have equal anchors. Stretches around one anchor form a
block with all strings that could match, and each block gets a suffix array of
its own. Only anchors that occur twice can belong to a repeated string, so
most of the text is never sorted, and equal stretches are sorted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.suffix_array import END, common_prefixes, suffix_array
from gridspark.llm.texts import row_key
from gridspark.session import Staging

ANCHOR = 128
#: Strings of a text that are looked at together. Many short periods divide it, so the pieces of a periodic text are alike.
PIECE = 55_440
#: Bytes of text in one suffix array, and bytes of one anchor's stretches beyond which it is spread over several arrays.
BLOCK_BYTES = 1 << 18
ANCHOR_BYTES = 5 << 20


def stretches_of(raw: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(anchor, from, to, occurrences): runs of neighbouring `length`-byte strings with the same anchor.

    raw[from:to] holds all strings of the run; every string of the text is in
    exactly one run. Occurrences count the anchor's places in the stretch: two
    or more where a text repeats itself. A run ends after PIECE strings at the
    latest, so that a text of one short period is many small stretches.
    """
    for at in range(0, len(raw) - length + 1, PIECE):
        for anchor, start, stop, times in _stretches_in(raw[at : at + PIECE + length - 1], length):
            yield anchor, at + start, at + stop, times


def _stretches_in(raw: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    size = min(ANCHOR, length)
    hashes = (np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    width = 1
    while width < size:  # from pieces of `width` bytes to longer ones, up to exactly `size`
        step = min(width, size - width)
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) ^ (hashes[step:] + (hashes[step:] << np.uint64(7)))
        hashes ^= hashes >> np.uint64(29)
        width += step
    smallest, span, width = hashes, length - size + 1, 1
    while width < span:
        step = min(width, span - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    starts = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
    for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(smallest)]):
        anchor = smallest[start]
        yield int(anchor.view(np.int64)), start, stop + length - 1, int(np.count_nonzero(hashes[start : stop + span - 1] == anchor))


def stretches(docs: DataFrame, length: int) -> DataFrame:
    """All stretches of `docs` (doc, text) with a digest of their bytes."""
    doc_type = docs.schema["doc"].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column("text")):
                raw = (text.as_py() or "").encode()
                for anchor, start, stop, times in stretches_of(raw, length):
                    rows.append(i)
                    found.append((anchor, start, stop, times, xxhash.xxh3_64_intdigest(raw[start:stop]) - 2**63))
            columns = np.array(found, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(rows, pa.int64())), *map(pa.array, columns)],
                ["doc", "anchor", "start", "stop", "times", "digest"],
            )

    return docs.mapInArrow(cut, f"doc {doc_type.simpleString()}, anchor long, start long, stop long, times long, digest long")


def _with_bytes(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """`wanted` stretches (doc, anchor, start, stop, digest, part) with their bytes."""
    by_doc = wanted.groupBy("doc").agg(F.collect_list(F.struct("anchor", "part", "digest", "start", "stop")).alias("cuts"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, cuts in zip(batch.column("text"), batch.column("cuts")):
                raw = text.as_py().encode()
                *keys, starts, stops = cuts.values.flatten()
                parts = [raw[i:j] for i, j in zip(starts.to_pylist(), stops.to_pylist())]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(parts, pa.binary())], ["anchor", "part", "digest", "bytes"])

    return docs.join(by_doc, "doc").select("text", "cuts").mapInArrow(read, "anchor long, part int, digest long, bytes binary")


def repeats_in(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, where strings of `length` bytes start that also start elsewhere in `texts`."""
    block = END.join(texts)
    order = suffix_array(block, length)
    alike = np.append(False, common_prefixes(block, order, length) >= length)
    repeated = np.zeros(len(block) + 1, bool)
    repeated[order[alike | np.append(alike[1:], False)]] = True
    ends = np.cumsum([len(t) + 1 for t in texts])  # strings that would reach beyond their text do not count
    return [np.flatnonzero(repeated[end - len(t) - 1 : end - length]) for t, end in zip(texts, ends.tolist())]


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    gaps = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.append(0, gaps + 1)], starts[np.append(gaps, len(starts) - 1)]


def _search_blocks(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, digest, first, last, string): runs of repeated strings in stretches, found anchor by anchor.

    Where an anchor is spread over several arrays, every string is returned
    with a digest in `string` too, to be compared across arrays.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple[int, int, bytes, bool]] = []
        size, last = 0, None
        for batch in batches:
            for key, digest, raw, spread in zip(
                zip(batch.column("anchor").to_pylist(), batch.column("part").to_pylist()),
                batch.column("digest").to_pylist(), batch.column("bytes").to_pylist(), batch.column("spread").to_pylist(),
            ):
                if key != last and size >= BLOCK_BYTES:
                    yield from found(group)
                    group, size = [], 0
                group.append((key[0], digest, raw, spread))
                size, last = size + len(raw), key
        if group:
            yield from found(group)

    def found(group: list[tuple[int, int, bytes, bool]]) -> Iterator[pa.RecordBatch]:
        out = []
        for (anchor, digest, raw, spread), starts in zip(group, repeats_in([raw for *_, raw, _ in group], length)):
            if len(starts):
                out += [(anchor, digest, i, j, None) for i, j in zip(*map(np.ndarray.tolist, _runs(starts)))]
            if spread:
                out += [(anchor, digest, i, i, xxhash.xxh3_128_digest(raw[i : i + length])) for i in range(len(raw) - length + 1)]
            if len(out) >= PIECE:
                yield rows(out)
                out = []
        if out:
            yield rows(out)

    def rows(out: list[tuple]) -> pa.RecordBatch:
        *numbers, strings = zip(*out)
        return pa.RecordBatch.from_arrays(
            [*(pa.array(n, pa.int64()) for n in numbers), pa.array(strings, pa.binary())], ["anchor", "digest", "first", "last", "string"]
        )

    return texts.mapInArrow(search, "anchor long, digest long, first long, last long, string binary")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(doc, first, last): in each document, runs of starts of `length`-byte strings that also start elsewhere.

    `docs` has doc and text. A string that starts twice in one document counts.
    """
    staging = Staging(docs.sparkSession)
    every = staging.write(stretches(docs, length))
    anchors = every.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor")
    candidates = staging.write(every.join(anchors, "anchor"))
    distinct = staging.write(
        candidates.groupBy("anchor", "digest").agg(
            F.count(F.lit(1)).alias("copies"), F.max("times").alias("times"), F.min(F.struct("doc", "start", "stop")).alias("at")
        )
    )
    # Stretches that are all alike repeat from end to end; suffix arrays are for anchors whose surroundings differ.
    varied = distinct.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("kinds"), F.max("times").alias("most"), F.sum(F.col("at.stop") - F.col("at.start")).alias("size")
    ).where("kinds > 1 or most > 1")
    parts = F.ceil(F.col("size") / ANCHOR_BYTES)
    wanted = distinct.join(varied, "anchor").select(
        "anchor", "digest", "at.*", F.pmod(F.col("digest"), parts).cast("int").alias("part")
    )
    spread = varied.where(F.col("size") > ANCHOR_BYTES).select("anchor", F.lit(True).alias("spread"))
    texts = _with_bytes(docs, wanted).join(spread, "anchor", "left").withColumn("spread", F.coalesce("spread", F.lit(False)))
    searched = staging.write(_search_blocks(texts.repartition("anchor", "part").sortWithinPartitions("anchor", "part"), length))
    met = searched.where("string is not null").groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    across = searched.join(met, "string").select("anchor", "digest", "first", "last")
    whole = distinct.where("copies > 1").select("anchor", "digest", F.lit(0).cast("long").alias("first"), (F.col("at.stop") - F.col("at.start") - length).alias("last"))
    spans = searched.where("string is null").select("anchor", "digest", "first", "last").unionByName(across).unionByName(whole)
    return candidates.join(spans, ["anchor", "digest"]).select("doc", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))


def cut_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, n_bytes, what is left of it (`kept`, binary), n_removed and n_spans.

    A byte goes if any string of `length` bytes that covers it also starts
    anywhere else, in this document or another; overlaps count, and all strings
    are judged on the texts as they came. Strings never reach from one document
    into the next. Touching spans are one. What is left need not be valid UTF-8,
    as a string may end inside a character. Null and empty texts come back
    empty, and texts shorter than `length` whole.
    """
    keyed = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("doc"), F.col(text_col).alias("text"))
    spans = repeated_spans(keyed, length).groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    @F.arrow_udf("struct<n_bytes: long, kept: binary, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, all_spans):
            raw = (text.as_py() or "").encode()
            edges = np.zeros(len(raw) + 1, np.int64)
            if spans.is_valid:
                firsts, lasts = spans.values.flatten()
                np.add.at(edges, firsts.to_numpy(), 1)
                np.add.at(edges, lasts.to_numpy() + length, -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            rows.append((len(raw), kept, len(raw) - len(kept), int(np.count_nonzero(np.diff(gone, prepend=False) & gone))))
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.int64(), pa.int64()))],
            ["n_bytes", "kept", "n_removed", "n_spans"],
        )

    return keyed.join(spans, "doc", "left").select(F.col("doc.id").alias(id_col), cut("text", "spans").alias("cut")).select(id_col, "cut.*")
