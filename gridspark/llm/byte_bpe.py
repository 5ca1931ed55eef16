"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens by the vocabulary's split pattern. A pre-token
that is itself in the vocabulary is resolved by one probe of a minimal perfect
hash; any other is merged from its bytes, lowest rank first, by a heap over a
linked list, which stays fast for words of any length.
"""

from __future__ import annotations

import base64
import heapq
import struct
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.perfect_hash import PerfectHash

#: How the vocabulary splits texts: contractions, then words, numbers and other signs, each with a space before it, and
#: white space. `pre_tokens` does the same in bulk.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

#: Resolved pre-tokens that a worker remembers between texts, at about 200 bytes each.
REMEMBERED = 1 << 19
#: Characters of text after which a group of texts is encoded together; a longer text is a group by itself or ends one.
TOGETHER = 1 << 18


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The bytes of a rank file (`<base64 token> <rank>` per line) from any storage that Spark reads.

    Spark's driver reads it, so the file may lie in a folder that executors do not have.
    """
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For every code point: 0 letter, 1 number, 2 white space, 3 anything else."""
    kinds = np.full(0x110000, 3, np.uint8)
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    for kind, pattern in enumerate((r"\p{L}+", r"\p{N}+", r"\p{White_Space}+")):
        for run in regex.findall(pattern, every):
            kinds[[ord(c) for c in run]] = kind
    return kinds


def pre_tokens(text: str) -> list[str]:
    """The matches of SPLIT_PATTERN, in order."""
    if not text:
        return []
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = _kinds()[codes]
    starts = np.append(True, kinds[1:] != kinds[:-1])
    last_white = np.flatnonzero((kinds[:-1] == 2) & (kinds[1:] != 2))
    starts[last_white] = True
    starts[last_white[codes[last_white] == 32] + 1] = False  # a space belongs to what follows it
    for i in np.flatnonzero((codes[:-1] == 39) & starts[:-1] & (kinds[1:] == 0)).tolist():
        if ending := next((e for e in ENDINGS if text.startswith(e, i + 1)), None):
            starts[i + 1] = False
            starts[i + 1 + len(ending) : i + 2 + len(ending)] = True
    bounds = np.flatnonzero(starts).tolist()
    return [text[i:j] for i, j in zip(bounds, [*bounds[1:], len(text)])]


class ByteBPE:
    """Encoder and decoder for one rank file, whose content is `ranks`. Ids are the ranks."""

    def __init__(self, ranks: bytes):
        pairs = [line.split() for line in ranks.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.by_rank = pa.array(map(self.tokens.get, range(max(self.tokens) + 1)), pa.binary())
        words = list(self.ranks)
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
        self.slot = PerfectHash(hashes)
        self.in_slot = [b""] * len(words)
        for word, at in zip(words, self.slot(hashes).tolist()):
            self.in_slot[at] = word
        self.known: dict[str, bytes] = {}  # ids as packed 32-bit numbers

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; strings that look like special tokens are ordinary text."""
        return self.encode_together([text])[0]

    def encode_together(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. New pre-tokens of all texts are looked up at once."""
        pieces = [pre_tokens(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := set().union(*pieces).difference(self.known):
            self._resolve(list(new))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), np.int32) for p in pieces]

    def encode_rows(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each row's text, none for null. Texts are encoded in groups of limited size."""
        parts, group, size = [np.zeros(0, np.int32)], [], 0
        for text in texts:
            group.append(text.as_py() or "")
            size += len(group[-1])
            if size >= TOGETHER:
                parts += self.encode_together(group)
                group, size = [], 0
        parts += self.encode_together(group)
        ends = np.cumsum([len(part) for part in parts])  # the first part is empty
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts)))

    def _resolve(self, pieces: list[str]) -> None:
        as_bytes = [p.encode() for p in pieces]
        slots = self.slot(np.array([xxhash.xxh64_intdigest(b) for b in as_bytes], np.uint64))
        for piece, raw, at in zip(pieces, as_bytes, slots.tolist()):
            ids = [self.ranks[raw]] if at >= 0 and self.in_slot[at] == raw else self._merge(raw)
            self.known[piece] = struct.pack(f"{len(ids)}i", *ids)

    def _merge(self, raw: bytes) -> list[int]:
        """Merge neighbours while any pair is a token: lowest rank first, the leftmost of equal ones."""
        rank_of, n = self.ranks.get, len(raw)
        after, before = list(range(1, n + 1)), list(range(-1, n))  # a part runs from its start to after[start]
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(raw[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = after[i]
            if middle < 0 or middle >= n or after[middle] != end:
                continue  # one of the two parts has been merged otherwise
            after[i], after[middle] = end, -1
            before[end] = i
            if end < n and (rank := rank_of(raw[i : after[end]])) is not None:
                heapq.heappush(heap, (rank, i, after[end]))
            if i and (rank := rank_of(raw[before[i] : end])) is not None:
                heapq.heappush(heap, (rank, before[i], end))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[raw[i : after[i]]])
            i = after[i]
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def decode_rows(self, rows: pa.ListArray) -> pa.Array:
        """The bytes of each row of ids; the tokens of all rows are put one after the other and cut where rows end."""
        found = self.by_rank.take(rows.flatten())
        if found.null_count:
            raise ValueError("ids outside the vocabulary")
        if not len(found):
            return pa.array([b""] * len(rows), pa.binary())
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_pylist()])
        cuts = np.frombuffer(found.buffers()[1], np.int32)[ends]
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(cuts), found.buffers()[2]])


@lru_cache(maxsize=2)
def coder(ranks: bytes) -> ByteBPE:
    """One coder per worker process and rank file, so that what it remembers serves all its tasks."""
    return ByteBPE(ranks)


def encode(text: Column, ranks: bytes) -> Column:
    """array<int>: the token ids of each text; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        return coder(ranks).encode_rows(texts)

    return ids_of(text)


def encode_and_decode(text: Column, ranks: bytes) -> Column:
    """struct<ids: array<int>, decoded: binary>: the ids as `encode` gives them and the bytes that they stand for.

    One Python worker does both, so checking a corpus for losses needs no more memory than encoding it.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = coder(ranks).encode_rows(texts)
        return pa.StructArray.from_arrays([ids, coder(ranks).decode_rows(ids)], ["ids", "decoded"])

    return round_trip(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """binary: the bytes that the ids stand for; none for null. Ids outside the vocabulary are an error."""

    @F.arrow_udf("binary")
    def bytes_of(rows: pa.Array) -> pa.Array:
        return coder(ranks).decode_rows(rows)

    # Without a step of Spark's own between them, Spark runs `encode` once for its ids and again inside `decode`.
    return bytes_of(F.coalesce(ids, F.array().cast("array<int>")))
