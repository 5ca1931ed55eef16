"""Collocations: word groups that occur together far more often than their parts do apart.

A phrase scores by its worst cut in two: how often it occurs, squared, over the
product of how often both parts occur. Phrases grow word by word, best first.
A phrase never occurs more often than the words that it begins with, so counts
of prefixes bound the score of all that grows from them:

    score of (x y ...)  <=  occurrences of (x y) / occurrences of x

Only prefixes whose bound reaches a threshold are grown, together with what
surrounds the pairs at or above it, which may prove to be pieces of a longer
phrase. Where a language then has too few phrases at or above its threshold,
the threshold falls and the frontier grows. Once there are enough, no phrase
outside the frontier can change the result.

Every step counts over all texts. Tasks count before they shuffle, and know the
frontier from Bloom filters: their size is bounded, and what passes by mistake
is counted in full and judged like the rest.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.session import Staging

#: Bits of a filter for each phrase in it, and at most.
BITS_PER_PHRASE, MAX_BITS = 16, 2**26
#: Bytes of a text that are split into words at a time, and words that a task numbers before it counts their phrases.
BLOCK_BYTES, WORDS_HELD = 2**20, 2**21

_ENDS = b".,;:!?\n\x0b\x0c\r"
_ONE_END = bytes.maketrans(_ENDS, b"." * len(_ENDS))
_GAP = re.compile(rb"[ \t]")
#: How far a phrase is of interest: it may be part of others; it is grown; its surroundings are counted too.
KNOWN, GROWN, CONTESTED = 1, 2, 3


def _blocks(text: bytes) -> Iterator[bytes]:
    """A text in parts of about BLOCK_BYTES, cut between words."""
    start = 0
    while len(text) - start > BLOCK_BYTES and (gap := _GAP.search(text, start + BLOCK_BYTES)):
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


class _Filter:
    """Which phrases of a language are of interest, one Bloom filter of two probes for each level."""

    def __init__(self, frontier: DataFrame):
        self.bits = 2**10
        rows = frontier.count()
        while self.bits < min(rows * BITS_PER_PHRASE, MAX_BITS):
            self.bits *= 2
        hashed = F.xxhash64("lang", "phrase")
        probes = F.array(hashed, F.shiftrightunsigned(hashed, 32))
        slots = (
            frontier.select(F.explode(F.sequence(F.lit(1), "level")).alias("level"), probes.alias("probes"))
            .select("level", F.explode("probes").alias("probe")).select("level", F.col("probe").bitwiseAND(self.bits - 1).alias("bit"))
            .groupBy("level", F.shiftright("bit", 3).alias("slot")).agg(F.bit_or(F.expr("1 << int(bit & 7)")).alias("byte"))
        ).toArrow()
        self.levels = np.zeros((CONTESTED + 1, self.bits // 8), np.uint8)
        self.levels[slots["level"].to_numpy(), slots["slot"].to_numpy()] = slots["byte"].to_numpy()

    def level(self, lang: str, phrases: pa.Array) -> np.ndarray:
        """The level of each phrase, or a higher one by mistake."""
        seed = xxhash.xxh64_intdigest(lang.encode(), 42)
        hashes = np.fromiter((xxhash.xxh64_intdigest(p, seed) for p in phrases.to_pylist()), np.uint64, len(phrases))
        found = np.zeros(len(phrases), np.int8)
        bits = [(hashes & np.uint64(self.bits - 1)).astype(np.int64), (hashes >> np.uint64(32) & np.uint64(self.bits - 1)).astype(np.int64)]
        for level in (KNOWN, GROWN, CONTESTED):
            held = np.ones(len(phrases), bool)
            for bit in bits:
                held &= (self.levels[level, bit >> 3] >> (bit & 7) & 1).astype(bool)
            found[held] = level
        return found


class _Sequences:
    """Words of a language by number, with 0 between pieces."""

    def __init__(self):
        self.numbers, self.parts, self.words = defaultdict(count().__next__), [], 0
        self.numbers[b"."]

    def add(self, said: list[bytes]) -> None:
        self.parts += [np.fromiter(map(self.numbers.__getitem__, said), np.int64, len(said)), np.zeros(1, np.int64)]
        self.words += len(said) + 1


def _joined(words: pa.Array, columns: list[np.ndarray]) -> pa.Array:
    parts = [words.take(pa.array(c)) for c in columns]
    return parts[0] if len(parts) == 1 else pc.binary_join_element_wise(*parts, b" ")


def _count(lang: str, ids: np.ndarray, words: pa.Array, size: int, frontier: _Filter | None) -> tuple[pa.Array, np.ndarray]:
    """Phrases of `size` words in a sequence of word numbers, 0 between pieces, and how often each occurs."""
    columns, parts = [np.arange(len(words))], ids
    for width in range(2, size + 1):
        if width == size:  # the longest are counted only where the frontier asks for them
            level = frontier.level(lang, _joined(words, columns))
            level[0] = 0
            left, right = level[parts[:-1]], level[parts[1:]]
            inside = (left >= GROWN) & (right >= KNOWN) | (right >= CONTESTED) & (left >= KNOWN)
        else:
            inside = (parts[:-1] > 0) & (parts[1:] > 0)
        keys = np.where(inside, parts[:-1] * len(words) + ids[width - 1 :], 0)
        distinct, parts = np.unique(np.append(keys, 0), return_inverse=True)
        parts = parts[:-1]
        columns = [c[distinct // len(words)] for c in columns] + [distinct % len(words)]
    counts = np.bincount(parts, minlength=len(columns[0]))
    found = np.flatnonzero(counts[1:]) + 1
    return _joined(words, [c[found] for c in columns]), counts[found]


def count_phrases(texts: DataFrame, size: int, frontier: DataFrame | None = None) -> DataFrame:
    """(lang, phrase, n): how often phrases of `size` words occur in `texts` (lang, text).

    Of phrases of several words only those are counted that `frontier` (lang,
    phrase, level), which holds phrases of one word less, asks for.
    """
    known = _Filter(frontier) if frontier else None

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(_Sequences)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                tail = []
                for block in _blocks(text.as_py() or b""):
                    said = tail + block.lower().translate(_ONE_END).replace(b".", b" . ").split()
                    tail = said[len(said) - size + 1 :]  # phrases that reach into the next block
                    held[lang].add(said)
                    if sum(s.words for s in held.values()) >= WORDS_HELD:
                        yield from counts(held)
                        held.clear()
        yield from counts(held)

    def counts(held: dict[str, _Sequences]) -> Iterator[pa.RecordBatch]:
        for lang, said in held.items():
            found, n = _count(lang, np.concatenate(said.parts), pa.array(said.numbers, pa.binary()), size, known)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), found.view(pa.string()), pa.array(n, pa.int64())], ["lang", "phrase", "n"]
            )

    counted = texts.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(tally, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _millionths(*factors: str, over: tuple[str, ...]) -> Column:
    """1000000 times a product over another one, rounded down; exact beyond 64 bits."""
    product = lambda names: " * ".join(f"CAST({name} AS DECIMAL(15, 0))" for name in names)
    return F.expr(f"1000000 * {product(factors)} DIV ({product(over)})")


def _scored(phrases: DataFrame, shorter: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score): each phrase by its lowest-scoring cut, the first of equal ones."""
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.posexplode(F.slice(words, 1, F.size(words) - 1))).select(
        "lang", "phrase", "a", (F.col("pos") + 1).alias("k"),
        F.array_join(F.slice(words, 1, F.col("pos") + 1), " ").alias("head"),
        F.array_join(F.slice(words, F.col("pos") + 2, F.size(words)), " ").alias("tail"),
    )
    part = lambda name, n: shorter.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    known = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
    worst = F.min(F.struct(_millionths("a", "a", over=("l", "r")).alias("score"), "k", "l", "r"))
    return known.groupBy("lang", "phrase", "a").agg(worst.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _best(phrases: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def collocations(
    docs: DataFrame, min_count: int = 10, top: int = 2000, covered_percent: int = 50, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The `top` phrases of two and three words of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase occurs `a` times, its parts at the worst cut `l` and `r` times,
    among `n` words of the language; the score is a * a / (l * r) in
    millionths. Words are split at spaces and tabs, A-Z in lower case, and
    phrases do not reach over punctuation or line ends. Only phrases that occur
    `min_count` times count, and pairs are left out where a longer such phrase
    accounts for `covered_percent` of their occurrences.

    Equal scores go by more occurrences, then by phrase. A null language is
    `und`, a null text is empty, a repeated row counts again, and a language
    without phrases, as in an empty table, gives no rows.
    """
    staging = Staging(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    often = F.col("n") >= min_count
    vocabulary = staging.write(count_phrases(texts, 1))
    words = vocabulary.where(often)
    pairs = staging.write(count_phrases(texts, 2, words.withColumn("level", F.lit(CONTESTED))).where(often))
    scored = staging.write(_scored(pairs, words).withColumn("bound", _millionths("a", over=("l",))))

    settled, frontier_size = None, 2 * top
    while True:
        reach = _best(scored, frontier_size).groupBy("lang").agg(F.min("score").alias("score"), F.count("*").alias("n"))
        threshold = reach.select("lang", F.when(F.col("n") == frontier_size, F.col("score")).otherwise(0).alias("threshold"))
        reaches = F.col("score") >= F.col("threshold")
        level = F.when(reaches, CONTESTED).when(F.col("bound") >= F.col("threshold"), GROWN).otherwise(KNOWN)
        judged = staging.write(scored.join(threshold, "lang").withColumn("level", level))
        longer = staging.write(count_phrases(texts, 3, judged.select("lang", "phrase", "level")).where(often))
        inner = F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
        around = longer.select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longest"))
        alone = judged.where(reaches).join(around, ["lang", "phrase"], "left").where(
            F.coalesce(100 * F.col("longest") < covered_percent * F.col("a"), F.lit(True))
        )
        grown = _scored(longer, words.unionByName(pairs)).join(threshold, "lang").where(reaches)
        columns = ["lang", "phrase", "a", "l", "r", "score", "threshold"]
        found = staging.write(_best(alone.select(columns).unionByName(grown.select(columns)), top))
        done = found.groupBy("lang").agg(F.count("*").alias("n"), F.min("threshold").alias("threshold"))
        enough = done.where((F.col("n") == top) | (F.col("threshold") == 0)).select("lang")
        now = found.join(enough, "lang", "left_semi")
        settled = now if settled is None else settled.unionByName(now)
        scored = scored.join(enough, "lang", "left_anti")
        if scored.isEmpty():
            break
        texts = texts.join(scored.select("lang").distinct(), "lang", "left_semi")
        frontier_size *= 4
    sizes = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    return settled.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
