"""Secrets in texts: known forms, and strings that are news to a compressor.

Passwords, keys and tokens are random, so they do not compress. A string near a
word such as "password" or "bearer" is measured by the bytes that it adds to
the zstandard frame of the text around it. The compressor starts from a
dictionary of the corpus's own identifiers: a path or a function name costs
little more than references to it, a random string costs its full length.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.session import Staging

#: Forms that are always reported, in the order of their names in results: pattern, the group that must be long enough, its least length.
FORMS = {
    "assign": (re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),  # the whole run, as with any shorter least length
}
NOVEL = "novel"
KINDS = [*FORMS, NOVEL]

#: Words that announce a secret.
SENSITIVE = (
    "password", "passwd", "passphrase", "pwd", "secret", "token", "api key", "api_key", "apikey", "api-key", "access key", "access_key",
    "private key", "private_key", "credential", "authorization", "bearer", "signature",
)
_SENSITIVE = re.compile("|".join(map(re.escape, SENSITIVE)), re.ASCII | re.IGNORECASE)
_STRING_START = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}=*")
_IDENTIFIER = re.compile(r"(?<![\w+/=.-])[A-Za-z_]{5,40}(?![\w+/=-])")

#: Characters between a sensitive word and a candidate at most, and of the text on either side that it is compared with.
REACH, SURROUNDINGS = 40, 200
#: Bytes that any new string adds, and what a random one adds beside them for each of its characters at least. Words and
#: paths add less, as parts of them are known.
NEW_STRING_BYTES, NOVELTY = 3, 0.8
DICTIONARY_BYTES = 2**16

_SPANS = "array<struct<kind: string, start: int, end: int, novelty: double>>"


def identifier_dictionary(docs: DataFrame, text_col: str = "text") -> bytes:
    """The identifiers that most documents have, the most frequent last, where references to them are shortest.

    All documents are counted; only words that fit into DICTIONARY_BYTES leave Spark.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                found.update(set(_IDENTIFIER.findall(text.as_py() or "")))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    words = docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Steps of a twelfth of a doubling: few enough to add up here, and fine enough to fill the dictionary.
    words = Staging(docs.sparkSession).write(words.withColumn("step", F.floor(12 * F.log2("n"))))
    steps = words.groupBy("step").agg(F.sum(F.length("word") + 1).alias("bytes")).orderBy(F.desc("step")).collect()
    fitting = [r["step"] for r, total in zip(steps, accumulate(r["bytes"] for r in steps)) if total <= DICTIONARY_BYTES]
    most = words.where(F.col("step") >= min(fitting)).orderBy("n", "word").collect() if fitting else []
    listed = "\n".join([r["word"] for r in most] + list(SENSITIVE))
    return listed.encode()[-DICTIONARY_BYTES:]


class _Novelty:
    def __init__(self, dictionary: bytes):
        known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        # The fast strategy with a target length keeps what it finds nowhere byte for byte, so new characters cost one byte each.
        matching = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=4, hash_log=17, window_log=17, write_content_size=False,
        )
        self.frame = zstandard.ZstdCompressor(dict_data=known, compression_params=matching)

    def of(self, text: str, start: int, end: int) -> float:
        """Bytes that text[start:end] adds to its surroundings for each character. Copies of it nearby do not make it known."""
        string = text[start:end]
        before = text[max(0, start - SURROUNDINGS) : start].replace(string, "")
        after = text[end : end + SURROUNDINGS].replace(string, "")
        size = lambda said: len(self.frame.compress(said.encode()))
        return (size(before + string + after) - size(before + after) - NEW_STRING_BYTES) / (end - start)


def _known_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end)"""
    return sorted(
        (m.start(), kind, m.end())
        for kind, (pattern, group, least) in enumerate(FORMS.values()) for m in pattern.finditer(text) if len(m[group]) >= least
    )


def _candidates(text: str) -> list[tuple[int, int]]:
    """Strings with digits that begin shortly after a sensitive word, on the same line."""
    found = set()
    for word in _SENSITIVE.finditer(text):
        line_end = text.find("\n", word.end(), word.end() + REACH)
        stop = line_end if line_end >= 0 else word.end() + REACH
        # The search ends early, the match does not: a long string counts whole.
        near = _STRING_START.finditer(text, word.end(), stop)
        found.update(m.span() for m in (_CANDIDATE.match(text, n.start()) for n in near) if m)
    return sorted(found)


def secrets(text: Column, dictionary: bytes) -> Column:
    """The secrets of a text by start and kind, ends exclusive, in characters: known forms and novel strings beside them.

    A null or empty text has none.
    """

    @F.arrow_udf(_SPANS)
    def found(texts: pa.Array) -> pa.Array:
        novelty, out = _Novelty(dictionary), []
        for text in texts:
            text = text.as_py() or ""
            spans = _known_forms(text)
            starts, reach = [s for s, _, _ in spans], list(accumulate((end for *_, end in spans), max))
            for start, end in _candidates(text):
                before = bisect_left(starts, end)
                if not (before and reach[before - 1] > start) and novelty.of(text, start, end) >= NOVELTY:
                    spans.append((start, KINDS.index(NOVEL), end))
            out.append([{"kind": KINDS[k], "start": s, "end": e, "novelty": novelty.of(text, s, e)} for s, k, e in sorted(spans)])
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("novelty", pa.float64())])))

    return found(text)
