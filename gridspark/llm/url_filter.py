"""URL allow and block lists: a blocked Bloom filter in front of an exact hash join.

A rule names a host and the start of a path. It fits the host itself and all
its subdomains. Each URL yields the few (host suffix, path start) pairs that a
rule could have; the Bloom filter passes the pairs that may be listed, and a
hash join with the list removes its false positives.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.texts import lower_ascii

#: Words of 32 bits in a block; a key sets one bit in each word of its block.
WORDS = 8
#: The filter never has more blocks, whatever the length of the list: 65,536 x 8 words is 2 MB to broadcast.
MAX_BLOCKS = 1 << 16
#: Lists up to this length (10 MB or so) are sent whole to where the URLs are; longer ones are met by a shuffle.
SENT_RULES = 100_000


def url_host(url: Column) -> Column:
    """From after the first '://' up to '/', '?', '#' or the end, A-Z in lower case; empty without '://'."""
    return lower_ascii(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host, up to '?', '#' or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("host", "path"), F.lit(blocks)).cast("int")


def _bits() -> list[Column]:
    """The key's bit in each word, from a hash independent of the one that picks the block."""
    bits = F.xxhash64(F.lit("bits"), "path", "host")
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(bits, 5 * w).bitwiseAND(31).cast("int"))
        for w in range(WORDS)
    ]


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row per used block of the filter over `keys` (host, path): its words with the bits of all its keys."""
    keyed = keys.select(_block(blocks).alias("block"), *[b.alias(f"w{w}") for w, b in enumerate(_bits())])
    return keyed.groupBy("block").agg(*[F.bit_or(f"w{w}").alias(f"w{w}") for w in range(WORDS)])


def maybe_listed(keys: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """The keys (host, path) that pass the filter: all listed ones, and few others."""
    probe = keys.select("*", _block(blocks).alias("block"), *[b.alias(f"b{w}") for w, b in enumerate(_bits())])
    passed = probe.join(F.broadcast(bloom), "block")  # MAX_BLOCKS rows at most
    for w in range(WORDS):
        passed = passed.where(F.col(f"w{w}").bitwiseAND(F.col(f"b{w}")) != 0)
    return passed.select(*keys.columns)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """`pages` with host, path, the rule that decides and its verdict.

    `rules` has host, path and verdict. Of the rules that fit a URL the
    longest wins (host and path together, then the longer host); of rules
    listed twice, the smallest verdict. A URL that no rule fits has a null
    rule and the verdict `default`; so has a null URL or one without '://',
    whose host and path are empty. Rules without a host are ignored; an empty
    list leaves every page at `default`. Columns of `pages` named host, path,
    rule or verdict are replaced.

    Each distinct host and path is judged once, so a page that repeats a
    million times costs one lookup, and joining the verdicts back is a plain
    equi-join that adaptive execution can split.
    """
    rules = (
        rules.select(lower_ascii(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .where(F.col("host") != "").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    )
    # Host names have 127 labels at most and listed paths are short, so the shapes of all rules are a small set.
    shapes = rules.groupBy(
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")
    ).agg(F.count(F.lit(1)).alias("rules")).collect()
    listed = sum(s["rules"] for s in shapes)
    blocks = min(MAX_BLOCKS, 1 << math.ceil(math.log2(1 + listed / 16)))
    located = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    located = located.na.fill("", ["host", "path"])
    if not shapes:
        return located.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    urls = located.select(F.col("host").alias("url_host"), F.col("path").alias("url_path")).distinct()
    fits = F.array(*[
        F.struct(
            F.substring_index("url_host", ".", -s["labels"]).alias("host"), F.substring("url_path", 1, s["chars"]).alias("path")
        ) for s in shapes
    ])
    keys = urls.select("url_host", "url_path", F.inline(F.array_distinct(fits)))
    hits = maybe_listed(keys, bloom_filter(rules, blocks), blocks).join(
        rules.hint("broadcast" if listed <= SENT_RULES else "shuffle_hash"), ["host", "path"]
    )
    longest = F.struct(F.length("host") + F.length("path"), F.length("host"))
    judged = hits.groupBy("url_host", "url_path").agg(
        F.max_by(F.struct(F.concat("host", "path").alias("rule"), "verdict"), longest).alias("won")
    )
    return located.join(
        judged, (located["host"] == judged["url_host"]) & (located["path"] == judged["url_path"]), "left"
    ).select(*[located[c] for c in located.columns], judged["won"]["rule"].alias("rule"), F.coalesce(judged["won"]["verdict"], F.lit(default)).alias("verdict"))
