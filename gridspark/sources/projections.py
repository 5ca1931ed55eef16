"""Ingest of landed season-projection documents.

Each landed row carries one JSON object of stat name to value. Values arrive
as numbers, quoted numbers, empty strings or null, so they are kept as text
(`map<string,string>`), numbers exactly as they were written. Only key
presence marks a real projection: some key starting with 'pts_'.

Parsing is a column expression that runs in the scan's task. A text that is
not one whole JSON object goes to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATS_TYPE = "map<string,string>"
PROJECTION_KEY = ["sleeper_id", "season"]


_STRING = r'"(?:[^"\\]|\\.)*+"'
#: From the end of the last match over whole strings and other signs up to a number outside strings.
_BARE_NUMBER = rf'\G((?:{_STRING}|[^"0-9-])*+)(-?[0-9][-+.0-9eE]*)'
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_one_object(document: Column) -> Column:
    """Whether a text is one valid JSON object and nothing else but white space.

    The JSON reader stops after the first value, so the text is read inside
    brackets and inside braces: whatever closes one of them early, or adds a
    second value, breaks the other.
    """
    listed = F.from_json(F.concat(F.lit("["), document, F.lit("]")), f"array<{STATS_TYPE}>", _STRICT)
    named = F.from_json(F.concat(F.lit('{"document":'), document, F.lit("}")), f"map<string,{STATS_TYPE}>", _STRICT)
    return F.coalesce((F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull() & named.isNotNull(), F.lit(False))


def parse_stats(document: Column) -> Column:
    """The stat map of a document, or null if the text is not one whole JSON object.

    The JSON reader would render numbers anew (1.50 as 1.5), so bare numbers
    are quoted before it sees them. Objects and lists inside the document come
    back as the reader writes them. Of repeated keys, the last counts.
    """
    # Read as it stands first: quoting must not make a misspelt number look like text.
    read = F.from_json(document, STATS_TYPE, _STRICT)
    quoted = F.from_json(F.regexp_replace(document, _BARE_NUMBER, '$1"$2"'), STATS_TYPE, _STRICT)
    stats = F.transform_values(quoted, lambda key, value: F.when(read[key].rlike(r"^[{\[]"), read[key]).otherwise(value))
    return F.when(_is_one_object(document), stats)


def _parsed(projections: DataFrame) -> DataFrame:
    return projections.withColumn("stats", parse_stats(F.col("stats_json")))


def is_real_projection(stats: F.Column) -> F.Column:
    """True when some key begins with the four characters 'pts_' (the underscore is literal)."""
    return F.coalesce(F.exists(F.map_keys(stats), lambda k: F.startswith(k, F.lit("pts_"))), F.lit(False))


def ingest_projections(projections: DataFrame) -> DataFrame:
    """One stat map per sleeper_id and season, with `is_real`.

    Landed copies share (sleeper_id, season) and are identical, so they are
    collapsed on the key before parsing; only object documents are kept.
    """
    unique = projections.dropDuplicates(PROJECTION_KEY)
    return (
        _parsed(unique)
        .where(F.col("stats").isNotNull())
        .select("sleeper_id", "season", "stats", is_real_projection(F.col("stats")).alias("is_real"))
    )


def projection_quarantine(projections: DataFrame) -> DataFrame:
    """Landed documents that are not JSON objects, with their text."""
    return (
        _parsed(projections)
        .where(F.col("stats").isNull())
        .select("sleeper_id", "season", "season_type", "stats_json", "fetched_at",
                F.lit("not_a_json_object").alias("reason"))
    )
