"""Name normalisation for matching players across sources.

The key is built from Spark string expressions so it runs inside whole-stage
codegen over any number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: the Unicode white space set plus the
# ASCII information separators U+001C..U+001F.
_WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x1C-\\x1F\\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# Generational suffixes the sources apply inconsistently, deleted in this order
# wherever they occur (so "Bo Sroka" loses " sr" and becomes "booka").
NAME_SUFFIXES = (" jr", " sr", " iii", " ii")


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware, unlike `trim`)."""
    return F.regexp_replace(col, f"^{_WHITESPACE_CLASS}+|{_WHITESPACE_CLASS}+$", "")


def name_key(col: Column) -> Column:
    """Matching key of a display name.

    In order: lower-case; strip outer white space; delete '.' and "'" (U+0027);
    turn '-' into a space; delete each suffix of NAME_SUFFIXES anywhere.
    Null stays null, so a missing name never matches.
    """
    key = strip_whitespace(F.lower(col))
    key = F.translate(key, ".'", "")
    key = F.translate(key, "-", " ")
    for suffix in NAME_SUFFIXES:
        key = F.replace(key, F.lit(suffix), F.lit(""))
    return key


def display_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space, null parts skipped, outer white space stripped."""
    return strip_whitespace(F.concat_ws(" ", first, last))
