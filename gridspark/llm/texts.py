"""Column expressions and row keys shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space and the control characters from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character, accented capitals included, stays."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def without_white_space(text: Column) -> Column:
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def row_key(doc_id: Column, text: Column) -> Column:
    """A key of a document's row that tells rows apart even where ids are null or shared by different texts."""
    return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("text"))
