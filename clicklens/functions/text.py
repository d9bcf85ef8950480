"""Text helpers: tokenising, markup cleanup and code-point sanitising.

HTML entity decoding has no Spark built-in, so it is the one Python-evaluated
helper: an Arrow-batched pandas function over the HTML 4 entity table of the
standard library.
"""

from __future__ import annotations

import html.entities
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Space and tab separate words; newlines separate lines.
WORD_SEPARATORS = r"[ \t\n]+"
# Code points dropped by the sanitiser: C0 controls except tab, LF and CR;
# the non-characters U+FDD0-U+FDEF, U+FFFE and U+FFFF.
FORBIDDEN_CODE_POINTS = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x{FDD0}-\\x{FDEF}\\x{FFFE}\\x{FFFF}]"

_ENTITY = re.compile(r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);")
_HTML4 = html.entities.name2codepoint


def _decode_entity(m: re.Match) -> str:
    body = m.group(1)
    try:
        if body[0] == "#":
            cp = int(body[2:], 16) if body[1] in "xX" else int(body[1:])
            return chr(cp) if 0 < cp <= 0x10FFFF and not 0xD800 <= cp <= 0xDFFF else m.group(0)
        return chr(_HTML4[body]) if body in _HTML4 else m.group(0)
    except (ValueError, OverflowError):
        return m.group(0)


def decode_html4(text: str | None) -> str | None:
    """Decode HTML 4 named and numeric character entities once; unknown
    entities, halves of surrogate pairs and entities without their semicolon
    stay as they are."""
    if text is None or "&" not in text:
        return text
    return _ENTITY.sub(_decode_entity, text)


@F.pandas_udf(T.StringType())
def decode_html4_udf(s: pd.Series) -> pd.Series:
    return s.map(decode_html4)


def with_decoded_entities(df: DataFrame, col: str) -> DataFrame:
    """Replace ``col`` by its entity-decoded text, in one pass."""
    return df.withColumn(col, decode_html4_udf(F.col(col)))


def words(text: Column) -> Column:
    """Tokens of a text split at spaces, tabs and newlines; empty ones dropped."""
    return F.array_remove(F.split(text, WORD_SEPARATORS), "")


def sanitize(text: Column) -> Column:
    return F.regexp_replace(text, FORBIDDEN_CODE_POINTS, "")


def ascii_letter_words(text: Column) -> Column:
    """Apostrophes deleted, everything but a-z turned to spaces, then split."""
    letters = F.regexp_replace(F.regexp_replace(text, "'", ""), "[^a-z]", " ")
    return F.array_remove(F.split(letters, " +"), "")
