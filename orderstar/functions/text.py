"""Text cleaning: white-space trimming, empty-to-NULL and Unicode NFC.

Spark's one-argument ``trim`` removes only U+0020. Trimming any Unicode
white space uses ``btrim`` with the full set of White_Space characters,
which runs in generated code without a regular expression.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, StringType, TimestampNTZType, TimestampType

# The Unicode White_Space characters: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression character class (Java and RE2 syntax).
WHITE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tab included)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs are kept)."""
    return F.trim(_col(c))


def clean_key(c: Column | str) -> Column:
    """NULL and '' become NULL; other values lose edge white space.

    An all-blank value therefore becomes '' and stays distinct from NULL.
    """
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(
        strip_white_space(c)
    )


def comparable(c: Column, kind: DataType) -> Column:
    """A value as text that is equal exactly when the value means the same.

    Edge spaces of text, the time of day of dates and decimals beyond cents
    do not count, and an unknown flag is false.
    """
    if isinstance(kind, StringType):
        return trim_spaces(c)
    if isinstance(kind, (DateType, TimestampType, TimestampNTZType)):
        return F.to_date(c).cast("string")
    if isinstance(kind, DecimalType):
        return c.cast("decimal(12,2)").cast("string")
    if isinstance(kind, BooleanType):
        return F.coalesce(c, F.lit(False)).cast("int").cast("string")
    return c.cast("string")


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition, in Arrow batches. Spark has no built-in."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalize_text(c: Column | str) -> Column:
    """NFC, then edge white space removed, then '' to NULL."""
    return F.nullif(strip_white_space(nfc(_col(c))), F.lit(""))
