"""Change-detection hashes over canonical text values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for NULL inside a hashed value list, and the separator
# placed between values (not escaped inside values).
NULL_TOKEN = "<NULL>"
SEPARATOR = "||"


def sha256_text(c: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the UTF-8 text of ``c``."""
    return F.sha2(c.cast("string"), 256)


def row_hash(canonical: Sequence[Column], separator: str = SEPARATOR) -> Column:
    """SHA-256 of canonical values joined by ``separator``.

    The values must already carry their NULL token: ``concat_ws`` skips NULLs.
    """
    return F.sha2(F.concat_ws(separator, *canonical), 256)
