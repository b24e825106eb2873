"""Fill-in-the-middle examples: a document cut in three and put in another order.

A model that reads prefix and suffix first learns to write what lies between.
Texts are cut into units, by default code points. Each row has its own pattern
with counted, possessive groups of units, so that one match captures prefix,
middle and suffix; possessive groups never step back, however long the text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHARACTER = "(?s:.)"
_BLOCK = 1000


def count_units(text: Column, unit: str = CHARACTER) -> Column:
    """How many matches of ``unit`` lie end to end in ``text``.

    Counting collects its matches in a list, so whole blocks of units are
    counted first and then only the units of the unfinished one.
    """
    block = f"(?:{unit}){{{_BLOCK}}}+"
    return F.regexp_count(text, F.lit(block)) * _BLOCK + F.regexp_count(F.regexp_replace(text, rf"\A(?:{block})*+", ""), F.lit(unit))


def _order(form: str, marks: tuple[str, str, str]) -> list[tuple[str, int]]:
    """Each mark with the number of the part after it (1 prefix, 2 middle, 3 suffix)."""
    prefix, suffix, middle = marks
    return [(suffix, 3), (prefix, 1), (middle, 2)] if form == "spm" else [(prefix, 1), (suffix, 3), (middle, 2)]


def _check(marks: tuple[str, str, str]) -> None:
    """Refuse marks that overlap: one could then be found where it was not put."""
    for i, a in enumerate(marks):
        for j, b in enumerate(marks):
            if not b or any(b.startswith(a[k:]) or a.startswith(b, k) for k in range(i == j, len(a))):
                raise ValueError(f"marks must not overlap: {a!r}, {b!r}")


def rearrange(
    docs: DataFrame, seed: str = "1", rate: int = 90, suffix_first: int = 20, marks: tuple[str, str, str] = ("<P>", "<S>", "<M>"),
    unit: str = CHARACTER, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document: id, n, form, prefix_units, middle_units and output.

    ``marks`` stand before prefix, suffix and middle. ``rate`` percent of the
    documents are rearranged, ``suffix_first`` percent of these as suffix,
    prefix, middle (form spm), the others as prefix, suffix, middle (psm). The
    rest, empty texts and texts that hold a mark stay as they are (plain, with
    null unit counts). Null texts count as empty.

    All choices follow from ``seed`` and the id, so a repeated run gives the
    same examples, and rows that share an id (or have none) share the draw.
    ``unit`` is a regular expression that must match everywhere, each match
    beginning where the last one ended. It has no capturing groups and never
    matches nothing.
    """
    _check(marks)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = (text == "") | (draw[2] % 100 >= rate)
    for mark in marks:
        plain = plain | text.contains(mark)
    rows = docs.select(
        F.col(id_col), text.alias("_text"), count_units(text, unit).cast("long").alias("n"), draw[0].alias("_cut1"), draw[1].alias("_cut2"),
        F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
    )
    cuts = [F.col(c) % (F.col("n") + 1) for c in ("_cut1", "_cut2")]
    moved = F.col("form") != "plain"
    rows = rows.select(
        id_col, "_text", "n", "form", F.when(moved, F.least(*cuts)).alias("prefix_units"), F.when(moved, F.greatest(*cuts) - F.least(*cuts)).alias("middle_units"),
    )
    group = [F.concat(F.lit(f"((?:{unit}){{"), F.col(c), F.lit("}+)")) for c in ("prefix_units", "middle_units")]
    pattern = F.concat(F.lit(r"\A"), *group, F.lit("((?s:.*+))"))
    output = F.col("_text")
    for form in ("psm", "spm"):
        order = "".join(re.sub(r"([\\$])", r"\\\1", mark) + f"${i}" for mark, i in _order(form, marks))
        output = F.when(F.col("form") == form, F.regexp_replace("_text", pattern, F.lit(order))).otherwise(output)
    return rows.select(id_col, "n", "form", "prefix_units", "middle_units", output.alias("output"))


def restore(output: Column, form: Column, marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> Column:
    """The text that ``rearrange`` made ``output`` from."""
    text = output
    for name in ("psm", "spm"):
        order = _order(name, marks)
        pattern = r"(?s)\A" + "".join(re.escape(mark) + ("(.*+)" if i == 2 else "(.*?)") for mark, i in order)
        place = {part: k + 1 for k, (_, part) in enumerate(order)}
        text = F.when(form == name, F.regexp_replace(output, pattern, f"${place[1]}${place[2]}${place[3]}")).otherwise(text)
    return text
