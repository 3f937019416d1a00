"""Splitting rules for lines, tokens and delimited fields, and number text.

The rules follow Java's one-argument ``String.split``: trailing empty fields
are dropped, and an input with no separator at all is one field. Spark's
``split`` keeps trailing empty strings, so each rule strips the trailing
separators first. ``\\z`` anchors at the very end of the text; ``$`` would also
match before a final line break and so mistreat fields ending in ``\\r``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = "\r\n|\n|\r"


def text_lines(text: Column) -> Column:
    """Lines of a text, split at ``\\r\\n``, ``\\n`` or a lone ``\\r``.

    A final terminator starts no extra line, an empty text has no lines and
    interior empty lines are kept as ``''``.
    """
    body = F.regexp_replace(text, r"(\r\n|\n|\r)\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK, -1))


def space_tokens(line: Column) -> Column:
    """Tokens of a line split at every single space.

    Leading or doubled spaces give empty tokens, trailing spaces give none, an
    empty line is one empty token and a line of only spaces has no tokens.
    """
    stripped = F.regexp_replace(line, r" +\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def delimited_fields(line: Column, sep: str) -> Column:
    """Fields of a line split at every ``sep`` with trailing empty fields dropped.

    No quoting: quotes are ordinary characters. A line that is empty after the
    trailing separators are removed has no fields.
    """
    esc = "\\" + sep if sep in "\\^$.|?*+()[]{}" else sep
    stripped = F.regexp_replace(line, f"(?:{esc})+\\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, esc, -1))


def _roundtrip(candidates, value: Column) -> Column:
    return F.coalesce(*[F.when(c.cast("double") == value, c) for c in candidates])


def shortest_double_text(value: Column) -> Column:
    """A DOUBLE as the shortest decimal text that reads back as the same value.

    The layout is Java's: at least one digit after the point, and exponent
    form (``1.0E-4``) below 10^-3 or from 10^7 on. The JVM's own conversion is
    not always shortest before Java 19 (1e23 prints as ``9.999999999999999E22``),
    so the digits are found by trying ever more of them and keeping the first
    candidate that parses back exactly.
    """
    mag = F.abs(value)
    plain = [F.format_string(f"%.{k}f", value) for k in range(1, 21)]
    sci_raw = [F.format_string(f"%.{k}e", value) for k in range(1, 18)]
    sci = [
        F.concat(
            F.regexp_extract(s, r"^(-?[0-9]+\.[0-9]+)e", 1),
            F.lit("E"),
            F.regexp_extract(s, r"e([-+][0-9]+)$", 1).cast("int").cast("string"),
        )
        for s in sci_raw
    ]
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(value) | (mag == float("inf")), value.cast("string"))
        .when((mag == 0) | ((mag >= 1e-3) & (mag < 1e7)), _roundtrip(plain, value))
        .otherwise(_roundtrip(sci, value))
    )
