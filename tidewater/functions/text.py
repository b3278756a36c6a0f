"""Text expressions, all JVM-side so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.unicode import nfc


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split_tokens(value: str | Column) -> Column:
    """Tokens of a line split on U+0020 with Java ``String.split(" ")`` rules.

    Leading and inner empty pieces are tokens, trailing empty pieces are dropped,
    an empty line gives one empty token and a line of spaces gives none. Spark's
    own ``split`` keeps trailing empties, so trailing spaces are trimmed first
    (``rtrim`` removes U+0020 only). A null line gives a null array, which
    ``explode`` turns into no rows.
    """
    v = _col(value)
    return (
        F.when(v == F.lit(""), F.array(F.lit("")))
        .when(F.rtrim(v) == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(F.rtrim(v), " ", -1))
    )


def split_text_lines(text: str | Column) -> Column:
    """Split text at every newline, keeping every piece (a final '\\n' gives a
    final empty line). Null text gives a null array."""
    return F.split(_col(text), "\n", -1)


def split_line_breaks(text: str | Column) -> Column:
    """Lines of a text as a line reader sees them.

    Breaks are ``\\r\\n``, ``\\n`` or a lone ``\\r``. A break at the very end does
    not start another line, and empty text gives no lines.
    """
    t = _col(text)
    # Drop one trailing break, then split at every break; "" must give no lines.
    body = F.regexp_replace(t, r"(\r\n|\n|\r)\z", "")
    return F.when(t == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(body, r"\r\n|\n|\r", -1)
    )


def normalized_tokens(value: str | Column) -> Column:
    """Normalized words of a line.

    The line is split at runs of Unicode white space (the ``White_Space``
    property: tab, CR, LF, U+3000 and the rest), each piece is put in NFC and
    lower-cased with the locale-free full case mapping, leading and trailing
    punctuation (general category P) is stripped, and empty pieces are dropped.
    NFC never changes white space, so the line is composed once before the split.
    """
    composed = F.lower(nfc(_col(value)))
    pieces = F.split(composed, r"\p{IsWhite_Space}+", -1)
    stripped = F.transform(
        pieces, lambda p: F.regexp_replace(p, r"\A\p{P}+|\p{P}+\z", "")
    )
    return F.filter(stripped, lambda p: p != F.lit(""))


def utf8_byte_length(value: str | Column) -> Column:
    """Length in bytes of the UTF-8 encoding of a string (0 for null)."""
    return F.coalesce(F.octet_length(_col(value)), F.lit(0)).cast("bigint")
