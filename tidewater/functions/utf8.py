"""UTF-8 decoding of binary record keys, values and payloads.

``make_valid_utf8`` replaces each maximal ill-formed subsequence with one
U+FFFD, the Unicode "substitution of maximal subparts" practice, which is what
a standard string deserializer does.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(raw: str | Column) -> Column:
    """Binary to string, invalid sequences replaced; null stays null."""
    return F.make_valid_utf8(_col(raw).cast("string"))


def is_valid_utf8(raw: str | Column) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(raw).cast("string"))


@pandas_udf(IntegerType())
def _first_bad_byte(values: pd.Series) -> pd.Series:
    def bad_at(v):
        if v is None:
            return None
        try:
            bytes(v).decode("utf-8")
        except UnicodeDecodeError as err:
            return err.start
        return None

    return values.map(bad_at).astype("Int32")


def first_bad_utf8_byte(raw: str | Column) -> Column:
    """0-based index of the first byte of the first ill-formed subsequence
    (the lead byte for a truncated sequence); null for valid or null input.

    The Python helper only runs on rows Spark already found invalid.
    """
    r = _col(raw)
    return F.when(~is_valid_utf8(r), _first_bad_byte(r))
