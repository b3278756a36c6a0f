"""Unicode composition (NFC), which Spark SQL has no built-in for.

Only values with a non-ASCII character go to Python; pure ASCII text is in NFC
already.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _nfc_udf(values: pd.Series) -> pd.Series:
    return values.map(
        lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v
    )


def nfc(value: Column) -> Column:
    """NFC form of a string column."""
    # Spark calls the function for every row, so other rows hand it a null
    return F.coalesce(_nfc_udf(F.when(value.rlike(r"[^\x00-\x7F]"), value)), value)
