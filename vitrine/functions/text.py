"""Text normalisation for merging spelling variants.

Spark has no Unicode normalisation function, so NFC runs in a vectorised
pandas UDF. Jobs apply it to the distinct values of a column (names, types),
never to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _nfc_fold(values: pd.Series) -> pd.Series:
    return values.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()).lower(),
        na_action="ignore")


def normalised_text(col: str | Column) -> Column:
    """Trimmed, NFC-normalised, lower-case text; null stays null."""
    return _nfc_fold(F.col(col) if isinstance(col, str) else col)
