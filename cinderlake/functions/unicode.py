"""Unicode normalisation, the one text rule Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


@pandas_udf("string")
def nfc(s: pd.Series) -> pd.Series:
    """NFC form of each string (Arrow-batched; NULL stays NULL)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


__all__ = ["nfc", "Column"]
