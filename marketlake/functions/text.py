"""Unicode forms of text, which Spark's own functions do not offer."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def lower_composed(texts: pd.Series) -> pd.Series:
    """Lower case in composed form (NFC), so that equal-looking text is equal; null stays null."""
    return texts.map(lambda t: t.lower() if t.isascii() else unicodedata.normalize("NFC", unicodedata.normalize("NFC", t).lower()),
                     na_action="ignore")


@F.pandas_udf(StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Text without its combining marks, after canonical decomposition; null stays null."""
    def bare(text: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return texts.map(lambda t: t if t.isascii() else bare(t), na_action="ignore")
