"""Text keys for matching names and titles across spellings.

Spark has no Unicode normalization or full case folding, so the key is one
small vectorized pandas UDF (Arrow batches, no per-row serialization): NFKC
form, case folding, optional removal of double quotes, every run of white
space made one space, and trimmed. Everything around it stays in the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def text_key_value(value: str | None, drop_quotes: bool = False) -> str | None:
    """The key of one string; the reference for the column version."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFKC", value).casefold()
    if drop_quotes:
        folded = folded.replace('"', "")
    return " ".join(folded.split())


@F.pandas_udf(StringType())
def _key(values: pd.Series) -> pd.Series:
    return values.map(text_key_value, na_action="ignore")


@F.pandas_udf(StringType())
def _key_without_quotes(values: pd.Series) -> pd.Series:
    return values.map(lambda v: text_key_value(v, drop_quotes=True), na_action="ignore")


def text_key(c, drop_quotes: bool = False) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return _key_without_quotes(c) if drop_quotes else _key(c)
