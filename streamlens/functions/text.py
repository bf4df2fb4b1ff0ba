"""Name normalisation.

Spark has no Unicode normalisation function, so NFC runs as an Arrow-batched
pandas UDF. Only text that is not plain ASCII can change under NFC, so the
UDF result is used only for such rows; trimming and upper-casing stay in
the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

NON_ASCII = r"[^\x00-\x7F]"


@pandas_udf(StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def nfc(col: Column | str) -> Column:
    """Unicode NFC form of the text; ASCII text passes through unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(NON_ASCII), _nfc(c)).otherwise(c)


def trim_white(col: Column | str) -> Column:
    """Remove leading and trailing white space, including tabs and breaks."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalize_upper(col: Column | str) -> Column:
    """NFC, trimmed, upper-cased: one spelling per party or company name."""
    return F.upper(trim_white(nfc(col)))


def normalize_lower(col: Column | str) -> Column:
    """NFC, trimmed, lower-cased."""
    return F.lower(trim_white(nfc(col)))


def is_blank(col: Column | str) -> Column:
    """True for NULL or text made only of white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (trim_white(c) == F.lit(""))
