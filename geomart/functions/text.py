"""Text keys for matching spellings of the same name.

Spark has no Unicode decomposition function, so the accent-folding key is a
vectorised pandas UDF (Arrow batches, no per-row serialisation). Jobs apply it
to the distinct raw values only, after an aggregate has collapsed repeats.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SPACES = re.compile(" +")


def strip_accents(value: str) -> str:
    """Unicode NFKD decomposition with the combining marks dropped."""
    decomposed = unicodedata.normalize("NFKD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def name_key(value: str) -> str:
    """Accent-free, lower-case, trimmed name with runs of spaces made one."""
    return _SPACES.sub(" ", strip_accents(value).lower().strip(" "))


@F.pandas_udf(StringType())
def _name_key_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else name_key(v))


@F.pandas_udf(StringType())
def _decomposed_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFKD", v))


def name_key_col(c: Column | str) -> Column:
    """Column version of :func:`name_key`; NULL stays NULL."""
    return _name_key_udf(F.col(c) if isinstance(c, str) else c)


def words_col(c: Column | str) -> Column:
    """The different words of a text without regard to case, accents and punctuation:
    runs of letters and digits after Unicode decomposition (NFKD). NULL has none."""
    plain = F.lower(F.regexp_replace(_decomposed_udf(F.col(c) if isinstance(c, str) else c), r"\p{M}+", ""))
    return F.array_distinct(F.coalesce(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.array().cast("array<string>")))
