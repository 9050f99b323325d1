"""Column expressions over free text: placeholder tokens, name normalisation and keyword matching."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsight.schemas import LEVEL_SENTINELS, NA_TOKENS, OTHERS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_na_token(c: Column | str, tokens: Iterable[str] = NA_TOKENS) -> Column:
    """True when the whole value is one of the missing-value tokens (case-sensitive)."""
    return _col(c).isin(list(tokens))


def null_na_tokens(c: Column | str, tokens: Iterable[str] = NA_TOKENS) -> Column:
    """The value, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def is_blank(c: Column | str) -> Column:
    """True for non-null text that is empty or only white space (Unicode white space included)."""
    return _col(c).rlike(r"(?U)^\s*$")


def fill_others(c: Column | str) -> Column:
    """Null becomes 'Others'; blanks and sentinels are kept."""
    return F.coalesce(_col(c), F.lit(OTHERS))


def normalize_sentinels(c: Column | str, tokens: Iterable[str] = LEVEL_SENTINELS) -> Column:
    """Placeholder values become 'Others'; matching is exact text."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(OTHERS)).otherwise(c)


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form; Spark SQL has no built-in normalizer, so this runs Arrow-batched."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def composed(c: Column | str) -> Column:
    """Long text in Unicode NFC form. Only texts with characters from U+0300 on can change, so no others leave the JVM."""
    c = _col(c)
    return F.coalesce(nfc(F.when(c.rlike(r"[^\x{0}-\x{2FF}]"), c)), c)


def normalize_name(c: Column | str) -> Column:
    """Unicode NFC, full lower case, trimmed, inner white-space runs collapsed to one space."""
    folded = F.lower(nfc(_col(c)))
    return F.regexp_replace(F.regexp_replace(folded, r"^\s+|\s+$", ""), r"\s+", " ")


def trim_white_space(c: Column | str) -> Column:
    """Text without leading and trailing white space, of any Unicode kind."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")


def contains_keyword(text: Column | str, keyword: Column | str) -> Column:
    """Case-insensitive substring test of a trimmed keyword; null text never matches."""
    return F.coalesce(F.lower(_col(text)).contains(F.lower(F.trim(_col(keyword)))), F.lit(False))


def code_points(c: Column | str) -> Column:
    """Number of Unicode code points of a text (Spark counts characters, not bytes)."""
    return F.char_length(_col(c))
