"""Plain forms of text in any language, for which Spark has no function: each is a small Arrow-batched helper."""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = regex.compile(r"\p{M}+")
SPACE = regex.compile(r"\p{White_Space}+")
LETTERS = regex.compile(r"\p{L}+")


def without_accents(text: str) -> str:
    """Lower case, and no combining marks after canonical decomposition: 'São' is 'sao'."""
    return MARK.sub("", unicodedata.normalize("NFD", text.lower()))


def name_key(text: str) -> str:
    """A name without case, accents, outer spaces and differences between inner ones."""
    return SPACE.sub(" ", without_accents(text)).strip(" ")


@F.pandas_udf(T.StringType())
def name_keys(texts: pd.Series) -> pd.Series:
    """:func:`name_key` of a text column; NULL stays NULL."""
    return texts.map(name_key, na_action="ignore")


@F.pandas_udf(T.ArrayType(T.StringType()))
def distinct_words(texts: pd.Series) -> pd.Series:
    """The longest runs of letters in a text without case and accents, each once."""
    return texts.map(lambda t: sorted(set(LETTERS.findall(without_accents(t or "")))))
