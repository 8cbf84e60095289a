"""Text normalisation used for matching names, codes and free text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_text(value: str | None) -> str | None:
    """Case-fold and strip accents: 'Éclat' -> 'eclat', 'Straße' -> 'strasse'."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return unicodedata.normalize("NFKC", bare.casefold())


def _fold_batch(texts: pd.Series) -> pd.Series:
    return texts.map(fold_text, na_action="ignore")


def folded(col: str | Column) -> Column:
    """``fold_text`` applied by an Arrow-batched pandas UDF."""
    return F.pandas_udf(_fold_batch, "string")(col)


def whole_word_pattern(term: str) -> str:
    """A Java regex matching ``term`` bounded by non-letters or the text ends."""
    import re
    return r"(?<!\p{L})" + re.escape(term) + r"(?!\p{L})"


def normalized_email(col: str | Column) -> Column:
    return F.lower(F.trim(col))


def normalized_plate(col: str | Column) -> Column:
    """Plate compared without spaces and hyphens, upper case."""
    return F.upper(F.regexp_replace(col, r"[\s\-]", ""))
