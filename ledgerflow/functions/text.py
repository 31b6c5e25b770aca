"""Text functions over columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_terms(text: Column, term: str | None, prefix: str | None) -> tuple[Column, Column]:
    """``(tagged, matches)``: ``prefix`` inserted before every literal,
    case-sensitive, non-overlapping occurrence of ``term`` scanning left to
    right, and the number of insertions.  A null or empty text, term or
    prefix leaves the text unchanged with 0 matches (a null text stays null).
    """
    if not term or not prefix:
        return text, F.lit(0)
    tagged = F.replace(text, F.lit(term), F.lit(prefix + term))
    removed = F.length(text) - F.length(F.replace(text, F.lit(term), F.lit("")))
    matches = (removed / F.lit(len(term))).cast("int")
    guard = text.isNull() | (F.length(text) == 0)
    return (F.when(guard, text).otherwise(tagged),
            F.when(guard, F.lit(0)).otherwise(matches))
