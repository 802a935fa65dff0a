"""Column expressions for tokenising text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters: ASCII letters, digits and underscore; any other run splits.
ASCII_NON_WORD = r"[^A-Za-z0-9_]+"
# Word characters: Unicode letters, combining marks, decimal digits and
# connector punctuation (Java regex classes).
UNICODE_NON_WORD = r"[^\p{L}\p{M}\p{Nd}\p{Pc}]+"
# Runs of white space, for id lists.
WHITESPACE = r"\s+"


def words(text: Column | str, non_word: str = ASCII_NON_WORD) -> Column:
    """Array of lower-cased words of ``text``, empty tokens dropped.

    The text is split first and the tokens lower-cased after, so case
    mapping can never turn a separator into a word character.
    """
    col = F.col(text) if isinstance(text, str) else text
    tokens = F.split(F.coalesce(col, F.lit("")), non_word)
    return F.filter(F.transform(tokens, lambda t: F.lower(t)), lambda t: t != F.lit(""))


def strip_whitespace(text: Column | str) -> Column:
    """``text`` without leading and trailing white space (any kind)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(col, r"^\s+|\s+$", "")
