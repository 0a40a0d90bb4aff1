"""Text cleaning as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the catalogue loader keeps besides Unicode letters, numbers and the space:
# . / [ ] : ( ) , ; { } - _ = + $ % *
KEPT_PUNCTUATION = "./[]:(),;{}-_=+$%*"

_DROP_PATTERN = "[^\\p{L}\\p{N} " + "".join("\\" + ch for ch in KEPT_PUNCTUATION) + "]"


def nullif_empty(col: Column) -> Column:
    """The empty string becomes NULL; everything else is unchanged."""
    return F.nullif(col, F.lit(""))


def is_blank(col: Column) -> Column:
    """NULL or the empty string, the loader's notion of a missing value."""
    return col.isNull() | (col == F.lit(""))


def blank_to(col: Column, fallback: Column) -> Column:
    return F.when(is_blank(col), fallback).otherwise(col)


def sanitize(col: Column) -> Column:
    """The catalogue loader's text cleaner.

    NULL or empty gives "". The two-character sequences ``/n`` and ``/r`` become
    spaces; characters outside letters, numbers, space and the kept punctuation
    are deleted (so real line breaks and tabs vanish); runs of spaces collapse
    and the ends are trimmed.
    """
    s = F.coalesce(col, F.lit(""))
    s = F.replace(F.replace(s, F.lit("/n"), F.lit(" ")), F.lit("/r"), F.lit(" "))
    s = F.regexp_replace(s, _DROP_PATTERN, "")
    s = F.regexp_replace(s, " {2,}", " ")
    return F.trim(s)


def readable(col: Column) -> Column:
    """``sanitize`` for people: line breaks and tabs become spaces, so words don't fuse, and addresses stay whole."""
    s = F.regexp_replace(F.coalesce(col, F.lit("")), "[\\t\\n\\r]", " ")
    return F.trim(F.regexp_replace(F.regexp_replace(s, _DROP_PATTERN, ""), " {2,}", " "))


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` removes only spaces)."""
    return F.regexp_replace(col, "^\\s+|\\s+$", "")
