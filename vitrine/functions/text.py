"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of Unicode white space (NBSP included) under Java's UNICODE_CHARACTER_CLASS.
WHITESPACE_RUN = r"(?U)\s+"


def collapse_ws(c: Column) -> Column:
    """Turn every white-space run into one space and trim the ends."""
    return F.trim(F.regexp_replace(c, WHITESPACE_RUN, " "))


def clean_text(c: Column) -> Column:
    """Collapse white space, trim, and map the empty string to NULL."""
    return F.nullif(collapse_ws(c), F.lit(""))


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space from both ends, leaving inner runs alone."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    """NULL, or nothing but white space."""
    return c.isNull() | (collapse_ws(c) == "")


def brand_key(c: Column) -> Column:
    """Comparison key for brand and seller names: lower case without white space or underscores."""
    return F.lower(F.regexp_replace(c, r"(?U)[\s_]+", ""))
