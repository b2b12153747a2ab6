"""Parsers for the scraped listing fields, written as Column expressions.

Every parser takes cleaned text (see `text.clean_text`) and yields NULL for
values it cannot read, never an error, so one bad record cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import strip_ws

# A finite decimal number as Python's float() would read it (no nan/inf words).
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INF = float("inf")


def to_finite_double(s: Column, low: float = -INF, low_open: bool = True) -> Column:
    """A double for number-shaped text, NULL for anything else or an overflow to infinity.

    One CASE with the regex test once; the cast is cheap enough to repeat.
    """
    x = s.try_cast("double")
    above = (x > F.lit(low)) if low_open else (x >= F.lit(low))
    return F.when(s.rlike(NUMBER) & above & (x < F.lit(INF)), x)


def parse_price(clean: Column) -> Column:
    """'2,999' or '₹921' -> 2999.0 / 921.0; unreadable or <= 0 -> NULL."""
    return to_finite_double(F.trim(F.translate(clean, ",₹", "")), low=0.0)


def parse_discount(clean: Column) -> Column:
    """Leading 1-3 digits, optional white space, then '%'; outside 0..100 -> NULL."""
    digits = F.regexp_extract(clean, r"(?U)^(\d{1,3})\s*%", 1)
    pct = F.when(digits != "", digits.try_cast("int"))
    return F.when(pct.between(0, 100), pct)


def parse_rating(clean: Column) -> Column:
    """A finite number within [0, 5], else NULL."""
    x = clean.try_cast("double")
    return F.when(clean.rlike(NUMBER) & x.between(0.0, 5.0), x)


CRAWL_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}),\s*([0-9]{2}):([0-5][0-9]):([0-5][0-9])$"


def parse_crawl_time(clean: Column) -> Column:
    """Day-first 'DD/MM/YYYY, HH:MM:SS' (space optional) -> TIMESTAMP_NTZ, NULL if impossible.

    Once the shape matches, every part sits at a fixed offset from the start
    (date) or the end (time), so one regex test and plain substrings suffice.
    """
    date_part = lambda pos, n: F.substring(clean, pos, n).cast("int")
    time = F.right(clean, F.lit(8))
    time_part = lambda pos: F.substring(time, pos, 2).cast("int")
    year = date_part(7, 4)
    ts = F.try_make_timestamp_ntz(
        years=year, months=date_part(4, 2), days=date_part(1, 2), hours=time_part(1), mins=time_part(4), secs=time_part(7)
    )
    return F.when(clean.rlike(CRAWL_TIME) & (year >= 1), ts)


# Scraped tooltip text glued to seller names: an optional score just before
# "Seller changed" and everything after it, then a trailing "(New Sell..." or
# "(Not Enough Rating..." note, possibly unclosed.
SELLER_TOOLTIP = r"(?i)([0-9]{1,2}\.[0-9]+\s*)?Seller changed.*$"
SELLER_NOTE = r"(?i)\s*\(\s*(New Sell|Not Enough Rating)[^)]*\)?\s*$"


def clean_seller(clean: Column) -> Column:
    """Strip scraped UI text from an already cleaned seller name."""
    s = F.regexp_replace(clean, SELLER_TOOLTIP, "")
    s = F.regexp_replace(s, SELLER_NOTE, "")
    return F.nullif(F.trim(s), F.lit(""))


# Loose parsers used by the raw profiles: prices only lose commas and may be
# zero or negative; a discount must read 'NN% off'.
def loose_price(raw: Column) -> Column:
    return to_finite_double(strip_ws(F.translate(strip_ws(raw), ",", "")))  # zero and negatives allowed


def loose_number(raw: Column) -> Column:
    return to_finite_double(strip_ws(raw))


LOOSE_DISCOUNT = r"(?U)^\s*([0-9]+)\s*% off\s*$"


def loose_discount(raw: Column) -> Column:
    d = F.regexp_extract(raw, LOOSE_DISCOUNT, 1)
    return F.when(d != "", d.try_cast("double"))
