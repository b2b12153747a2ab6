"""Derived labels and rounding rules of the catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price bands over the selling price, closed ranges in rupees (label, low, high);
# values between bands (such as 499.5) get no band.
PRICE_BANDS = [("budget", 0.0, 499.0), ("mid", 500.0, 1499.0), ("premium", 1500.0, 3999.0), ("luxury", 4000.0, None)]
PRICE_BAND_ORDER = [b[0] for b in PRICE_BANDS]

# Rating buckets, half-open [low, high); 5.0 falls in the last one.
RATING_BUCKETS = [("low", 0.0, 3.0), ("mid", 3.0, 4.0), ("high", 4.0, 5.01)]
RATING_BUCKET_ORDER = [b[0] for b in RATING_BUCKETS]


def price_band(price: Column) -> Column:
    expr = None
    for label, lo, hi in PRICE_BANDS:
        cond = price >= lo if hi is None else price.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def rating_bucket(rating: Column) -> Column:
    expr = None
    for label, lo, hi in RATING_BUCKETS:
        cond = (rating >= lo) & (rating < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def effective_discount(mrp: Column, price: Column) -> Column:
    """(1 - price/mrp) * 100 rounded half to even; NULL unless 0 < price <= mrp."""
    ok = (mrp > 0) & (price > 0) & (price <= mrp)
    return F.when(ok, F.bround((F.lit(1.0) - price / mrp) * 100.0, 0).cast("int"))


def round_half_up(c: Column, places: int) -> Column:
    """Half-up rounding of a double at `places` decimals, done in decimal arithmetic."""
    return F.round(c.cast("decimal(38,10)"), places).cast("double")


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as double, NULL when whole is 0."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))
