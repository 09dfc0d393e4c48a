"""Money and rate expressions, exact in decimal or integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionmart.schemas import PRICE_TYPE


def price_to_decimal(price: Column) -> Column:
    """A double price as decimal(10,2), rounded half up from its shortest text.

    The double is rendered as the shortest decimal text that reads back as
    the same double, then rounded half up, so binary noise such as
    19.990000000000002 becomes 19.99 and 16.465 becomes 16.47.  Values that
    do not fit decimal(10,2) after rounding become null.
    """
    return price.cast("string").try_cast(PRICE_TYPE)


def rate_half_up(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """numerator / denominator of two counts, rounded half up to ``places`` decimals, as a double.

    Rounding is done on integers, round(n / d) = floor((2 * n * 10^p + d) / (2 * d)),
    so it is exact; only the final division by 10^p goes through a double,
    which yields the double nearest the decimal result.  Null when the
    denominator is zero or null.
    """
    scale = 10 ** places
    den = F.when(denominator != 0, denominator.cast("long"))
    top = numerator.cast("long") * F.lit(2 * scale) + den
    bottom = den * F.lit(2)
    # top - pmod(top, bottom) is an exact multiple of bottom, so this division is exact.
    rounded = (top - F.pmod(top, bottom)) / bottom
    return rounded / F.lit(float(scale))
