"""Numeric expressions with exactly specified rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int = 0) -> Column:
    """Round a double to ``places`` decimals, halves to even, as NumPy does.

    ``rint(x * 10^p) / 10^p`` reproduces NumPy's result; ``bround`` on a
    double can differ in the last place.
    """
    if places == 0:
        return F.rint(x)
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def truncated_mean(total: Column, count: Column, places: int = 6) -> Column:
    """``total / count`` truncated toward zero to ``places`` decimals, exactly.

    ``total`` is a decimal with at most ``places`` decimals.  The division is
    done on whole multiples of ``10^-places``: subtracting the remainder
    first makes it exact, so nothing is rounded.  NULL when ``count`` is 0 or
    either side is NULL; the result is ``decimal(20, places)``.
    """
    units = (total * F.lit(10 ** places)).cast("decimal(38,0)")
    divisor = count.cast("decimal(20,0)")
    whole = ((units - units % divisor) / divisor).cast("decimal(38,0)")
    step = F.lit(10 ** -places).cast(f"decimal({places + 1},{places})")
    return F.when(count > 0, (whole * step).cast(f"decimal(20,{places})"))
