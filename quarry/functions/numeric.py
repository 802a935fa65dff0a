"""Column expressions for exact rounding, safe ratios and percentage labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(a: Column, b: Column) -> Column:
    """``a / b`` as a double, or 0 when ``b`` is zero or NULL."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def mean_rounded(total: Column, count: Column, digits: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``digits`` places.

    Works on the exact quotient of two integers (no double rounding), so a
    mean such as 1.005 rounds to 1.01. NULL when ``count`` is 0 or NULL.
    """
    scale = 10 ** digits
    t = total.cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    # Decimal division keeps few places, so the remainder goes first and the quotient is whole.
    part, whole = F.abs(t) * (2 * scale) + n, n * 2
    q = F.round((part - part % whole) / whole)
    signed = F.when(t < 0, -q).otherwise(q)
    return F.when(count > 0, (signed / F.lit(scale)).cast("double"))


def percent_label(part: Column, whole: Column, digits: int = 1) -> Column:
    """``part / whole × 100`` with ``digits`` decimals and a ``%`` sign.

    Rounded half to even on the exact binary value of the double, as Java's
    decimal formatting does: 1 of 16 gives ``6.2%``, 1 of 3 ``33.3%``.
    """
    pct = part.cast("double") / whole.cast("double") * F.lit(100.0)
    return F.concat(F.regexp_replace(F.format_number(pct, digits), ",", ""), F.lit("%"))
