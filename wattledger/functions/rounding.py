"""Rounding rules used by reports and conversions.

Two rules exist side by side:

* Reports round *exact* sums and means half away from zero. Stored doubles are taken at
  their shortest decimal form (a stored 0.1 is 0.1), summed as decimals so that the result
  does not depend on partitioning or row order, and rounded as decimals.
* Currency conversion and the energy cross-check round a computed double at its exact
  binary value, ties to even, so 2.675 (stored as 2.67499999...) gives 2.67. This is done
  with an error-free product (Dekker's split), so it stays inside generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal used for exact sums: 38 digits with 10 after the point.
EXACT = "decimal(38,10)"


def exact(col: Column | str) -> Column:
    """A double as an exact decimal (its shortest decimal form); NaN and infinities become null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(EXACT)


def exact_sum(col: Column | str) -> Column:
    """Order-independent sum of a double column, as a decimal."""
    return F.sum(exact(col))


def round_decimal(value: Column, places: int) -> Column:
    """Round a decimal half away from zero and return it as a double."""
    return F.round(value, places).cast("double")


def round_half_up(value: Column | str, places: int) -> Column:
    """Round a double, taken at its shortest decimal form, half away from zero."""
    return round_decimal(exact(value), places)


def exact_mean(col: Column | str) -> Column:
    """Exact mean of the non-null values, as a decimal; null when there are none."""
    return F.try_divide(exact_sum(col), F.count(exact(col)).cast("decimal(20,0)"))


# 2**27 + 1: splits a double into two halves of 26 significant bits each.
_SPLITTER = 134217729.0


def round_binary_half_even(x: Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals by its exact binary value, ties to even.

    p = x * 10**places is rounded by the FPU; its exact error e is recovered with Dekker's
    two-product, so x * 10**places = p + e exactly. rint(p) is right unless p is exactly
    halfway between integers, where the sign of e decides.
    """
    scale = float(10**places)
    p = x * F.lit(scale)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    r = F.rint(p)
    d = p - r
    r = F.when((d == 0.5) & (err > 0), r + 1.0).when((d == -0.5) & (err < 0), r - 1.0).otherwise(r)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(r / F.lit(scale))
