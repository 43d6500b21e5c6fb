"""Numeric column helpers with exact, engine-independent rounding rules.

Spark's own ``round`` converts the double through its shortest decimal string and
rounds HALF_UP, so ``round(1.005, 2)`` gives ``1.01`` although the stored binary value
is just below the tie. The helpers here decide ties on the *exact* binary value of the
double, using only double arithmetic inside whole-stage codegen (no Python UDF):

* ``two_product_error`` recovers the rounding error of ``a * s`` exactly (Dekker's
  product with a Veltkamp split), so we know on which side of ``k + 0.5`` the exact
  product lies even when the double product lands on the tie.
* ``scaled_integer`` returns ``m`` with ``x * 10^n`` rounded to an integer under a
  tie rule (half away from zero, or half to even).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^27 + 1, the Veltkamp splitting constant for IEEE doubles.
_SPLITTER = 134217729.0


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL; NULL stays NULL."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def two_product_error(a: Column, s: float, p: Column) -> Column:
    """Exact value of ``a * s - p`` where ``p`` is the double product ``a * s``.

    Dekker's product with a Veltkamp split of ``a``; ``s`` is a power of ten with at most
    26 significant bits (10^n for n <= 11), so it needs no split of its own.
    """
    t = a * F.lit(_SPLITTER)
    hi = t - (t - a)
    lo = a - hi
    return (hi * F.lit(s) - p) + lo * F.lit(s)


def _flag(cond: Column) -> Column:
    return cond.cast("double")


def scaled_integer(x: Column | str, n: int, ties: str = "away") -> Column:
    """|x| * 10^n rounded to an integer (as double), ties decided on the exact value.

    ``ties`` is ``"away"`` (half away from zero) or ``"even"`` (half to even).
    The fraction ``p % 1`` and ``p - fraction`` are exact in doubles, so the only
    inexact step is the product itself; its error decides when the product lands
    exactly on ``k + 0.5``. The expression is branch-free, so Spark evaluates each
    shared piece once per row (common subexpression elimination). NULL stays NULL.
    """
    if not 0 <= n <= 11:
        raise ValueError("n must be between 0 and 11")
    x = col_of(x)
    s = float(10**n)
    a = F.abs(x)
    p = a * F.lit(s)
    frac = p % F.lit(1.0)
    whole = p - frac
    err = two_product_error(a, s, p)
    if ties == "away":
        tie_up = _flag(err >= 0)
    elif ties == "even":
        tie_up = _flag(err > 0) + _flag(err == 0) * _flag((whole % F.lit(2.0)) == 1.0)
    else:
        raise ValueError(f"unknown tie rule {ties!r}")
    return whole + _flag(frac > 0.5) + _flag(frac == 0.5) * tie_up


def is_negative(x: Column | str) -> Column:
    """True for negative numbers and for -0.0 (the zero test reads the sign as text)."""
    x = col_of(x)
    return F.when(x < 0, F.lit(True)).when(x == 0, F.startswith(x.cast("string"), F.lit("-"))).otherwise(
        F.lit(False)
    )


def round_half_away(x: Column | str, n: int) -> Column:
    """Round to ``n`` decimals, half away from zero, judged on the exact binary value.

    ``round_half_away(1.00005, 4)`` is ``1.0001`` because 1.00005 is stored just above
    the tie; ``504.75424999999996`` gives ``504.7542``. NULL stays NULL; zeros keep their
    sign (the magnitude is multiplied by ``signum(x)``); NaN and infinities pass through.
    """
    x = col_of(x)
    m = scaled_integer(x, n, "away")
    return F.when(F.abs(x) == float("inf"), x).otherwise(m / F.lit(float(10**n)) * F.signum(x))


def round_half_even_scaled(x: Column | str, n: int) -> Column:
    """``rint(x * 10^n) / 10^n``: the value rounding of pandas ``Series.round(n)``.

    The product is rounded as a double first, then to the nearest integer with ties to
    even (0.125 -> 0.12, 2.675 -> 2.68 because 267.49999... becomes 267.5 first).
    """
    x = col_of(x)
    s = float(10**n)
    return F.rint(x * F.lit(s)) / F.lit(s)


def to_bigint_half_even(x: Column | str) -> Column:
    """Nearest integer with ties to even (1.5 -> 2, 2.5 -> 2), as bigint; NaN -> NULL."""
    x = nan_to_null(x)
    return F.rint(x).cast("bigint")


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never a division-by-zero error)."""
    return num / F.nullif(den, F.lit(0.0))
