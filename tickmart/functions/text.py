"""Rendering numbers as text, identically on every executor.

* ``rounded_text(x, n)``: round half away from zero to ``n`` decimals on the exact binary
  value and write the result as the shortest decimal that reads back as the same double,
  in plain notation with at least one digit after the point (``100.0``, ``-0.0``,
  ``12345678.91``). Spark's own double-to-string switches to ``1.2E7`` notation.
* ``fixed_text(x, n)``: ``printf('%.nf')`` semantics: exactly ``n`` decimals, correctly
  rounded from the exact binary value with ties to even; NULL and NaN print ``nan``.
  Spark's ``format_string`` rounds the shortest decimal string HALF_UP instead.
* ``grouped_fixed_text(x, n)``: the same with ``,`` between groups of three digits.

All of them are plain column expressions built from the integer ``m = round(|x|*10^n)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmart.functions.numeric import col_of, is_negative, scaled_integer


def _parts(m: Column, n: int) -> tuple[Column, Column]:
    """Integer part and zero-padded n-digit fraction of m / 10^n (m a whole double).

    Exact for every magnitude below 10^38; larger numbers are whole, with the digits that
    identify the double followed by zeros.
    """
    d = m.try_cast("decimal(38,0)")
    scale = F.lit(10**n).cast("decimal(38,0)")
    frac_d = F.pmod(d, scale).cast("decimal(38,0)")
    int_d = ((d - frac_d) / scale).cast("decimal(38,0)")
    whole = F.format_string("%.0f", m / F.lit(float(10**n)))
    fraction = F.lpad(F.coalesce(frac_d, F.lit(0).cast("decimal(38,0)")).cast("string"), n, "0")
    return F.coalesce(int_d.cast("string"), whole), fraction


def _special(x: Column, null_text: str | None) -> Column:
    """Text for NaN and infinities (and NULL when ``null_text`` is given), else NULL."""
    out = F.when(F.isnan(x), F.lit("nan")).when(x == float("inf"), F.lit("inf")).when(
        x == float("-inf"), F.lit("-inf")
    )
    if null_text is not None:
        out = F.when(x.isNull(), F.lit(null_text)).otherwise(out)
    return out


def _assemble(x: Column, body: Column, null_text: str | None) -> Column:
    """Sign + body for finite numbers, special text otherwise.

    The heavy ``body`` sits in plain (non-conditional) positions only, so Spark computes
    each shared piece of it once per row; a finite number's body is cancelled by
    concatenating a NULL part for specials.
    """
    finite = ~(F.isnan(x) | (F.abs(x) == float("inf")))
    sign = F.when(is_negative(x), F.lit("-")).otherwise(F.lit(""))
    gate = F.when(finite, F.lit(""))
    text = F.concat_ws("", _special(x, null_text), F.concat(gate, sign, body))
    return F.nullif(text, F.lit(""))


def rounded_text(x: Column | str, n: int) -> Column:
    """Shortest plain decimal text of ``round_half_away(x, n)``; NULL stays NULL."""
    x = col_of(x)
    int_part, frac = _parts(scaled_integer(x, n, "away"), n)
    trimmed = F.regexp_replace(frac, "0+$", "")
    frac_text = F.concat(trimmed, F.when(trimmed == "", F.lit("0")).otherwise(F.lit("")))
    return _assemble(x, F.concat(int_part, F.lit("."), frac_text), None)


def fixed_text(x: Column | str, n: int, null_text: str | None = "nan") -> Column:
    """``'%.nf' % x`` with exact-binary rounding and ties to even."""
    x = col_of(x)
    int_part, frac = _parts(scaled_integer(x, n, "even"), n)
    body = F.concat(int_part, F.lit("."), frac) if n > 0 else int_part
    return _assemble(x, body, null_text)


def grouped_fixed_text(x: Column | str, n: int) -> Column:
    """``'{:,.nf}'.format(x)``: thousands separators, exactly n decimals, ties to even."""
    x = col_of(x)
    int_part, frac = _parts(scaled_integer(x, n, "even"), n)
    grouped = F.format_number(int_part.cast("decimal(38,0)"), 0)
    body = F.concat(grouped, F.lit("."), frac) if n > 0 else grouped
    return _assemble(x, body, None)


def grouped_int_text(x: Column | str) -> Column:
    """``'{:,}'.format(n)`` for an integer column: ``1155`` -> ``'1,155'``."""
    return F.format_number(col_of(x).cast("decimal(38,0)"), 0)
