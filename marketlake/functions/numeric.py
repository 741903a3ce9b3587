"""Exact money and rounding expressions.

Money is carried as ``decimal(12,2)`` and every mean is an exact decimal
quotient rounded once, so results never depend on floating-point order of
addition or on double rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SMALLINT_RANGE = (-32768, 32767)
INT_RANGE = (-2147483648, 2147483647)
MONEY_LIMIT = 10 ** 10  # decimal(12,2) holds magnitudes below 10^10


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: str | Column) -> Column:
    """Double to ``decimal(12,2)``: the value's shortest decimal form rounded to
    cents, halves away from zero (1.005 gives 1.01).  Null stays null; NaN and
    magnitudes of 10^10 or more give null (see :func:`money_out_of_range`)."""
    return _col(c).try_cast(T.DecimalType(12, 2))


def money_out_of_range(c: str | Column) -> Column:
    """True for a non-null value that does not fit ``decimal(12,2)`` after rounding."""
    v = _col(c)
    return v.isNotNull() & cents(v).isNull()


def strict_cents(c: str | Column, name: str) -> Column:
    """:func:`cents`, failing the job on a value that does not fit."""
    v = _col(c)
    return F.when(money_out_of_range(v),
                  F.raise_error(F.concat(F.lit(f"{name} out of decimal(12,2) range: "),
                                         v.cast("string")))).otherwise(cents(v))


def whole(c: str | Column) -> Column:
    """Nearest whole number, halves away from zero (2.5 gives 3, -2.5 gives -3)."""
    return F.round(_col(c), 0)


def out_of_int_range(c: str | Column, bounds: tuple[int, int]) -> Column:
    """True for a non-null value whose rounded form falls outside ``bounds``; NaN counts."""
    v = _col(c)
    r = whole(v)
    return v.isNotNull() & (F.isnan(v.cast("double")) | (r < bounds[0]) | (r > bounds[1]))


def strict_whole(c: str | Column, dtype: str, name: str) -> Column:
    """Round to a whole number and cast to ``smallint`` or ``int``, failing on overflow."""
    bounds = SMALLINT_RANGE if dtype == "smallint" else INT_RANGE
    v = _col(c)
    return F.when(out_of_int_range(v, bounds),
                  F.raise_error(F.concat(F.lit(f"{name} out of {dtype} range: "),
                                         v.cast("string")))).otherwise(whole(v).cast(dtype))


def nan_to_null_column(c: str | Column) -> Column:
    """NaN becomes null; every other value, nulls included, is unchanged."""
    v = _col(c)
    return F.when(~F.isnan(v), v)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, keeping column order."""
    floating = {f.name for f in df.schema.fields
                if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    if not floating:
        return df
    return df.withColumns({name: nan_to_null_column(name) for name in floating})


def round_money(c: str | Column, places: int = 2) -> Column:
    """Round an exact decimal to ``places`` (halves away from zero) as ``decimal(22, places)``."""
    return F.round(_col(c), places).cast(T.DecimalType(22, places))


def exact_ratio(numerator: str | Column, denominator: str | Column, places: int = 2,
                scale: int = 2) -> Column:
    """``numerator / denominator`` rounded once to ``places``, halves away from zero,
    as ``decimal(22, places)``; null when the denominator is 0 or null.

    Both operands are decimals of at most ``scale`` places (or integers).  They are
    scaled to integers and the rounded quotient is found with exact integer
    arithmetic (the remainder is subtracted before dividing), so no intermediate
    quotient is ever rounded, however large the sums and counts.
    """
    unit = F.lit(10 ** scale)
    # Widened first: a product of integers would overflow at large counts.
    wide = T.DecimalType(28, scale)
    num = (_col(numerator).cast(wide) * unit).cast(T.DecimalType(38, 0)) * F.lit(10 ** places)
    den = (_col(denominator).cast(wide) * unit).cast(T.DecimalType(38, 0))
    sign = (F.signum(num) * F.signum(den)).cast(T.DecimalType(1, 0))
    m = F.abs(num) * 2 + F.abs(den)
    h = F.abs(den) * 2
    quotient = (m - m % h) / h
    rounded = quotient.cast(T.DecimalType(38, 0)) * sign / F.lit(10 ** places)
    return F.when(den != 0, rounded.cast(T.DecimalType(22, places)))


def exact_mean(total: str | Column, count: str | Column, places: int = 2) -> Column:
    """Mean from an exact sum (scale at most 2) and a row count, rounded once."""
    return exact_ratio(total, count, places)


def exact_percent(part: str | Column, whole_: str | Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded once, halves away from zero; null when whole is 0."""
    return exact_ratio(_col(part) * F.lit(100), whole_, places)
