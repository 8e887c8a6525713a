"""Number parsing for text columns.

A bare cast is too lenient for raw text: Spark casts '1d' to 1.0 and
'0x10'-like or padded forms in ways a user would not expect, and ANSI mode
raises on bad input. Each parser first checks the text's shape with a regular
expression, then uses ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip

# Decimal or scientific notation, optional sign, no thousands separators.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Optionally signed whole digit string.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Positive infinity as Python's float() spells it.
INFINITY_PATTERN = r"(?i)^\+?(inf|infinity)$"


def parse_double(c: Column | str) -> Column:
    """Stripped decimal or scientific text as a double; 'inf' is +infinity;
    anything else (including 'NaN') is null."""
    s = strip(c)
    return (
        F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
        .when(s.rlike(INFINITY_PATTERN), F.lit(float("inf")))
    )


def non_negative_double(c: Column | str) -> Column:
    """:func:`parse_double`, with NaN and negatives as null; zero stays."""
    d = parse_double(c)
    return F.when(~F.isnan(d) & (d >= 0), d)


def whole_number(c: Column | str) -> Column:
    """Text holding a whole number as a bigint ('3.0' and '2.5e1' count, '2.5'
    and '1e-13' do not). Digits are cast exactly; an exponent only moves the
    decimal point. What does not fit 64 bits is null."""
    s = strip(c)
    digits = F.regexp_replace(F.regexp_replace(s, r"\.0*$", ""), r"^([+-]?)$", "$10")
    other = F.when(digits.rlike(INTEGER_PATTERN), digits.try_cast("bigint")).when(s.rlike("[eE]"), _scaled_whole(s))
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint")).when(s.rlike(DECIMAL_PATTERN), other)


def _scaled_whole(number: Column) -> Column:
    """The whole number that a number with an exponent stands for, else null."""
    part = lambda i: F.regexp_extract(number, r"^([+-]?)([0-9]*)\.?([0-9]*)[eE](.+)$", i)
    digits = F.concat(part(2), part(3))
    point = F.length(part(2)) + part(4).try_cast("int")
    # Past 20 added zeros only zero itself still fits 64 bits.
    before = F.rpad(F.substring(digits, F.lit(1), F.greatest(point, F.lit(0))), F.least(point, F.length(digits) + 20), "0")
    after = F.when(point > 0, F.substring(digits, point + 1, F.length(digits))).otherwise(digits)
    return F.when(digits.rlike("^0+$"), F.lit(0).cast("bigint")).when(
        after.rlike("^0*$"), F.concat(part(1), F.lit("0"), before).try_cast("bigint"))


def non_negative_whole(c: Column | str) -> Column:
    """:func:`whole_number` with negatives as null."""
    n = whole_number(c)
    return F.when(n >= 0, n)


def exact_sum(c: Column | str, scale: int = 6) -> Column:
    """Sum of a double column that keeps every digit and, for amounts of up to
    ``scale`` decimals, does not depend on row order.

    Each value is split into a decimal, added exactly, and what that leaves
    over, added as a double. Infinite, NaN and very large values are all left
    over. Decimals of 28 digits cannot overflow their sum below ten billion
    rows of the largest value."""
    col = F.col(c) if isinstance(c, str) else c
    part = F.coalesce(col.try_cast(f"decimal(28,{scale})"), F.lit(0).cast(f"decimal(28,{scale})"))
    whole = F.sum(F.when(col.isNotNull(), part)).cast("double")
    return whole + F.sum(col - part.cast("double"))
