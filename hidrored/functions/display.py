"""Dashboard display text: rounded numbers, money and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Decimal type used to round and price values exactly: a double such as
# 5252.35 is taken at its shortest decimal spelling, so half-way cases are
# decided on the decimal digits a user sees, not on the binary fraction.
EXACT = "decimal(38,10)"


def exact(col: Column) -> Column:
    return col.cast(EXACT)


def exact_product(col: Column, factor: float) -> Column:
    """``col x factor`` in decimal arithmetic (no binary rounding of half cents)."""
    return exact(col) * F.lit(str(factor)).cast(EXACT)


def round_half_even(col: Column, scale: int) -> Column:
    """Round half to even on the decimal value; returns a double (never ``-0.0``)."""
    return F.bround(exact(col), scale).cast("double")


def plain_decimal(col: Column, scale: int) -> Column:
    """Digits with ``scale`` decimals and no grouping, e.g. ``-1234.5``; null stays null."""
    rounded = round_half_even(col, scale)
    return F.when(rounded.isNotNull(), F.format_string(f"%.{scale}f", rounded))


def money(col: Column, scale: int = 2) -> Column:
    """Digits grouped by commas in threes with two decimals, e.g. ``1,234.50``.

    ``col`` may be a decimal (see :func:`exact_product`) or a double.
    """
    return F.format_number(F.bround(exact(col), scale), scale)


def percent(col: Column, scale: int = 2) -> Column:
    return F.concat(plain_decimal(col, scale), F.lit("%"))


def label(col: Column) -> Column:
    return F.upper(col)


def compact_status(col: Column) -> Column:
    """Status text without spaces, as used for CSS class names."""
    return F.replace(col, F.lit(" "), F.lit(""))
