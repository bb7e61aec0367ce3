"""Number rounding and display text, exact where the pages need it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal used for sums of prices and sizes that are rounded afterwards.
EXACT = "decimal(38,10)"
# Wide decimal holding the shortest text of a double.
WIDE = "decimal(38,18)"
# Binary size units, smallest first.
SIZE_UNITS = ["B", "KiB", "MiB", "GiB", "TiB"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_pattern(c: Column, pattern: str) -> Column:
    """``format_number`` with a decimal pattern (en-US symbols)."""
    return F.call_function("format_number", c, F.lit(pattern))


def exact(c: Column | str) -> Column:
    """The decimal value of a double, for exact sums."""
    return _col(c).try_cast(EXACT)


def round_half_up(c: Column | str, places: int) -> Column:
    """Round the decimal value of a number half away from zero; a double."""
    value = _col(c)
    # From 10^20 on a double has no fraction left to round.
    whole = F.when((F.abs(value) >= 1e20) & (F.abs(value) < float("inf")), value)
    return F.coalesce(F.round(value.try_cast(WIDE), places), whole).cast("double")


def exact_average(total_name: str, count_name: str, places: int) -> Column:
    """``total / count`` rounded half up to ``places``, as a double.

    ``total_name`` names an exact decimal sum of non-negative values and
    ``count_name`` a row count.  The rounding is done in integer arithmetic,
    ``(2 * total * 10^p + count) div (2 * count)``, so no intermediate
    quotient is rounded first.  Totals of 10^18 and more, whose products don't
    fit, are divided as doubles.  NULL when the count is 0.
    """
    scale = 10 ** places
    small = F.expr(
        f"CASE WHEN `{count_name}` > 0 THEN "
        f"((try_cast(`{total_name}` AS decimal(28,10)) * {2 * scale} + `{count_name}`) "
        f"div (2 * `{count_name}`)) / {float(scale)} END"
    ).cast("double")
    large = F.when(F.col(count_name) > 0, F.round(F.col(total_name).cast("double") / F.col(count_name), places))
    return F.coalesce(small, large)


def readable_size(c: Column | str) -> Column:
    """Bytes as text in binary units: 1536 gives '1.50 KiB', 0 gives '0.00 B'.

    The largest unit not above the value is used, and the quotient is rounded
    half up to two places on its exact decimal value.
    """
    b = _col(c)
    unit = F.lit(0)
    for k in range(1, len(SIZE_UNITS)):
        unit = F.when(b >= F.lit(1024 ** k), F.lit(k)).otherwise(unit)
    divisor = F.pow(F.lit(1024), unit).cast("decimal(20,0)")
    value = F.round(b.cast("decimal(20,0)") / divisor, 2)
    names = F.array(*[F.lit(u) for u in SIZE_UNITS])
    return F.format_string("%s %s", format_pattern(value, "0.00"), F.element_at(names, unit + 1))


def shortest_decimal_text(c: Column | str) -> Column:
    """Plain decimal text of a double without trailing zeros: 100.0 -> '100'."""
    return format_pattern(_col(c), "0.##################")


def fixed_decimals(c: Column | str, places: int) -> Column:
    """Text with exactly ``places`` decimals, no grouping, half away from zero."""
    pattern = "0" if places == 0 else "0." + "0" * places
    return format_pattern(F.round(_col(c).try_cast(WIDE), places), pattern)


def grouped_decimals(c: Column | str, places: int) -> Column:
    """en-US text with thousands groups and ``places`` decimals: '41,250.10'."""
    return F.format_number(F.round(_col(c).try_cast(WIDE), places), places)


def price_size_label(price: Column | str, size: Column | str) -> Column:
    """'price|size' of a book level, '-' when either is null or NaN."""
    p, s = _col(price), _col(size)
    missing = p.isNull() | s.isNull() | F.isnan(p) | F.isnan(s)
    return F.when(missing, F.lit("-")).otherwise(
        F.concat(shortest_decimal_text(p), F.lit("|"), shortest_decimal_text(s)))
