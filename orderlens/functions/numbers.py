"""Exact number parsing and the three rounding modes used in reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal numerals that need at most eighteen decimals, and those with an exponent.
PLAIN_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]{0,18}0*)?|\.[0-9]{1,18}0*)$"
EXPONENT_NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+$"

PARSED_DECIMAL = "decimal(38,18)"
PRICE_DECIMAL = "decimal(18,2)"

_CENT = Decimal("0.01")


def parse_decimal(trimmed: Column) -> Column:
    """Exact value of a finite decimal numeral that fits decimal(38,18), else null.

    ``5.`` and ``.5`` are numbers.  Words, ``inf``, ``NaN``, ``1d``, thousands
    separators and currency signs are refused by the patterns before the cast,
    and the cast refuses values too large for the type.  A value that needs more
    than eighteen decimals would be rounded, so it is null.  Exponents are rare:
    their longer rule names the text once, which keeps plans short where filters
    repeat this expression.
    """
    with_exponent = F.transform(F.array(trimmed), _parse_exponent).getItem(0)
    return F.when(trimmed.rlike(PLAIN_NUMERAL), trimmed.try_cast(PARSED_DECIMAL)).when(
        trimmed.rlike(EXPONENT_NUMERAL), with_exponent
    )


def _parse_exponent(numeral: Column) -> Column:
    """Value of a numeral with an exponent, by the decimals it needs once trailing zeros are gone."""
    fraction = F.regexp_extract(numeral, r"\.([0-9]*?)0*[eE]", 1)
    zeros = F.length(F.regexp_extract(numeral, r"^[+-]?[0-9]*?(0*)\.?0*[eE]", 1))
    exponent = F.regexp_extract(numeral, r"[eE](.+)$", 1).try_cast("int").cast("long")
    needed = F.when(fraction != "", F.length(fraction)).otherwise(-zeros) - exponent
    is_zero = numeral.rlike(r"^[+-]?[0.]+[eE]")
    return F.when(is_zero, F.lit(0).cast(PARSED_DECIMAL)).when(needed <= 18, numeral.try_cast(PARSED_DECIMAL))


def whole_long(value: Column) -> Column:
    """The value as a 64-bit integer when it is whole and in range, else null."""
    return F.when(value == F.floor(value), value.try_cast("long"))


def round_to_cents(value: Column) -> Column:
    """Half away from zero to two places, as decimal(18,2); null when out of range."""
    return F.round(value, 2).try_cast(PRICE_DECIMAL)


def price_cents(price: Column) -> Column:
    """Whole cents of a price already rounded to decimal(18,2)."""
    return (price * 100).cast("long")


def cents_to_money(cents: Column, precision: int) -> Column:
    """Cents as a currency amount with exactly two decimals."""
    return (cents.cast("decimal(20,0)") * F.lit(_CENT)).cast(f"decimal({precision},2)")


def rate_half_up(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half up to four places, as a double.

    Computed by integer division on decimals, so ties are decided on the
    exact quotient rather than on its binary approximation (1/160 gives
    0.0063 and 3/160 0.0188) and large cent totals cannot overflow.  Zero
    when the denominator is zero.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    scaled = n * F.lit(20000).cast("decimal(5,0)") + d
    twice = d * F.lit(2).cast("decimal(1,0)")
    quotient = (scaled - F.pmod(scaled, twice)) / twice  # exact: nothing is left to round
    exact = F.when(d == 0, F.lit(None)).otherwise(quotient)
    return F.coalesce(exact.cast("double") / F.lit(10000.0), F.lit(0.0))


def divide_half_even(total: Column, count: Column) -> Column:
    """``total / count`` rounded half to even to a whole number (non-negative inputs).

    Null when ``count`` is zero.
    """
    t = total.cast("long")
    c = count.cast("long")
    rest = F.pmod(t, c)
    quotient = ((t - rest).cast("decimal(19,0)") / c.cast("decimal(19,0)")).cast("long")
    twice = rest * 2
    bump = (
        F.when(twice > c, F.lit(1))
        .when((twice == c) & (F.pmod(quotient, F.lit(2)) == 1), F.lit(1))
        .otherwise(F.lit(0))
    )
    return F.when(c > 0, quotient + bump)
