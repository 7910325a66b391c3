"""Expressions that format and parse the numbers in index text and keyed tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal with optional sign, point, exponent and surrounding spaces, or NaN, Infinity or -Infinity.
NUMBER_PATTERN = r"\A(?: *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *|NaN|-?Infinity)\z"

_FRACTION_BITS = 52
_EXPONENT_MASK = 0x7FF
_EXPONENT_BIAS = 1023


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the implicit cast to double that ``/`` applies."""
    return F.call_function("div", dividend, F.lit(divisor))


def average_half_even(total: Column, count: Column) -> Column:
    """Format ``total / count`` to two decimals, rounding the exact double half-even: 9/8 is 1.12, 43/40 is 1.07.

    ``bround`` is not equivalent: it rounds the double's shortest decimal representation and gives 1.08 for 43/40.
    """
    return F.call_function("format_number", total / count, F.lit("0.00"))


def average_half_up(total: Column, count: Column) -> Column:
    """Format ``total / count`` to two decimals, rounding the exact fraction half-up: 9/8 is 1.13, 43/40 is 1.08."""
    hundredths = integer_divide(200 * total + count, 2 * count)
    return (hundredths.cast("decimal(19,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(
        "string"
    )


def parse_number(text: Column) -> Column:
    """Parse a string as a double, or return null if it is not a number. The result does not depend on ANSI mode."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def double_text(value: Column) -> Column:
    """Format a double with the fewest digits that round-trip: ``1.5``, ``2.0``, ``1.0E-4``, ``1.2345678E7``.

    Before Java 19 a plain cast produces extra digits for some values in scientific notation (2e23 as
    ``1.9999999999999998E23``), so shorter representations are tried first for that notation.
    """
    default_text = value.cast("string")
    shortest = F.when(~default_text.contains("E"), default_text)
    for decimals in (14, 15, 16):
        candidate = F.regexp_replace(
            F.format_string(f"%.{decimals}e", value), r"(?<=[0-9])0*e\+?(-?)0*", "E$1"
        )
        shortest = shortest.when(
            (F.length(candidate) < F.length(default_text))
            & (candidate.try_cast("double") == value),
            candidate,
        )
    return shortest.otherwise(default_text)


def big_endian_double(raw: Column) -> Column:
    """Decode exactly eight big-endian bytes as a finite IEEE 754 double; null for anything else."""
    bits = F.when(F.octet_length(raw) == 8, F.conv(F.hex(raw), 16, -10).cast("long"))
    exponent = F.shiftrightunsigned(bits, _FRACTION_BITS).bitwiseAND(_EXPONENT_MASK)
    fraction = bits.bitwiseAND((1 << _FRACTION_BITS) - 1)
    significand = fraction + F.when(exponent > 0, 1 << _FRACTION_BITS).otherwise(0)
    scale = F.pow(2.0, F.greatest(exponent, F.lit(1)) - _EXPONENT_BIAS - _FRACTION_BITS)
    sign = F.when(bits < 0, -1.0).otherwise(1.0)
    return F.when(exponent < _EXPONENT_MASK, sign * significand * scale)


def big_endian_bytes(value: Column) -> Column:
    """Encode a finite IEEE 754 double as eight big-endian bytes; null for anything else."""
    magnitude = F.when(F.abs(value) < float("inf"), F.abs(value))
    # log2 can be off in its last digit, so round it and then compare exactly against the power of two.
    rounded_log2 = F.rint(F.log2(magnitude))
    exponent = F.greatest(
        rounded_log2 - (F.pow(2.0, rounded_log2) > magnitude).cast("int"),
        F.lit(1 - _EXPONENT_BIAS),
    )
    significand = (magnitude / F.pow(2.0, exponent) * 2.0**_FRACTION_BITS).cast("long")
    # A normal number's significand has a leading 1, which carries into the exponent field and offsets the -1.
    bits = (
        F.shiftleft((exponent + _EXPONENT_BIAS - 1).cast("long"), _FRACTION_BITS)
        + significand
    )
    # -0.0 compares equal to 0.0, so detect it from its string representation.
    is_negative = (value < 0) | ((value == 0) & value.cast("string").startswith("-"))
    sign = F.shiftleft(is_negative.cast("long"), 63)
    return F.unhex(F.lpad(F.hex(bits.bitwiseOR(sign)), 16, "0"))
