"""Exact decimal arithmetic on prices (scale 4), amounts (scale 4) and USD values (scale 8).

Spark silently reduces the scale of a decimal result whose precision would exceed 38. These expressions avoid that
precision loss, so a monetary result is either exact or overflows at 10^30 USD, the limit of its type.
"""

import math

AMOUNT_TYPE = "decimal(38,4)"
USD = "decimal(38,8)"

_JUST_ABOVE_ONE = math.nextafter(1, 2)


def multiply_by_rate(amount: str, rate: str) -> str:
    """Multiply an amount by a rate, preserving all 8 decimal places."""
    return _ticks_to_usd(f"({amount}) * CAST({rate} * 10000 AS decimal(32,0))")


def multiply_usd(usd: str, multiplier: str) -> str:
    """Multiply a USD value by an integer, preserving all 8 decimal places."""
    return _ticks_to_usd(f"{_usd_to_ticks(usd)} * {multiplier}")


def subtract_usd(left: str, right: str) -> str:
    """Subtract two USD values, preserving all 8 decimal places."""
    return _ticks_to_usd(f"{_usd_to_ticks(left)} - {_usd_to_ticks(right)}")


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles without rounding; null if the denominator is zero."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"


def rounded_percent(part: str, whole: str) -> str:
    """Compute 100 * part / whole to 2 decimal places, rounding half away from zero; null if `whole` is zero.

    Casting `part` to a lower precision gives the quotient a scale of 15, enough to tell exact ties from near ties.
    """
    return f"try_cast(try_divide(100 * CAST({part} AS decimal(19,4)), {whole}) AS decimal(18,2))"


def price_to_ticks(price: str) -> str:
    """Convert a price to ticks (units of 0.0001), an integer value that a double represents exactly."""
    return f"rint(CAST({price} AS double) * 10000)"


def basis_points(part_ticks: str, whole_ticks: str) -> str:
    """Compute 100 times `rounded_percent` as a double, much more cheaply. Meant for percentages that are only averaged.

    A quotient of integers evaluates to a tie only if it is an exact tie. Multiplying by `_JUST_ABOVE_ONE` then makes
    `rint` round it away from zero.
    """
    return f"rint(try_divide(10000 * {part_ticks}, {whole_ticks}) * {_JUST_ABOVE_ONE}D)"


def _usd_to_ticks(usd: str) -> str:
    """Convert a USD value to ticks (units of 0.0001). At scale 4, Spark's arithmetic loses no decimal places."""
    return _shift_decimal_point(usd, 4, "decimal(32,8)", AMOUNT_TYPE)


def _ticks_to_usd(usd_ticks: str) -> str:
    return _shift_decimal_point(usd_ticks, -4, "decimal(33,4)", USD)


def _shift_decimal_point(
    value: str, exponent: int, narrow_type: str, result_type: str
) -> str:
    """Multiply by 10^exponent. The product is exact only within `narrow_type`, so larger values use a string cast."""
    product = (
        f"CAST(try_cast({value} AS {narrow_type}) * {10**exponent} AS {result_type})"
    )
    return f"coalesce({product}, CAST(concat(CAST({value} AS string), 'E{exponent}') AS {result_type}))"
