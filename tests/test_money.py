"""Tests that money arithmetic preserves precision across the full range of its decimal types."""

import random
from decimal import Decimal, localcontext

import pytest

from deskbook.functions.money import (
    AMOUNT_TYPE,
    USD,
    multiply_by_rate,
    subtract_usd,
    multiply_usd,
)


@pytest.mark.parametrize("ansi", [True, False])
def test_multiplication_and_subtraction_are_exact_at_every_magnitude(
    spark, setting, ansi
):
    setting("spark.sql.ansi.enabled", ansi)
    rng = random.Random(0)
    rate = Decimal("0.9871")
    epsilon = Decimal("1E-8")
    unscaled_values = [
        0,
        *[
            sign * rng.randrange(10**power, 3 * 10**power)
            for power in range(38)
            for sign in (1, -1)
        ],
    ]
    rows = [
        (Decimal(f"{unscaled // 10_000}E-4"), Decimal(f"{unscaled}E-8"), rate, epsilon)
        for unscaled in unscaled_values
    ]
    schema = f"amount {AMOUNT_TYPE}, usd {USD}, rate decimal(18,4), tiny {USD}"
    input_df = spark.createDataFrame([*rows, (None, None, rate, epsilon)], schema)
    actual_df = input_df.selectExpr(
        multiply_by_rate("amount", "rate"),
        multiply_usd("usd", "3L"),
        subtract_usd("usd", "tiny"),
    )
    assert [dtype for _, dtype in actual_df.dtypes] == [USD] * 3
    with localcontext(prec=60):
        assert actual_df.collect() == [
            *[(amount * rate, usd * 3, usd - epsilon) for amount, usd, *_ in rows],
            (None,) * 3,
        ]
