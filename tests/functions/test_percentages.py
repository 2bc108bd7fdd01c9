"""Tests that published percentages are rounded according to their floating-point values."""

import math

import numpy as np
from pyspark.sql.functions import explode, lit, sequence

from kerbtime.functions.percentages import percentage, round_half_even, round_half_up


def test_rounds_every_ratio_up_to_400_observations(spark):
    ratios = spark.range(1, 401).withColumn("part", explode(sequence(lit(0), "id")))
    pct = percentage("part", "id")
    result = ratios.select(
        "part",
        "id",
        round_half_up(pct, 2),
        round_half_even(pct, 1),
        round_half_even(pct, 2),
    )
    part, total, half_up, half_even_1, half_even_2 = result.toPandas().to_numpy().T
    unrounded = part / total * 100
    assert half_up.tolist() == [
        math.floor(value * 100 + 0.5) / 100 for value in unrounded
    ]
    assert half_even_1.tolist() == np.round(unrounded, 1).tolist()
    assert half_even_2.tolist() == np.round(unrounded, 2).tolist()


def test_rounding_edge_cases_and_zero_denominator(spark):
    cases = [(23, 160), (201, 20_000), (1, 32), (0, 0)]
    rounded = [
        round_half_up(percentage(lit(part), lit(total)), 2) for part, total in cases
    ]
    assert tuple(spark.range(1).select(*rounded).first()) == (14.37, 1.0, 3.13, None)
