"""Tests for column expressions, checked against exact arithmetic in Python."""

from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cowatch.functions.fields import rating_text, score_text
from cowatch.functions.measures import length_band, log_likelihood_ratio, uniform_hash
from cowatch.functions.rounding import to_cents
from tests.support import make_df


def apply_column_function(spark, function, values, data_type="double"):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return dict(df.select("x", function(F.col("x"))).collect())


def test_rounding_uses_binary_value_not_decimal_representation(spark):
    expected = {0.004: 0, 0.005: 1, 0.015: 1, 0.025: 3, 0.075: 7, 0.125: 12, 0.375: 38}
    expected[3 * 10 / 121] = 25
    assert apply_column_function(spark, to_cents, expected) == expected


def test_rounding_is_exact_for_small_ratios_and_midpoints(spark):
    ratios = {n / 2 / total for total in range(1, 201) for n in range(1, 401)}
    midpoints = {(2 * cents + 1) / 200 for cents in range(5000)}
    expected = {value: round(Fraction(value) * 100) for value in ratios | midpoints}
    assert apply_column_function(spark, to_cents, expected) == expected


def test_scores_are_formatted_with_one_or_two_decimals(spark):
    def format_cents(cents):
        text = str((Decimal(cents) / 100).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        return text.removesuffix("0")

    amounts = [*range(30_000), 10**9 - 1, 10**9, 10**9 + 10, 10**12 + 7]
    expected = {cents / 100: format_cents(cents) for cents in amounts}
    assert apply_column_function(spark, score_text, expected) == expected


def test_ratings_are_formatted_without_trailing_zeros(spark):
    expected = {1.0: "1", 3.0: "3", 4.5: "4.5", 2.05: "2.05", 1.0000001: "1.0000001"}
    assert apply_column_function(spark, rating_text, expected) == expected


def test_length_bands_are_powers_of_two_even_for_large_values(spark):
    expected = {None: 0, 1: 1, 2: 2, 3: 2, 7: 4, 8: 8, 2**55 - 1: 2**54, 2**55: 2**55}
    assert apply_column_function(spark, length_band, expected, "bigint") == expected


@pytest.mark.parametrize(
    ("counts", "expected"),
    [((25, 50, 50, 100), 0.0), ((1, 1, 1, 2), 2.772589), ((10, 10, 10, 10), 0.0)],
)
def test_log_likelihood_ratio(spark, counts, expected):
    llr = log_likelihood_ratio(*map(F.lit, counts))
    assert spark.range(1).select(llr).first()[0] == pytest.approx(expected, abs=1e-6)


def test_uniform_hash_is_uniform(spark):
    deciles = spark.range(100_000).groupBy(F.floor(uniform_hash("id") * 10)).count()
    assert dict(deciles.collect()) == pytest.approx(
        dict.fromkeys(range(10), 10_000), rel=0.05
    )
