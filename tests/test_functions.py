from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fathomark.functions import geo, numbers, text
from fathomark.sources.workspace import literal_table
from tests.support import INF, NAN

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, values, data_type="double"):
    df = literal_table(spark, [(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_integer_rounding_ties_to_even_and_normalizes_negative_zero(spark):
    rounded = evaluate(
        spark, numbers.round_half_even("v"), [0.5, 1.5, 2.5, 86.5, 87.5, -0.4]
    )
    assert list(map(str, rounded)) == ["0.0", "2.0", "2.0", "86.0", "88.0", "0.0"]


@few_examples
@given(st.lists(st.integers(-(10**11), 10**11), min_size=50, max_size=100))
def test_round_half_even_matches_decimal_quantize(spark, unscaled_values):
    decimals = [
        Decimal(n).scaleb(-6)
        for n in [*unscaled_values, *(n * 10 + 5 for n in unscaled_values)]
    ]
    expected = [
        float(value.quantize(Decimal("1e-5"), ROUND_HALF_EVEN)) for value in decimals
    ]
    assert (
        evaluate(spark, numbers.round_half_even("v", 5), map(float, decimals))
        == expected
    )


def test_round_down_rounds_toward_negative_infinity(spark):
    values = [3599.9, 3600.0, -0.1, -0.0]
    assert evaluate(spark, numbers.round_down("v", 3600.0), values) == [
        0,
        3600,
        -3600,
        0,
    ]


@few_examples
@given(
    st.lists(st.floats(1e-9, 1e15) | st.floats(-1e15, -1e-9), min_size=50, max_size=100)
)
def test_plain_decimal_returns_shortest_round_trip_string(spark, values):
    values = [*values, 0.0, 7.0, 1e7, 12000000.25, 0.0001, 2e23, 1e-20]
    for value, formatted in zip(
        values, evaluate(spark, text.plain_decimal("v"), values)
    ):
        assert float(formatted) == value
        assert len(formatted) == len(np.format_float_positional(value, trim="0"))


def test_format_variance_label(spark):
    ratios = [0.6277, 0.00125, -1e-18, 1.0, None]
    labels = evaluate(spark, text.format_variance_label(2, "v"), ratios)
    assert labels == [
        "PCA 2: 62.77%",
        "PCA 2: 0.12%",
        "PCA 2: 0.00%",
        "PCA 2: 100.00%",
        None,
    ]


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid = {
        "1": 1.0,
        "+1.": 1.0,
        "-.5": -0.5,
        "1e3": 1000.0,
        "1.5E-1": 0.15,
        "1e-999": 0.0,
    }
    # Synthetic malformed fields.
    invalid = [
        "",
        " 1",
        "1 ",
        ".",
        "e5",
        "1e",
        "NaN",
        "inf",
        "1e999",
        "1,5",
        "−1",
        "0x10",
        "1d",
        "٣",
    ]
    parsed = evaluate(spark, numbers.parse_number("v"), [*valid, *invalid], "string")
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_is_finite_vector(spark):
    vectors = [
        [1.0, 2.0],
        None,
        [],
        [1.0],
        [1.0, None],
        [NAN, 1.0],
        [1.0, INF],
        [-INF, 1.0],
    ]
    actual = evaluate(spark, numbers.is_finite_vector("v", 2), vectors, "array<double>")
    assert actual == [True, *[False] * 7]


def test_haversine_distance_matches_known_values(spark):
    distance = geo.haversine_distance(0.0, 0.0, col("v")[0], col("v")[1])
    locations = [[0.0, 0.0], [0.0, 1.0], [180.0, 0.0], [None, 0.0]]
    *distances_m, null_distance = evaluate(spark, distance, locations, "array<double>")
    assert distances_m == pytest.approx([0, 111_194.682, 20_015_042.814], abs=1e-3)
    assert null_distance is None


@few_examples
@given(
    st.lists(
        st.tuples(st.floats(-180, 180), st.floats(-90, 90)), min_size=20, max_size=40
    )
)
def test_haversine_distance_is_symmetric(spark, locations):
    coord_cols = [col("v")[n] for n in range(4)]
    difference = geo.haversine_distance(*coord_cols) - geo.haversine_distance(
        *coord_cols[2:], *coord_cols[:2]
    )
    location_pairs = [[*a, *b] for a, b in zip(locations, locations[1:])]
    assert set(evaluate(spark, difference, location_pairs, "array<double>")) == {0.0}
