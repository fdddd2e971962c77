"""Edge case tests for the column functions."""

from math import inf, nan

import pytest
from pyspark.sql.functions import col

from shelfrank.functions import labels, narrative, numeric, text, vectors


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against `(*inputs, expected)` test cases."""

    def assert_cases(column_func, input_types: list[str], cases: list[tuple]) -> None:
        schema = ", ".join(
            f"c{i} {data_type}" for i, data_type in enumerate(input_types)
        )
        input_df = spark.createDataFrame([case[:-1] for case in cases], schema)
        results = input_df.select(column_func(*map(col, input_df.columns))).collect()
        assert [row[0] for row in results] == [case[-1] for case in cases]

    return assert_cases


def test_short_title(check):
    cases = [
        (None, ""),
        ("Hi-fi Stereo", "Hi"),
        ("(2 Pack) Cable", ""),
        ("Hub] spare", "Hub"),
        ("a b c d e f", "a b c d e f"),
        ("a b c d e f , g", "a b c d e f"),
        ("a b c d e f g", "a b c d e f..."),
        ("\u00a0 a  b\nc\u3000| d", "a  b\nc"),
        ("a  b\nc\td\u00a0e f g h", "a b c d e f..."),
        ("em—dash stays", "em—dash stays"),
    ]
    check(lambda title: text.short_title(title, 6), ["string"], cases)


def test_features_match_substrings_and_whole_words(check):
    cases = [
        ("Advanced stand", None, ["noise cancelling"]),
        ("No Microphone", "", ["microphone"]),
        ("12ms panel", "softly", ["fast response", "comfort"]),
        ("Plain cable", "émic mic_ 160h atv", []),
        ("(MIC)", "60H", ["microphone", "battery life"]),
        ("over", "ear", ["over-ear"]),
        ("over\u00a0ear", None, []),
        (None, "filler " * 5000 + "curved", ["curved display"]),
        (None, None, []),
    ]
    check(
        lambda *texts: labels.extract_features(labels.listing_text(*texts)),
        ["string"] * 2,
        cases,
    )


def test_product_family_returns_first_match(check):
    cases = [
        ("mouse with screen", "monitor"),
        ("mousepad", "electronics"),
        ("laptop mouse", "mouse"),
        ("keyboard headset", "audio"),
    ]
    check(labels.product_family, ["string"], cases)


def test_trust_tiers(check):
    cases = [
        (4.3, 40, "highly trusted"),
        (4.29, 40, "well established"),
        (4.3, 39, "well reviewed"),
        (4.0, 20, "well reviewed"),
        (4.0, 19, "reasonably rated"),
        (3.5, 10, "reasonably rated"),
        (5.0, 9, "more weakly supported by buyer feedback"),
        (None, None, "more weakly supported by buyer feedback"),
    ]
    check(labels.trust_label, ["double", "long"], cases)


def test_price_buckets_and_bonuses(check):
    buckets = [
        (-1.0, "budget"),
        (49.99, "budget"),
        (50.0, "mid-range"),
        (149.99, "mid-range"),
    ]
    buckets += [
        (150.0, "premium"),
        *((price, "unknown") for price in (None, nan, inf, -inf)),
    ]
    check(labels.price_bucket, ["double"], buckets)
    bonuses = [
        ("budget", 0.15),
        ("mid-range", 0.08),
        ("unknown", 0.03),
        ("premium", 0.0),
    ]
    check(labels.value_bonus, ["string"], [*bonuses, ("Budget", 0.0), (None, 0.0)])


def test_parse_price(check):
    valid_cases = [("12.99", 12.99), ("\u00a0$1,299.00\n", 1299.0), ("7", 7.0)]
    invalid_prices = [
        None,
        "",
        "from 9.50",
        "9.",
        ".5",
        "-4",
        "1e3",
        "$ 7",
        "1 000",
        "٣",
    ]
    check(
        text.parse_price,
        ["string"],
        [*valid_cases, *((price, None) for price in invalid_prices)],
    )


def test_rating_text_matches_python_formatting_for_small_sample_means(check):
    means = {
        total / count for count in range(1, 61) for total in range(count, 5 * count + 1)
    }
    check(
        text.rating_text, ["double"], [(m, f"{m:.1f}") for m in [*means, 0.05, 1234.55]]
    )


def test_count_text(check):
    cases = [
        (0, "0"),
        (999, "999"),
        (1200, "1,200"),
        (2**53 + 1, "9,007,199,254,740,993"),
    ]
    check(text.count_text, ["long"], cases)


def test_fill_template_treats_values_as_literals(check):
    cases = [("{} %s $1 \\", "x", "<{} %s $1 \\|x>"), (None, "x", None)]
    check(
        lambda *values: narrative.fill_template("<{}|{}>", *values),
        ["string"] * 2,
        cases,
    )


def test_min_max_scaling_returns_zero_for_constant_input(check):
    check(numeric.min_max, ["double"] * 3, [(2.0, 2.0, 2.0, 0.0), (3.0, 1.0, 3.0, 1.0)])
    cases = [(2.0, 2.0, 2.0, 0.0), (3.0, 1.0, 3.0, 2 / (2 + 1e-9))]
    check(numeric.padded_min_max, ["double"] * 3, cases)


@pytest.mark.parametrize("element", ["float", "double"])
def test_is_valid_vector(check, element):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        *([1.0, value] for value in (None, nan, inf, -inf)),
    ]
    cases = [
        ([0.0, 0.0], True),
        ([-3.0, 4.0], True),
        *((vector, False) for vector in invalid_vectors),
    ]
    check(
        lambda vector: vectors.is_valid_vector(vector, 2), [f"array<{element}>"], cases
    )


def test_vector_arithmetic(check):
    def cosine(left, right):
        return vectors.cosine(
            left, right, vectors.l2_norm(left), vectors.l2_norm(right)
        )

    normalize_cases = [([3.0, 4.0], [0.6, 0.8]), ([0.0, 0.0], [0.0, 0.0]), (None, None)]
    check(
        lambda vector: vectors.l2_normalize(vector, vectors.l2_norm(vector)),
        ["array<float>"],
        normalize_cases,
    )
    cosine_cases = [
        ([1.0, 0.0], [5.0, 5.0], 0.707106781),
        ([0.0, 0.0], [1.0, 2.0], 0.0),
    ]
    check(cosine, ["array<float>"] * 2, cosine_cases)


@pytest.mark.parametrize("size", [3, 40])
def test_dot_product_of_short_and_long_vectors(check, size):
    cases = [([0.5] * size, [3.0] * size, 1.5 * size), (None, [3.0] * size, None)]
    check(
        lambda *_: vectors.fixed_size_dot("c0", "c1", size), ["array<float>"] * 2, cases
    )


def test_masked_mean_ignores_padding(check):
    token_embeddings = [[1.0, 2.0], [3.0, 4.0], [9.0, 9.0]]
    cases = [
        (token_embeddings, [1, 1, 0], [2.0, 3.0]),
        (token_embeddings, [0, 0, 0], [0.0, 0.0]),
    ]
    check(vectors.masked_mean, ["array<array<float>>", "array<int>"], cases)
