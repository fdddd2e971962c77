"""Numeric column expressions shared by ranking, pick selection and evaluation."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import avg, conv, md5, sqrt, substring, when


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def min_max(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale to [0, 1]; a constant column maps to 0."""
    return when(high == low, 0.0).otherwise((value - low) / (high - low))


def padded_min_max(
    value: Column, low: Column, high: Column, padding: float = 1e-9
) -> Column:
    """Min-max scale over a padded range, mapping a constant to 0 and the max to just under 1."""
    return (value - low) / (high - low + padding)


def weighted_sum(terms: Iterable[tuple[Column, float]]) -> Column:
    """Sum ``weight * value`` from left to right; any null value makes the sum null."""
    return reduce(operator.add, (value * weight for value, weight in terms))


def rmse(prediction: Column, actual: Column) -> Column:
    """Compute the root mean squared error over rows with a non-null prediction."""
    error = prediction - actual
    return sqrt(avg(error * error))


def stable_percentile(text: Column) -> Column:
    """Hash text uniformly into buckets 0..99, using MD5 so other tools can reproduce the result."""
    return conv(substring(md5(text), 1, 8), 16, 10).cast("bigint") % 100
