"""Expressions on ``array<float>`` and ``array<double>`` columns, computed in double precision."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    coalesce,
    col,
    expr,
    forall,
    get,
    greatest,
    lit,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

MIN_NORM = 1e-12
COSINE_DECIMALS = 9

# Unrolling more terms than this makes the generated method too large for the JIT compiler.
_MAX_UNROLLED = 16


def is_valid_vector(vector: Column, dim: int | Column) -> Column:
    """Return true if the vector has exactly ``dim`` elements, all finite; otherwise false.

    NaN sorts above infinity, and ``array_contains`` returns null on a null element, so two array
    scans replace a higher-order function and the check stays in whole-stage codegen.
    """
    finite = (array_max(vector) < math.inf) & ~array_contains(
        vector, expr("float('-inf')")
    )
    return coalesce((size(vector) == dim) & finite, lit(False))


def is_zero(vector: Column) -> Column:
    return (array_min(vector) == 0) & (array_max(vector) == 0)


def dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def fixed_size_dot(left: str, right: str, dim: int) -> Column:
    """Compute the dot product of two fixed-size vectors, unrolling small ones for codegen."""
    if dim > _MAX_UNROLLED:
        return dot(col(left), col(right))
    return expr(" + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(dim)))


def l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def l2_normalize(vector: Column, norm: Column) -> Column:
    """Scale to unit L2 norm; a zero vector stays zero.

    ``norm`` is evaluated once per element, so pass a precomputed column.
    """
    scaled = transform(vector, lambda x: x / greatest(norm, lit(MIN_NORM)))
    return when(norm.isNotNull(), scaled)


def cosine(
    left: Column, right: Column, left_norm: Column, right_norm: Column
) -> Column:
    """Return cosine similarity rounded to nine decimal places, or 0 if either vector is zero."""
    norm_product = left_norm * right_norm
    return when(norm_product == 0, 0.0).otherwise(
        F.round(dot(left, right) / norm_product, COSINE_DECIMALS)
    )


def squared_distance(left: Column, right: Column) -> Column:
    diffs = zip_with(left, right, lambda x, y: x.cast("double") - y)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def is_poolable(tokens: Column, mask: Column) -> Column:
    """Return true if all token vectors are finite, share a dimension and have a 0/1 mask entry."""
    dim = size(get(tokens, 0))
    poolable = (
        (size(tokens) == size(mask))
        & (dim > 0)
        & forall(mask, lambda flag: flag.isin(0, 1))
        & forall(tokens, lambda token: is_valid_vector(token, dim))
    )
    return coalesce(poolable, lit(False))


def token_count(mask: Column) -> Column:
    return size(array_remove(mask, 0))


def masked_mean(tokens: Column, mask: Column) -> Column:
    """Mean-pool the token vectors whose mask is 1; return a zero vector if there are none."""
    unmasked_tokens = F.filter(tokens, lambda _, position: mask[position] == 1)
    return aggregate(
        unmasked_tokens,
        array_repeat(lit(0.0), size(get(tokens, 0))),
        lambda sums, token: zip_with(sums, token, lambda acc, x: acc + x),
        lambda sums: transform(sums, lambda x: x / greatest(token_count(mask), lit(1))),
    )
