"""Input table schemas and the validation that every job runs on its inputs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_STRING = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_TIMESTAMP_NTZ = TimestampNTZType()
_VECTOR = ArrayType(FloatType())


class SchemaError(ValueError):
    """A required column is missing, or a column has an incompatible type."""


@dataclass(frozen=True)
class TableSchema:
    """A table's required and optional columns and their data types."""

    required: dict[str, DataType]
    optional: dict[str, DataType] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, DataType]:
        return self.required | self.optional

    def struct(self, columns: Iterable[str] | None = None) -> StructType:
        """Build a ``StructType`` for ``columns`` (default: all). Undeclared columns are strings."""
        types = self.types
        return StructType(
            [StructField(c, types.get(c, _STRING)) for c in columns or types]
        )


SCHEMAS = {
    "products": TableSchema(
        {"parent_asin": _STRING, "title": _STRING, "product_text": _STRING},
        {"price": _DOUBLE},
    ),
    "product_feed": TableSchema(
        {
            "feed_id": _LONG,
            "parent_asin": _STRING,
            "title": _STRING,
            "features": ArrayType(_STRING),
            "description": ArrayType(_STRING),
            "price_text": _STRING,
            "is_deleted": _BOOLEAN,
            "changed_at": _TIMESTAMP_NTZ,
        }
    ),
    "reviews": TableSchema(
        {
            "user_id": _STRING,
            "parent_asin": _STRING,
            "rating": _DOUBLE,
            "helpful_vote": _LONG,
            "verified_purchase": _BOOLEAN,
            "ts": _TIMESTAMP_NTZ,
            "received_at": _TIMESTAMP_NTZ,
        }
    ),
    "product_vectors": TableSchema({"parent_asin": _STRING, "embedding": _VECTOR}),
    "token_states": TableSchema(
        {
            "parent_asin": _STRING,
            "token_vectors": ArrayType(_VECTOR),
            "attention_mask": ArrayType(IntegerType()),
        }
    ),
    "search_requests": TableSchema(
        {"request_id": _LONG, "query": _STRING, "user_id": _STRING},
        {"query_embedding": _VECTOR, "requested_at": _TIMESTAMP_NTZ},
    ),
    "search_hits": TableSchema(
        {
            "request_id": _LONG,
            "parent_asin": _STRING,
            "title": _STRING,
            "semantic_score": _DOUBLE,
        }
    ),
    "user_model": TableSchema(
        {"user_id": _STRING, "user_idx": _LONG, "factors": _VECTOR}
    ),
    "item_model": TableSchema(
        {"parent_asin": _STRING, "item_idx": _LONG, "factors": _VECTOR}
    ),
    "user_lookup": TableSchema({"user_id": _STRING, "user_idx": _LONG}),
    "item_lookup": TableSchema({"parent_asin": _STRING, "item_idx": _LONG}),
    "encoded_ratings": TableSchema(
        {"user_idx": _LONG, "item_idx": _LONG, "rating": _DOUBLE}
    ),
    "archived_results": TableSchema(
        {
            "request_id": _LONG,
            "parent_asin": _STRING,
            "title": _STRING,
            "final_score": _DOUBLE,
        },
        {
            "query": _STRING,
            "semantic_score": _DOUBLE,
            "als_score": FloatType(),
            "avg_rating": _DOUBLE,
            "review_count": _LONG,
            "total_helpful_votes": _LONG,
            "verified_purchase_ratio": _DOUBLE,
            "product_text": _STRING,
            "price": _DOUBLE,
            "price_bucket": _STRING,
        },
    ),
    "report_drafts": TableSchema(
        {"report_id": _LONG, "report_json": _STRING}, {"completion": _STRING}
    ),
    "tag_rules": TableSchema(
        {"tag": _STRING, "phrase": _STRING},
        {"rule_id": _LONG, "whole_word": _BOOLEAN, "is_veto": _BOOLEAN},
    ),
}


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, ArrayType):
        return isinstance(actual, ArrayType) and _is_compatible_type(
            actual.elementType, expected.elementType
        )
    if isinstance(expected, FractionalType):
        return isinstance(actual, NumericType)
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    return actual == expected or (
        expected == _TIMESTAMP_NTZ and actual == TimestampType()
    )


def _should_preserve_type(actual: DataType, expected: DataType) -> bool:
    """Return whether to skip the cast. Doubles are never downcast to float."""
    if isinstance(actual, ArrayType):
        return _should_preserve_type(actual.elementType, expected.elementType)
    return actual in (expected, _DOUBLE)


def conform_to_schema(
    df: DataFrame,
    table_name: str,
    needs: Iterable[str] = (),
    unused: Iterable[str] = (),
) -> DataFrame:
    """Validate ``df`` against the schema for ``table_name`` and cast it to the declared types.

    Columns in ``needs`` are treated as required, and those in ``unused`` as optional. Missing
    optional columns are added as nulls, and undeclared columns pass through. All validation errors
    are reported in a single ``SchemaError``.
    """
    schema = SCHEMAS[table_name]
    required = {*schema.required, *needs}.difference(unused)
    actual_types = {column.name: column.dataType for column in df.schema}
    errors, casts = [], {}
    for column, expected_type in schema.types.items():
        if column not in actual_types and column in required:
            errors.append(f"column {column} is missing")
        elif column not in actual_types:
            casts[column] = lit(None).cast(expected_type)
        elif not _is_compatible_type(actual_types[column], expected_type):
            actual = actual_types[column].simpleString()
            expected = expected_type.simpleString()
            errors.append(f"column {column} is {actual}, not {expected}")
        elif not _should_preserve_type(actual_types[column], expected_type):
            casts[column] = col(column).cast(expected_type)
    if errors:
        raise SchemaError(f"Table {table_name}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df
