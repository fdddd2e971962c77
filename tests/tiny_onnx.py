"""Serialize a lookup table as an ONNX model so the tests do not need the ``onnx`` package."""

from __future__ import annotations

import numpy as np

_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    low, high = value & 0x7F, value >> 7
    return bytes([low | 0x80]) + _encode_varint(high) if high else bytes([low])


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode ``(field_number, value)`` pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_value_info(name: str, elem_type: int, *shape: int | str) -> bytes:
    dims = [
        (1, _encode_message((1 if isinstance(dim, int) else 2, dim))) for dim in shape
    ]
    return _encode_message(
        (1, name),
        (
            2,
            _encode_message(
                (1, _encode_message((1, elem_type), (2, _encode_message(*dims))))
            ),
        ),
    )


def build_lookup_model(table: np.ndarray, output_name: str) -> bytes:
    """Build a serialized ONNX model that maps each token in ``input_ids`` to its row of ``table``."""
    weights = _encode_message(
        *((1, dim) for dim in table.shape),
        (2, _FLOAT),
        (8, "table"),
        (9, table.astype("<f4").tobytes()),
    )
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "table"), (1, "input_ids"), (2, output_name), (4, "Gather")
            ),
        ),
        (2, "lookup"),
        (5, weights),
        (11, _encode_value_info("input_ids", _INT64, "batch", "tokens")),
        (11, _encode_value_info("attention_mask", _INT64, "batch", "seen")),
        (
            12,
            _encode_value_info(output_name, _FLOAT, "batch", "tokens", table.shape[1]),
        ),
    )
    if output_name == "logits":
        cache_shape = ("batch", 1, "past", 1)
        graph += _encode_message(
            (
                1,
                _encode_message(
                    (1, "past_key_values.0.key"), (2, "present.0.key"), (4, "Identity")
                ),
            ),
            (11, _encode_value_info("past_key_values.0.key", _FLOAT, *cache_shape)),
            (12, _encode_value_info("present.0.key", _FLOAT, *cache_shape)),
        )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
