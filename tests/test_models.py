"""Tests for the text encoders, using synthetic models."""

import hashlib
import string
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import udf
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfrank.models import encoders
from shelfrank.models.batching import local_folder, ship_folder
from shelfrank.plans import indexing
from shelfrank.sources.files import Location
from tests.support import index_by_key, read_table, collect_rows
from tests.tiny_onnx import build_lookup_model

VOCABULARY = ["</s>", "a", "b", "c", "loop"]


def port(name: str, shape=()) -> SimpleNamespace:
    return SimpleNamespace(name=name, shape=shape, type="tensor(float)")


def mock_onnx_model(
    monkeypatch, module, inputs: list, output_names: list[str], run_inference
) -> None:
    tokenizer = Tokenizer(
        models.WordLevel({t: i for i, t in enumerate(VOCABULARY)}, "</s>")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    session = SimpleNamespace(
        get_inputs=lambda: inputs,
        get_outputs=lambda: list(map(port, output_names)),
        run=lambda _, input_feed: run_inference(input_feed),
    )
    monkeypatch.setattr(module, "open_onnx", lambda model_dir: (session, tokenizer))


def test_hashing_encoder_derives_bucket_and_sign_from_md5():
    token_hash = int(hashlib.md5("größe".encode()).hexdigest()[:8], 16)
    expected = np.zeros(64)
    expected[token_hash % 64] = -1 if token_hash // 64 % 2 else 1
    np.testing.assert_array_equal(
        encoders.HashingEncoder().load()(["GRÖßE!"])[0], expected
    )


@pytest.mark.parametrize(
    ("first", "second", "same"),
    [
        ("USB-C_hub\u00a0🎧", "usb c hub", True),
        ("ΟΔΟΣ", "οδος", True),
        ("", "?!", True),
        ("a " * 256 + "b", "a", True),
        ("a " * 255 + "b", "a", False),
        ("x²", "x", False),
        ("ＵＳＢ", "usb", False),
    ],
)
def test_hashing_encoder_tokenization(first, second, same):
    vectors = encoders.HashingEncoder().load()([first, second])
    assert np.array_equal(*vectors) == same


def test_sentence_encoder_truncates_and_ignores_padding(monkeypatch):
    hidden_states = np.eye(len(VOCABULARY), dtype=np.float32)
    inputs = [port("input_ids"), port("attention_mask"), port("token_type_ids")]
    mock_onnx_model(
        monkeypatch,
        encoders,
        inputs,
        ["states"],
        lambda input_feed: [hidden_states[input_feed["input_ids"]]],
    )
    encode = encoders.OnnxEncoder("folder", size=5, max_tokens=2).load()
    sqrt_half = 0.5**0.5
    expected = [[0, 1, 0, 0, 0], [0, sqrt_half, sqrt_half, 0, 0], [0] * 5]
    np.testing.assert_allclose(encode(["a", "a b c", ""]), expected)
    np.testing.assert_allclose(encode([""]), [[0] * 5])
    with pytest.raises(ValueError, match="gives 5 elements"):
        encoders.OnnxEncoder("folder", size=8).load()(["a"])


def test_onnx_batch_encoding_matches_single_text_encoding(spark, small_shop, tmp_path):
    tokens = ["?", *string.ascii_lowercase]
    Tokenizer(models.BPE({token: i for i, token in enumerate(tokens)}, [])).save(
        str(tmp_path / "tokenizer.json")
    )
    hidden_states = np.random.default_rng(0).normal(size=(len(tokens), 8))
    (tmp_path / "model.onnx").write_bytes(
        build_lookup_model(hidden_states, "last_hidden_state")
    )
    encoder = encoders.OnnxEncoder(ship_folder(spark, str(tmp_path)), size=8)

    index = index_by_key(
        indexing.build_index(spark, small_shop, encoder=encoder), "parent_asin"
    )

    encode = encoder.load()
    for product in collect_rows(read_table(small_shop, "products")):
        expected = encode([product["product_text"] or ""])[0]
        np.testing.assert_allclose(
            index[product["parent_asin"]]["embedding"], expected, atol=1e-5
        )


def test_remote_model_dir_is_copied_to_executors(spark, tmp_path, monkeypatch):
    (tmp_path / "model.onnx").write_text("weights")
    assert ship_folder(spark, f"file:{tmp_path}") == str(tmp_path)
    monkeypatch.setattr(Location, "local_path", lambda path: None)
    dir_name = ship_folder(spark, str(tmp_path))
    read_model_udf = udf(lambda: Path(local_folder(dir_name), "model.onnx").read_text())
    assert (
        dir_name == tmp_path.name
        and spark.range(1).select(read_model_udf()).first()[0] == "weights"
    )
