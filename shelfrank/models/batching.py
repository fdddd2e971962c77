"""Batch inference over a text column on Spark executors."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, SparkSession
from pyspark.sql.types import DataType, StringType

from shelfrank.sources.files import Location

_ROWS_PER_BATCH = 10_000


class TextModel(Protocol):
    """A lightweight, picklable model specification. Weights are not read until ``load``.

    Its ``repr`` identifies the model: stored results are reused only while it is unchanged.
    """

    batch_size: int

    def load(self) -> Callable[[list[str]], Sequence]:
        """Load the model and return a batch prediction function with one result per text."""


def apply_model(model: TextModel, text: Column, return_type: DataType) -> Column:
    """Run the model on each non-null text, loading it once per Python worker.

    Within each input batch, texts are deduplicated before inference and sorted by length to
    minimize padding.
    """
    dtype = object if return_type == StringType() else np.float64

    def make_predictor() -> Callable[[np.ndarray], np.ndarray]:
        predict = model.load()

        def predict_all(texts: np.ndarray) -> np.ndarray:
            unique_texts = sorted(dict.fromkeys(texts), key=len)
            batches = map(list, itertools.batched(unique_texts, model.batch_size))
            results = np.concatenate(
                [np.asarray(predict(batch), dtype) for batch in batches]
            )
            index_by_text = dict(zip(unique_texts, range(len(results)), strict=True))
            return results[[index_by_text[text] for text in texts]]

        return predict_all

    return predict_batch_udf(
        make_predictor, return_type=return_type, batch_size=_ROWS_PER_BATCH
    )(text)


def ship_folder(spark: SparkSession, folder: str) -> str:
    """Make a model directory available to executors and return the path or name tasks should use.

    Spark copies a remote directory to each executor. A local directory must be mounted on the
    executors at the same path, or distributed under the same name with ``--archives``.
    """
    path = Location(spark, folder).require()
    if local_path := path.local_path():
        return local_path
    spark.sparkContext.addFile(path.qualified(), recursive=True)
    return path.name


def local_folder(folder: str) -> str:
    """Resolve a model directory on an executor, falling back to ``SparkFiles`` if not mounted."""
    return folder if os.path.isdir(folder) else SparkFiles.get(os.path.basename(folder))


def open_onnx(folder: str):
    """Open ``model.onnx`` and ``tokenizer.json``, with as many threads as the task has cores."""
    import onnxruntime
    from tokenizers import Tokenizer

    folder = local_folder(folder)
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", "1"))
    available = onnxruntime.get_available_providers()
    providers = [
        p for p in ("CUDAExecutionProvider", "CPUExecutionProvider") if p in available
    ]
    session = onnxruntime.InferenceSession(
        os.path.join(folder, "model.onnx"), options, providers
    )
    return session, Tokenizer.from_file(os.path.join(folder, "tokenizer.json"))
