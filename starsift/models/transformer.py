"""Sentiment model backed by a pretrained binary transformer classifier exported to ONNX."""

import json
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from starsift.functions.sentiment import NEGATIVE, POSITIVE
from starsift.models.sentiment import (
    BATCH_SIZE,
    MAX_SEQUENCE_LENGTH,
    BatchModel,
    PredictFn,
)
from starsift.scratch import new_scratch_path
from starsift.sources import files

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
CONFIG_FILE = "config.json"


def load_transformer(
    spark: SparkSession,
    model_dir: str,
    max_length: int = MAX_SEQUENCE_LENGTH,
    batch_size: int = BATCH_SIZE,
) -> BatchModel:
    """Use the `model.onnx` and `tokenizer.json` in a folder, whatever their size.

    The network takes input_ids and attention_mask, and its first output is two logits. `id2label`
    in `config.json` says which is which; without it the negative one comes first. Executors need
    the onnxruntime and tokenizers packages, and load the files from a copy in the shared folder.
    """
    for name in (MODEL_FILE, TOKENIZER_FILE):
        files.require_path(spark, f"{model_dir}/{name}")
    class_order = _read_class_order(spark, f"{model_dir}/{CONFIG_FILE}")
    shared_uri = files.full_uri(spark, new_scratch_path(spark, "transformer"))
    files.copy(spark, model_dir, shared_uri)
    is_mounted = urlparse(shared_uri).scheme == "file"
    path = Path(unquote(urlparse(shared_uri).path))
    if not is_mounted:
        spark.sparkContext.addFile(shared_uri, recursive=True)

    def load() -> PredictFn:
        local_dir = path if is_mounted else Path(SparkFiles.get(path.name))
        predict = load_onnx_predictor(local_dir, max_length)
        return lambda texts: predict(texts)[
            :, :: 1 if class_order[0] == NEGATIVE else -1
        ]

    return BatchModel(load, batch_size)


def _read_class_order(spark: SparkSession, config_file: str) -> list[str]:
    has_config = files.exists(spark, config_file)
    config = json.loads(files.read_bytes(spark, config_file)) if has_config else {}
    id2label = config.get("id2label", {"0": NEGATIVE, "1": POSITIVE})
    order = [id2label[index].upper() for index in sorted(id2label)]
    if sorted(order) != [NEGATIVE, POSITIVE]:
        raise ValueError(
            f"{config_file} must name the classes {NEGATIVE} and {POSITIVE}: {order}"
        )
    return order


def load_onnx_predictor(model_dir: Path, max_length: int) -> PredictFn:
    """Load an ONNX export from a local directory and return a function mapping texts to logits."""
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(str(model_dir / TOKENIZER_FILE))
    pad_id = (tokenizer.padding or {}).get("pad_id", 0)
    tokenizer.no_padding()
    tokenizer.enable_truncation(max_length)

    # Use a single thread, since Spark already runs one task per core.
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    available = onnxruntime.get_available_providers()
    providers = [
        p for p in ("CUDAExecutionProvider", "CPUExecutionProvider") if p in available
    ]
    session = onnxruntime.InferenceSession(
        model_dir / MODEL_FILE, options, providers=providers
    )
    input_names = [model_input.name for model_input in session.get_inputs()]

    def predict(texts: list[str]) -> np.ndarray:
        encoded = [tokenizer.encode(text).ids for text in texts]
        lengths = np.array([len(ids) for ids in encoded])
        mask = np.arange(lengths.max()) < lengths[:, None]
        input_ids = np.full(mask.shape, pad_id, dtype=np.int64)
        input_ids[mask] = [token for ids in encoded for token in ids]
        inputs = {
            "input_ids": input_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        return session.run(None, {name: inputs[name] for name in input_names})[0]

    return predict
