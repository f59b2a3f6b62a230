"""Build a minimal ONNX classifier with a transformer's inputs and outputs from token weights.

This is a test stub, not a pretrained model: its logits are the summed weights of the unmasked
tokens. The `onnx` package is not needed because the few protobuf fields are encoded directly.
"""

from collections.abc import Sequence

import numpy as np
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers, processors

_SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")
_INT64, _DOUBLE = 7, 11
_INT_ATTRIBUTE = 2


def _varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + _varint(number // 128)
    )


def _message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _varint(field_number * 8) + _varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += _varint(field_number * 8 + 2) + _varint(len(payload)) + payload
    return encoded


def _node(op_type: str, inputs: Sequence[str], output: str, **attributes: int):
    encoded_attrs = (
        _message((1, k), (3, v), (20, _INT_ATTRIBUTE)) for k, v in attributes.items()
    )
    fields = [*((1, name) for name in inputs), (2, output), (4, op_type)]
    return 1, _message(*fields, *((5, attr) for attr in encoded_attrs))


def _constant(name: str, values: np.ndarray, data_type: int):
    shape = ((1, size) for size in values.shape)
    return 5, _message(*shape, (2, data_type), (8, name), (9, values.tobytes()))


def _matrix(name: str, data_type: int, column_dim: str) -> bytes:
    shape = _message((1, _message((2, "batch"))), (1, _message((2, column_dim))))
    return _message((1, name), (2, _message((1, _message((1, data_type), (2, shape))))))


def export(weights: Sequence[tuple[str, float, float]]) -> dict[str, bytes]:
    """Build the model files from (token, negative, positive) rows, keyed by file name."""
    # Give the padding token a nonzero weight so an incorrect attention mask changes the result.
    embedding_table = np.array(
        [(9.0, 0.0), *[(0.0, 0.0)] * 3, *(row[1:] for row in weights)]
    )
    graph = _message(
        _node("Gather", ["table", "input_ids"], "embedded"),
        _node("Cast", ["attention_mask"], "mask", to=_DOUBLE),
        _node("Unsqueeze", ["mask", "class_axis"], "visible"),
        _node("Mul", ["embedded", "visible"], "masked"),
        _node("ReduceSum", ["masked", "token_axis"], "logits", keepdims=0),
        (2, "token_weights"),
        _constant("table", embedding_table, _DOUBLE),
        _constant("token_axis", np.array([1], np.int64), _INT64),
        _constant("class_axis", np.array([2], np.int64), _INT64),
        (11, _matrix("input_ids", _INT64, "tokens")),
        (11, _matrix("attention_mask", _INT64, "tokens")),
        (12, _matrix("logits", _DOUBLE, "classes")),
    )
    vocab = {
        token: i
        for i, token in enumerate([*_SPECIAL_TOKENS, *(row[0] for row in weights)])
    }
    vocab.update((token, i) for i, token in enumerate(_SPECIAL_TOKENS))
    tokenizer = Tokenizer(models.WordLevel(vocab, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex("[^a-z]+"), "removed")
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 3), ("[CLS]", 2))
    return {
        "model.onnx": _message((1, 8), (7, graph), (8, _message((2, 17)))),
        "tokenizer.json": tokenizer.to_str().encode(),
    }
