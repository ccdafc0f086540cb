"""Pretrained neural sentence encoders that run on the executors with ONNX Runtime."""

import numpy as np
from pyspark.sql import SparkSession

from gradeloop.models.encoders import EncodeFn, Encoder, TaskEncoder
from gradeloop.models.shipping import register_module_by_value
from gradeloop.paths import SharedPath

register_module_by_value(__name__)


def _load_encoder(
    model_bytes: bytes, tokenizer_bytes: bytes, window: int, batch_size: int
) -> EncodeFn:
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    max_content_tokens = window - tokenizer.num_special_tokens_to_add(False)
    options = onnxruntime.SessionOptions()
    # Spark already runs one task per core.
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(model_bytes, options)
    input_names = [model_input.name for model_input in session.get_inputs()]

    def split_into_windows(text: str) -> list[list[int]]:
        encoding = tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(max_content_tokens)
        first_window = tokenizer.post_process(encoding)
        return [chunk.ids for chunk in (first_window, *first_window.overflowing)]

    def sum_hidden_states(batch: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in batch])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(batch)
        input_feed = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        hidden_states = session.run(
            None, {name: input_feed[name] for name in input_names}
        )[0]
        return (hidden_states * mask[:, :, None]).sum(axis=1, dtype=np.float64)

    def encode(texts: list[str]) -> np.ndarray:
        chunks = [
            (text_idx, ids)
            for text_idx, text in enumerate(texts)
            for ids in split_into_windows(text)
        ]
        # Sort the windows by length to minimize padding within each batch.
        text_indices, ids = map(
            list, zip(*sorted(chunks, key=lambda chunk: len(chunk[1])))
        )
        window_sums = np.vstack(
            [
                sum_hidden_states(ids[start : start + batch_size])
                for start in range(0, len(ids), batch_size)
            ]
        )
        text_sums = np.zeros((len(texts), window_sums.shape[1]))
        np.add.at(text_sums, text_indices, window_sums)
        token_counts = np.bincount(
            text_indices, weights=[len(window_ids) for window_ids in ids]
        )
        return text_sums / np.maximum(token_counts, 1)[:, None]

    return encode


def onnx_encoder(
    model_dir: str, *, window: int = 256, batch_size: int = 32, max_bytes: int = 1 << 29
) -> Encoder:
    """Return the encoder in `folder`, which holds `model.onnx` and `tokenizer.json`.

    The model's first output is one state per token, and a text's vector is their mean. A text of
    more than `window` tokens is encoded window by window, so all of it counts.

    The folder may be on any file system that the active session can read. Its files, which may
    have up to `max_bytes`, are broadcast, and each Python worker loads them once for all its tasks.
    """
    spark = SparkSession.active()
    files = [
        SharedPath(spark, f"{model_dir}/{name}")
        for name in ("model.onnx", "tokenizer.json")
    ]
    if (size := sum(file.size() for file in files)) > max_bytes:
        raise ValueError(
            f"the encoder in {model_dir} has {size} bytes, more than {max_bytes}"
        )
    contents = [file.read_bytes() for file in files]
    dimensions = _load_encoder(*contents, window, batch_size)([""]).shape[1]
    broadcast_files = spark.sparkContext.broadcast({"files": contents})

    def get_or_load_encoder() -> EncodeFn:
        # Workers reuse a broadcast value across tasks, so the loaded encoder can be cached in it.
        worker_cache = broadcast_files.value
        if "encode" not in worker_cache:
            worker_cache["encode"] = _load_encoder(
                *worker_cache["files"], window, batch_size
            )
        return worker_cache["encode"]

    return TaskEncoder(get_or_load_encoder, dimensions)
