"""Language models and text encoders, applied to whole tables on the executors."""

from gradeloop.models.encoders import (
    Encoder,
    JoinedTokenEncoder,
    TaskEncoder,
    hashed_word_encoder,
    token_vector_encoder,
)
from gradeloop.models.hosted import chat_endpoint
from gradeloop.models.language import Model, RecordedModel
from gradeloop.models.live import LiveModel
from gradeloop.models.pretrained import onnx_encoder

__all__ = [
    "Encoder",
    "JoinedTokenEncoder",
    "LiveModel",
    "Model",
    "RecordedModel",
    "TaskEncoder",
    "chat_endpoint",
    "hashed_word_encoder",
    "onnx_encoder",
    "token_vector_encoder",
]
