"""Quantized sketches of unit vectors: four bits per value, plus one byte bounding the angular error.

Angles obey the triangle inequality, so sketches can prune pairs that are too far apart to match.
"""

import numpy as np
import pyarrow as pa

from gradeloop.llm.multi_index import normalize_rows

_QUANTIZATION_LEVELS = 7
_STEPS_PER_RADIAN = 128
_UNBOUNDED_ANGLE = 255


def to_sketches(unit_vectors: np.ndarray, faithful: np.ndarray) -> pa.Array:
    """Return a sketch of each row. A pair is never pruned if `faithful` is false for both rows."""
    max_abs = np.abs(unit_vectors).max(axis=1, keepdims=True)
    quantized = np.rint(
        _QUANTIZATION_LEVELS * unit_vectors / np.where(max_abs > 0, max_abs, 1)
    )
    angular_error = np.arccos(
        np.clip((normalize_rows(quantized) * unit_vectors).sum(axis=1), -1, 1)
    )
    # Add one step as a safety margin for rounding errors.
    error_steps = np.where(
        faithful, np.ceil(angular_error * _STEPS_PER_RADIAN) + 1, _UNBOUNDED_ANGLE
    )
    nibbles = (
        np.pad(quantized, ((0, 0), (0, unit_vectors.shape[1] % 2)))
        + _QUANTIZATION_LEVELS
    )
    packed = np.column_stack(
        [16 * nibbles[:, ::2] + nibbles[:, 1::2], error_steps]
    ).astype(np.uint8)
    return pa.array(map(np.ndarray.tobytes, packed), pa.binary())


class Sketches:
    """A batch of equal-length sketches, unpacked for comparison."""

    def __init__(self, sketches: pa.Array | pa.ChunkedArray):
        packed = np.frombuffer(
            b"".join(sketches.to_numpy(zero_copy_only=False)), np.uint8
        )
        nibble_pairs, error_steps = np.hsplit(packed.reshape(len(sketches), -1), [-1])
        vectors = np.subtract(
            np.hstack([nibble_pairs >> 4, nibble_pairs & 15]),
            _QUANTIZATION_LEVELS,
            dtype=np.float32,
        )
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors).clip(1))[:, None]
        self._directions = vectors
        self._slack = error_steps[:, 0] / np.float32(_STEPS_PER_RADIAN)

    def may_link(self, left: np.ndarray, right: np.ndarray, angle: float) -> np.ndarray:
        """Return a mask of all pairs within `angle`, which may include false positives."""
        max_angle = angle + self._slack[left] + self._slack[right].max(initial=0)
        min_cosine = np.where(max_angle < np.pi, np.cos(max_angle), -np.inf)
        return self._directions[left] @ self._directions[right].T >= min_cosine[:, None]
