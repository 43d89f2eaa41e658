"""Convert fixed-shape array columns between Arrow and NumPy without creating a Python object per value."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_tensor(list_array: pa.Array, *shape: int) -> np.ndarray:
    """Convert a column of non-null nested lists to a NumPy array of shape ``(num_rows, *shape)``."""
    for _ in shape:
        list_array = list_array.flatten()
    return list_array.to_numpy(zero_copy_only=False).reshape(-1, *shape)


def to_list_array(tensor: np.ndarray) -> pa.Array:
    """Convert a NumPy array to a nested Arrow list array. Inverse of :func:`to_tensor`."""
    values = pa.array(tensor.ravel())
    for width in reversed(tensor.shape[1:]):
        values = pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, width, dtype=np.int32), values
        )
    return values
