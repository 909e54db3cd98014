"""Helpers for the functions that work on Arrow batches inside tasks."""

import numpy as np
import pyarrow as pa


def to_unscaled_amounts(amounts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Amounts without nulls as whole numbers of their smallest unit.

    Arrow stores a decimal as a little-endian 128-bit integer, and 18 digits fit its lower half.
    """
    array = (
        amounts.combine_chunks() if isinstance(amounts, pa.ChunkedArray) else amounts
    )
    return np.frombuffer(array.buffers()[1], dtype="<i8")[2 * array.offset :: 2][
        : len(array)
    ]
