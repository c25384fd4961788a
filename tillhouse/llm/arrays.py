"""Small NumPy steps on runs and ragged lists, for use inside tasks."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where lists of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For lists of these sizes laid end to end, the list that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(firsts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges that begin at `firsts` and have these sizes, laid end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(firsts - offsets[:-1], sizes)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and where the last one ends."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def intervals_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` places lie in any of the half-open intervals."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def split_by_weight(weights: np.ndarray, target: int) -> np.ndarray:
    """Bounds of consecutive groups that weigh less than `target` without their last element."""
    return find_run_boundaries(sizes_to_offsets(weights)[:-1] // target)


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """`values` cut into lists of these sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of `values`, cut after each of these numbers of values."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix of doubles. Lists are cut or padded with zeros to `width`."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]
