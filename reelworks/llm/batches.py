"""Moving between Arrow batches and NumPy inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_BATCH_TEXT_BYTES = 2 << 20


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into pieces of a few megabytes of ``text``, to bound a task's working memory."""
    for batch in batches:
        piece = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy())
            // _MAX_BATCH_TEXT_BYTES
        )
        for start, length in zip(
            *np.unique(piece, return_index=True, return_counts=True)[1:]
        ):
            yield batch.slice(start, length)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """For all elements of a list column, the row that each is in and its value."""
    lengths = pc.list_value_length(lists).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), pc.list_flatten(lists).to_numpy(
        zero_copy_only=False
    )


def build_list_array(
    rows: np.ndarray, values: np.ndarray | pa.Array, row_count: int
) -> pa.ListArray:
    """The reverse of ``flattened``. ``rows`` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32), values
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    return pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(len(lists), -1)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For all numbers in the half-open ranges, the range that each is in and the number itself."""
    lengths = ends - starts
    owners = np.repeat(np.arange(len(starts)), lengths)
    return (
        owners,
        np.arange(len(owners)) + (starts - np.cumsum(lengths) + lengths)[owners],
    )
