"""Small NumPy and Arrow routines that several operators use inside their tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` for every pair."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def find_runs(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run, given a mask of the places where one begins."""
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """A mask of the first row, and of each row that differs from the one before in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to at most ``limit``; a larger item stands alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        fitting = np.searchsorted(
            ends, ends[start] - sizes[start] + limit, side="right"
        )
        stop = max(int(fitting), start + 1)
        yield slice(start, stop)
        start = stop


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offset of each text and of the end."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`, as binary values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def map_characters(
    codes: np.ndarray, function: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply ``function`` to every character, calling it once for each distinct one."""
    counts = np.bincount(codes)
    present = np.flatnonzero(counts)
    table = np.zeros(len(counts), dtype)
    table[present] = [function(chr(code)) for code in present.tolist()]
    return table.take(codes)
