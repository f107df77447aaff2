"""NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each element begins a run of equal elements."""
    begins = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return begins


def iter_list_rows(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """Each row of a list array as a NumPy view."""
    values = lists.values.to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_numpy()
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows of a string or binary array, and the offsets at which the rows begin and end."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The inverse of `byte_rows`."""
    return pa.Array.from_buffers(
        kind,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def dictionary_encode_words(
    known: pa.StringArray, words: pa.StringArray
) -> tuple[np.ndarray, pa.StringArray]:
    """The places of distinct words among the `known` ones followed by the new ones, and those new ones.

    Only `words` go into a hash table, as they are usually far fewer.
    """
    wanted_at = pc.index_in(known, words).fill_null(-1).to_numpy()
    places = np.full(len(words), -1, np.int32)
    places[wanted_at[wanted_at >= 0]] = np.flatnonzero(wanted_at >= 0)
    new = words.filter(places < 0)
    places[places < 0] = len(known) + np.arange(len(new))
    return places, new


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that `column` holds at most `size` bytes or list elements in each, plus one row's."""
    for batch in batches:
        measure = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        lengths = measure(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(run_start_mask((np.cumsum(lengths) - lengths) // size))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
            release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system. Workers are reused, and would else stay as large as their largest task."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
