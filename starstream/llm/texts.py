"""Helpers for processing text batches within a task as flat arrays of UTF-8 bytes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starstream.llm.arrays import expand_ranges, lengths_to_offsets, chunk_slices

# Process batches in chunks so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 2**17


class Words(NamedTuple):
    """Dictionary-encoded words: ``codes`` index ``spellings``; ``offsets`` group them by text."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def chunk_batch(
    batch: pa.RecordBatch, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of whole rows with about ``limit`` bytes of binary data each."""
    binary_columns = [
        c for c in batch.columns if c.type in (pa.binary(), pa.large_binary())
    ]
    row_sizes = sum(pc.binary_length(column).to_numpy() for column in binary_columns)
    return (batch[rows] for rows in chunk_slices(row_sizes, limit))


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build an Arrow list array of structs with the given fields, split at ``offsets``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return binary_array(
        data[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Return a boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> Words:
    data, offsets = flatten(texts)
    is_space = is_whitespace(data)
    may_start = np.append(True, is_space)
    may_end = np.append(is_space, True)
    may_start[offsets] = may_end[offsets] = True
    starts = np.flatnonzero(may_start[:-1] & ~is_space)
    ends = np.flatnonzero(may_end[1:] & ~is_space) + 1
    words = binary_array(
        data[~is_space], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def non_blank_lines(text: bytes) -> list[bytes]:
    """Return the lines that contain at least one non-whitespace byte."""
    return [line for line in text.split(b"\n") if line.strip()]
