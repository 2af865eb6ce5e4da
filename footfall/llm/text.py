"""Vectorised byte-level and word-level operations on batches of texts."""

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View bytes and offsets as an Arrow binary array. Inverse of `flatten_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `flatten_to_bytes`, but append a newline to each text to separate it from the next."""
    data, offsets = flatten_to_bytes(texts)
    return np.insert(data, offsets[1:], ord("\n")), offsets + np.arange(len(offsets))


def numbered(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values in order of first appearance; return the indices and dictionary."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets that start at 0 and end at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_true_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


class Words:
    """The whitespace-delimited words of a batch of texts, indexed across the whole batch.

    `data` holds each word followed by one space, `starts` the word offsets into `data`, and
    `firsts` the index of each text's first word. Both offset arrays end with the total.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_with_newlines(texts)
        is_space = is_whitespace(data)
        is_word_end = is_space & ~np.roll(is_space, 1)
        self.data = data[is_word_end | ~is_space]
        ends = np.flatnonzero(is_whitespace(self.data))
        self.data[ends] = SPACE
        self.starts = np.concatenate([[0], ends + 1])
        self.firsts = lengths_to_offsets(count_true_per_segment(is_word_end, offsets))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def ids(self) -> tuple[np.ndarray, pa.Array]:
        """Return dictionary-encoded word IDs and the distinct words, with trailing spaces."""
        return numbered(to_binary_array(self.data, self.starts))

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.firsts[1:], np.diff(self.firsts)) - np.arange(len(self))

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> map:
        """Return the space-joined bytes of each word span. Spans must be non-empty."""
        slices = map(
            slice, self.starts[starts].tolist(), (self.starts[ends] - 1).tolist()
        )
        return map(self.data.tobytes().__getitem__, slices)

    def hashes(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        hash_fn: Callable[[bytes, int], int],
        seed: int,
    ) -> np.ndarray:
        """Return a 64-bit hash of each word span."""
        hashed = map(hash_fn, self.runs(starts, ends), repeat(seed))
        return np.fromiter(hashed, np.uint64, len(starts))
