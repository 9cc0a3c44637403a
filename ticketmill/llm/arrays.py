"""NumPy helpers for task-local processing: ragged arrays and 64-bit hashing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """Return the lengths of the runs that begin at `starts` and cover `total` values."""
    return np.diff(starts, append=total)


class Ragged(NamedTuple):
    """A ragged array stored as flat values and offsets: list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column. Nulls become empty lists."""
        lists = _combine_chunks(lists)
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def of_bytes(
        cls, strings: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """Reinterpret the bytes of an Arrow string or binary column as `dtype`. Nulls become empty lists."""
        strings = _combine_chunks(strings.cast(pa.large_binary())).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def size(self) -> int:
        """The number of lists."""
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each list."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(self.size), self.lengths)

    def row(self, index: int) -> np.ndarray:
        """Return the list at `index`."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the lists at `indices`, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each list using a boolean mask over the flat values."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def without_repeats(self) -> "Ragged":
        """Remove consecutive duplicates from each list, which fully deduplicates sorted lists."""
        is_run_start = np.ones(len(self.values), bool)
        is_run_start[1:] = self.values[1:] != self.values[:-1]
        is_run_start[self.offsets[:-1][self.lengths > 0]] = True
        return self.where(is_run_start)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each list."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), self.size, [None, offsets, pa.py_buffer(self.values)]
        )


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
