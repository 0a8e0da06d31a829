"""Vectorized NumPy helpers for processing batches of sequences within a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, row_count: int
    ) -> "Ragged":
        """Build from values and their ``row_indices``, which must be non-decreasing."""
        return cls.of_sizes(values, np.bincount(row_indices, minlength=row_count))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from a numeric Arrow list array, treating null lists as empty."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(), sizes)

    @classmethod
    def stacked(cls, parts: list["Ragged"]) -> "Ragged":
        values, sizes = zip(*((part.values, part.sizes) for part in parts))
        return cls.of_sizes(np.concatenate(values), np.concatenate(sizes))

    @property
    def sizes(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(np.zeros_like(self.sizes), self.sizes)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def between(self, start: int, end: int) -> "Ragged":
        """Return the rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def as_sets(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        values = self.values.copy()
        bounds = self.offsets.tolist()
        for start, end in zip(bounds, bounds[1:]):
            values[start:end].sort()
        is_duplicate = ~run_start_mask(values)
        is_duplicate[self.offsets[:-1][self.sizes > 0]] = False
        return Ragged.of_sizes(
            values[~is_duplicate], self.sizes - self.count(is_duplicate)
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions inside any of the intervals, which may overlap."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=length + 1) for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:length] > 0


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of uint32 keys, several times faster than the generic version."""
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed.astype(np.uint32).astype(np.intp)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values with the bijective SplitMix64 finalizer."""
    values = values ^ values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def scale_hashes(hashes: np.ndarray, bucket_counts: np.ndarray | int) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``[0, bucket_counts)`` using their upper 32 bits."""
    return ((hashes >> 32) * np.asarray(bucket_counts, np.uint64) >> 32).view(np.int64)
