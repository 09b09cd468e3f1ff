"""Ragged arrays: batches of variable-length sequences stored in flat NumPy arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def in_ranges(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking indices in any range. ``starts`` must be sorted."""
    edges = np.maximum.accumulate(np.column_stack([starts, ends]).ravel().clip(0, size))
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )


@dataclass(frozen=True)
class Ragged:
    """A ragged numeric array, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array, dtype: np.dtype | type = np.uint8
    ) -> "Ragged":
        """Read each string or binary value as a row of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        byte_offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.lengths)

    def rows_at(self, indices: np.ndarray) -> np.ndarray:
        """Return the row index for each of the sorted ``indices`` into ``values``."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(indices, self.offsets))
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(
            self.values.take(indices, axis=0), np.searchsorted(indices, self.offsets)
        )

    def expand(self, table: "Ragged") -> "Ragged":
        """Replace each value with the contents of the ``table`` row that it indexes."""
        gathered = table.to_binary().take(self.values)
        expansions = Ragged.from_binary(gathered, table.values.dtype)
        return Ragged(expansions.values, expansions.offsets[self.offsets])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Sum the ``weights`` indexed by each row's values."""
        sums = np.zeros(len(self))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            weights.take(self.values), self.offsets[:-1][non_empty]
        )
        return sums
