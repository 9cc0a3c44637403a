"""A task-local batch of sparse rows, stored in column-major order."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Maximum number of cells in a dense matrix per step.
STEP_CELLS = 4_000_000
_PAIRS_PER_STEP = 65_536
# Dense multiplication is cheaper for features shared by more than this fraction of row pairs.
_COMMON_SHARE = 0.005


class Postings(NamedTuple):
    """The entries of `row_count` sparse rows, ordered by feature and then by value."""

    row_count: int
    features: np.ndarray
    values: np.ndarray
    rows: np.ndarray

    @classmethod
    def from_arrow(cls, indices, values) -> "Postings":
        """Build postings from two Arrow list arrays holding each row's feature indices and values."""
        features = indices.flatten().to_numpy().astype(np.int64, copy=False)
        weights = values.flatten().to_numpy()
        rows = np.repeat(
            np.arange(len(indices), dtype=np.int32), indices.value_lengths().to_numpy()
        )
        order = np.lexsort((weights, features))
        return cls(len(indices), features[order], weights[order], rows[order])

    def to_arrow(self) -> list[pa.Array]:
        """Convert back to Arrow list arrays of per-row feature indices and values."""
        order = self.rows.argsort(kind="stable")
        offsets = self.rows[order].searchsorted(np.arange(self.row_count + 1))
        return [
            pa.ListArray.from_arrays(offsets, column[order])
            for column in (self.features, self.values)
        ]

    def where(self, keep: np.ndarray) -> "Postings":
        """Filter the entries with a boolean mask."""
        indices = np.flatnonzero(keep)
        return Postings(
            self.row_count,
            self.features[indices],
            self.values[indices],
            self.rows[indices],
        )

    def with_constant(self, feature: int) -> "Postings":
        """Append a feature with value 1 to every row. Its index must exceed all existing feature indices."""
        all_rows = np.arange(self.row_count, dtype=self.rows.dtype)
        return Postings(
            self.row_count,
            np.append(self.features, np.full(self.row_count, feature)),
            np.append(self.values, np.ones(self.row_count)),
            np.append(self.rows, all_rows),
        )

    def spans(self, features: np.ndarray) -> list[slice]:
        """Return the slice of entries for each given feature."""
        starts, ends = (
            np.searchsorted(self.features, features, side).tolist()
            for side in ("left", "right")
        )
        return list(map(slice, starts, ends))

    def squared_lengths(self) -> np.ndarray:
        """Return the squared L2 norm of each row."""
        return np.bincount(self.rows, self.values**2, self.row_count)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with a dense vector."""
        return np.bincount(
            self.rows, self.values * weights[self.features], self.row_count
        )

    def transposed_times(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Return the weighted sum of the rows (X.T @ row_weights)."""
        bounds = np.searchsorted(self.features, np.arange(width + 1))
        sums = np.zeros(width)
        has_entries = np.diff(bounds) > 0
        sums[has_entries] = np.add.reduceat(
            self.values * row_weights.take(self.rows), bounds[:-1][has_entries]
        )
        return sums

    def columns(self, features: np.ndarray) -> np.ndarray:
        """Return the given features as a dense matrix of shape (len(features), row_count)."""
        matrix = np.zeros((len(features), self.row_count))
        for column, span in zip(matrix, self.spans(features), strict=True):
            column[self.rows[span]] = self.values[span]
        return matrix

    def gram(self, features: np.ndarray) -> np.ndarray:
        """Compute the Gram matrix of the given feature columns, densifying one chunk of rows at a time."""
        products = np.zeros((len(features), len(features)))
        chunk_size = STEP_CELLS // len(features)
        for start in range(0, self.row_count, chunk_size):
            chunk = self.where((self.rows >= start) & (self.rows < start + chunk_size))
            chunk = chunk._replace(
                row_count=min(chunk_size, self.row_count - start),
                rows=chunk.rows - start,
            )
            columns = chunk.columns(features)
            products += columns @ columns.T
        return products

    def dot(self, other: "Postings") -> np.ndarray:
        """Compute the pairwise dot products between these rows and those of `other`.

        Common features use dense matrix multiplication. The rest are accumulated only over the row pairs that share them.
        """
        features, counts = np.unique(self.features, return_counts=True)
        starts = np.searchsorted(other.features, features)
        match_counts = np.searchsorted(other.features, features, "right") - starts
        is_common = (
            counts * match_counts > _COMMON_SHARE * self.row_count * other.row_count
        )
        common_features = features[is_common]
        step = max(1, STEP_CELLS // max(self.row_count, other.row_count))
        products = self.columns(common_features[:step]).T @ other.columns(
            common_features[:step]
        )
        for offset in range(step, len(common_features), step):
            products += self.columns(
                common_features[offset : offset + step]
            ).T @ other.columns(common_features[offset : offset + step])

        starts = np.repeat(starts, counts)
        match_counts = np.repeat(match_counts * ~is_common, counts)
        split_points = (
            np.flatnonzero(np.diff(match_counts.cumsum() // _PAIRS_PER_STEP)) + 1
        )
        for entries in np.split(np.arange(len(match_counts)), split_points):
            sizes = match_counts[entries]
            other_entries = np.arange(sizes.sum()) + np.repeat(
                starts[entries] + sizes - sizes.cumsum(), sizes
            )
            flat_indices = (
                np.repeat(self.rows[entries] * np.int64(other.row_count), sizes)
                + other.rows[other_entries]
            )
            np.add.at(
                products.reshape(-1),
                flat_indices,
                np.repeat(self.values[entries], sizes) * other.values[other_entries],
            )
        return products
