"""Compressed sparse row (CSR) matrices, with Gustavson's (1978) transpose and row-wise integer multiplication."""

from dataclasses import dataclass

import numpy as np

from txnrisk.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)


@dataclass(frozen=True)
class Csr:
    """A CSR matrix. Row `i` stores its `values` and sorted `columns` in the range `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_columns: int

    @classmethod
    def of_spans(cls, offsets: np.ndarray) -> "Csr":
        """Build the incidence matrix of consecutive spans: row `i` has ones in columns `offsets[i]:offsets[i + 1]`."""
        n_columns = int(offsets[-1])
        return cls(
            offsets, np.arange(n_columns), np.ones(n_columns, np.int32), n_columns
        )

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each stored value."""
        return np.repeat(np.arange(self.n_rows), np.diff(self.offsets))

    def rows(self, start: int, end: int) -> "Csr":
        """Return the submatrix of rows `start:end`."""
        entries = slice(self.offsets[start], self.offsets[end])
        offsets = self.offsets[start : end + 1] - entries.start
        return Csr(offsets, self.columns[entries], self.values[entries], self.n_columns)

    def take(self, row_indices: np.ndarray) -> "Csr":
        """Return the submatrix of the rows at the given indices."""
        row_lengths = np.diff(self.offsets)[row_indices]
        entries = concat_ranges(self.offsets[row_indices], row_lengths)
        return Csr(
            lengths_to_offsets(row_lengths),
            self.columns[entries],
            self.values[entries],
            self.n_columns,
        )

    def only(self, mask: np.ndarray) -> "Csr":
        """Return a matrix of the same shape with only the stored values selected by `mask`."""
        return Csr(
            lengths_to_offsets(mask)[self.offsets],
            self.columns[mask],
            self.values[mask],
            self.n_columns,
        )

    def dense_columns(self, column_mask: np.ndarray) -> np.ndarray:
        """Return the columns selected by `column_mask` as a dense matrix."""
        column_indices = np.flatnonzero(column_mask)
        filtered = self.only(column_mask[self.columns])
        dense = np.zeros((self.n_rows, len(column_indices)), self.values.dtype)
        dense[
            filtered.row_numbers(), np.searchsorted(column_indices, filtered.columns)
        ] = filtered.values
        return dense

    def transposed(self) -> "Csr":
        """Return the transpose."""
        order = np.argsort(self.columns, kind="stable")
        offsets = lengths_to_offsets(
            np.bincount(self.columns, minlength=self.n_columns)
        )
        return Csr(offsets, self.row_numbers()[order], self.values[order], self.n_rows)

    def __matmul__(self, other: "Csr") -> "Csr":
        """Return the matrix product. Each output row is a sum of rows of `other`, weighted by that row of `self`.

        Vectorized over all rows: the scaled rows are concatenated, then the partial products are summed per entry.
        """
        n_products = np.diff(other.offsets)[self.columns]
        entries = concat_ranges(other.offsets[self.columns], n_products)
        products = np.repeat(self.values, n_products) * other.values[entries]
        columns = other.columns[entries]
        rows = np.repeat(np.arange(self.n_rows), segment_sums(n_products, self.offsets))
        flat_indices = rows * other.n_columns + columns
        if (flat_indices[1:] < flat_indices[:-1]).any():
            order = np.argsort(flat_indices, kind="stable")
            flat_indices = flat_indices[order]
            products = products[order]
            columns = columns[order]
        entry_offsets = run_offsets(flat_indices)
        offsets = lengths_to_offsets(
            np.bincount(rows[entry_offsets[:-1]], minlength=self.n_rows)
        )
        return Csr(
            offsets,
            columns[entry_offsets[:-1]],
            segment_sums(products, entry_offsets),
            other.n_columns,
        )
