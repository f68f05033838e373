"""Zero-one sparse matrices in compressed rows, with row-wise products."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Rows(NamedTuple):
    """Row i has ones in the columns ``columns[starts[i]:starts[i + 1]]``, in ascending order."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)

    def row_numbers(self) -> np.ndarray:
        """The row of each one."""
        return np.repeat(np.arange(len(self.starts) - 1), self.sizes())

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Rows(starts, self.row_numbers()[order], len(self.starts) - 1)


def one_each(columns: np.ndarray, width: int) -> Rows:
    """Rows with a single one."""
    return Rows(np.arange(len(columns) + 1), columns, width)


def product_sizes(a: Rows, b: Rows) -> np.ndarray:
    """How many terms each row of ``a`` has in its product with ``b``, without computing them."""
    terms = np.concatenate([[0], np.cumsum(b.sizes()[a.columns])])
    return terms[a.starts[1:]] - terms[a.starts[:-1]]


def row_product(a: Rows, b: Rows) -> Rows:
    """The product of two matrices, with any positive sum as one.

    Each row of the result unites the rows of ``b`` that the row of ``a`` names, so time and
    memory follow the terms that there are, not the sizes of the matrices.
    """
    sizes = b.sizes()[a.columns]
    before = np.cumsum(sizes) - sizes
    columns = b.columns[np.arange(sizes.sum()) + np.repeat(b.starts[a.columns] - before, sizes)]
    cells = np.repeat(a.row_numbers(), sizes) * b.width + columns
    if (cells[1:] < cells[:-1]).any():
        cells.sort()
    cells = cells[np.concatenate([[True], cells[1:] != cells[:-1]])[:len(cells)]]
    found = np.bincount(cells // b.width, minlength=len(a.starts) - 1) if len(cells) else np.zeros(len(a.starts) - 1, int)
    return Rows(np.concatenate([[0], np.cumsum(found)]), cells % b.width if len(cells) else cells, b.width)
