"""Blocks of rows with few non-zero entries, and their products with many columns at once.

A row of one-hot features has as many entries as there are source columns,
however many levels these have. Memory and time follow the entries, not the
width, so a feature with ten thousand levels costs no more than one with ten.
Slots that many rows hold are multiplied as a dense matrix, which takes a
fraction of the time an entry; only the rare ones are looked up by entry.
"""

from __future__ import annotations

import numpy as np

TOGETHER = 32  # columns that are multiplied at once; bounds the working memory
COMMON = 1 / 128  # share of the rows that hold a slot of the dense part, which so has at most 128 cells an entry


class SparseRows:
    """Rows as entries: ``starts[i]`` is the first entry of row ``i``, each with a slot below ``width`` and a value.

    ``rows @ weights`` and ``rows.T @ found`` are those of the dense matrix.
    """

    def __init__(self, starts: np.ndarray, slots: np.ndarray, values: np.ndarray, width: int):
        self.starts, self.slots, self.values, self.width = starts, slots, values, width
        self._split = None

    def __len__(self) -> int:
        return len(self.starts) - 1

    def valued(self, values: np.ndarray) -> SparseRows:
        """The same entries with other values."""
        return SparseRows(self.starts, self.slots, values, self.width)

    def owners(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.starts))

    def places(self):
        """The common slots, which entries are theirs, and the cells of these in the matrix of common slots."""
        common = np.bincount(self.slots, minlength=self.width) > COMMON * len(self)
        held, place, dense = np.flatnonzero(common), np.cumsum(common) - 1, common[self.slots]
        return held, dense, self.owners()[dense] * len(held) + place[self.slots[dense]]

    def _parts(self):
        """The common slots, their columns as a dense matrix, and the owners, slots and values of the other entries."""
        if self._split is None:
            held, dense, cells = self.places()
            owners = self.owners()
            matrix = np.bincount(cells, self.values[dense], len(self) * len(held)).reshape(len(self), len(held))
            self._split = held, matrix, owners[~dense], self.slots[~dense], self.values[~dense]
        return self._split

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        held, matrix, owners, slots, values = self._parts()
        out = matrix @ weights[held]
        _add_products(out, owners, slots, values, weights)
        return out

    @property
    def T(self) -> _Transposed:
        return _Transposed(self)

    def gathered(self, found: np.ndarray) -> np.ndarray:
        """``self.T @ found``."""
        held, matrix, owners, slots, values = self._parts()
        out = np.zeros((self.width, found.shape[1]))
        out[held] = matrix.T @ found
        order = np.argsort(slots, kind="stable")
        _add_products(out, slots[order], owners[order], values[order], found)
        return out


class _Transposed:
    def __init__(self, rows: SparseRows | StandardRows):
        self.rows = rows

    def __matmul__(self, found: np.ndarray) -> np.ndarray:
        return self.rows.gathered(found)


class StandardRows:
    """``(x - center) * scale`` of sparse rows ``x``, laid out for many passes over stored rows.

    Only the entries are stored, each with its place. A pass writes those of the
    common slots into a matrix, in a fraction of the time that multiplying it takes.
    """

    def __init__(self, x: SparseRows, center: np.ndarray, scale: np.ndarray):
        absent = -center * scale  # what a row without the slot has there
        self.rows, (self.held, dense, cells), owners, values = len(x), x.places(), x.owners(), x.values * scale[x.slots]
        self.cells, self.values, self.base = cells.astype(np.int32), values[dense] + absent[x.slots[dense]], absent[self.held]
        self.absent = absent
        self.absent[self.held] = 0
        self.by_row = owners[~dense], x.slots[~dense], values[~dense]
        order = np.argsort(self.by_row[1], kind="stable")
        self.by_slot = tuple(self.by_row[i][order] for i in (1, 0, 2))
        self._matrix = None

    def __len__(self) -> int:
        return self.rows

    def _common(self) -> np.ndarray:
        if self._matrix is None:
            self._matrix = np.empty((self.rows, len(self.held)))
            self._matrix[:] = self.base
            self._matrix.reshape(-1)[self.cells] = self.values
        return self._matrix

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        out = self._common() @ weights[self.held]
        out += self.absent @ weights
        _add_products(out, *self.by_row, weights)
        return out

    @property
    def T(self) -> _Transposed:
        return _Transposed(self)

    def gathered(self, found: np.ndarray) -> np.ndarray:
        """``self.T @ found``."""
        out = self.absent[:, None] * found.sum(axis=0)
        out[self.held] = self._common().T @ found
        _add_products(out, *self.by_slot, found)
        return out


def _add_products(out, targets, sources, values, weights) -> None:
    """Add to the rows ``targets`` of ``out``, which ascend, the rows ``sources`` of ``weights`` times ``values``."""
    if len(targets):
        starts = np.flatnonzero(np.diff(targets, prepend=-1))
        for at in range(0, weights.shape[1], TOGETHER):
            part = np.ascontiguousarray(weights[:, at:at + TOGETHER])[sources]
            part *= values[:, None]
            out[targets[starts], at:at + TOGETHER] += np.add.reduceat(part, starts, axis=0)
