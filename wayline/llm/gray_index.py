"""Hierarchical index over 64-bit codes in Gray order, and the groups it links within a distance.

Codes that follow each other in Gray order differ in few bits. Going up, every node joins ``FAN`` neighbours
and keeps the bits that all codes below it share. A search adds up differing bits on the way down, looks
only at bits that no ancestor has settled, and leaves out a node with everything below it once the sum is too high.
"""

from __future__ import annotations

import numpy as np

FAN = 8
#: Search steps held in memory at once.
_FRONTIER = 2_000_000


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the sequence of all 64-bit Gray codes."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Index over distinct ``(family, code)`` rows; only codes of one family are compared."""

    def __init__(self, families: np.ndarray, codes: np.ndarray):
        self.order = np.lexsort((gray_rank(codes), families))
        self.codes, self.families = codes[self.order], families[self.order]
        everything = np.full(len(codes), ~np.uint64(0))
        self.shared, self.values = [everything], [self.codes]
        self.first_family, self.last_family = [self.families], [self.families]
        while len(self.values[-1]) > FAN:
            heads = np.arange(0, len(self.values[-1]), FAN)
            value, shared = self.values[-1], self.shared[-1]
            ones = np.bitwise_and.reduceat(value | ~shared, heads)
            zeros = np.bitwise_and.reduceat(~value | ~shared, heads)
            common = np.bitwise_and.reduceat(shared, heads) & (ones | zeros)
            self.shared.append(common)
            self.values.append(ones & common)
            self.first_family.append(self.first_family[-1][heads])
            self.last_family.append(self.last_family[-1][np.minimum(heads + FAN, len(value)) - 1])

    def groups(self, distance: int) -> np.ndarray:
        """For each given row, the number of its group's first row in index order.

        Rows are in one group if a chain of codes links them, each at most ``distance`` bits from the next.
        """
        size = len(self.codes)
        near = np.bitwise_count(self.codes[1:] ^ self.codes[:-1]) <= distance
        run = np.concatenate(([0], np.cumsum(~(near & (self.families[1:] == self.families[:-1])))))[:size]
        group = np.searchsorted(run, run)  # neighbours in Gray order that link directly
        begin, step = 0, max(1, _FRONTIER // (8 * FAN))
        while begin < size:
            # A node whose codes are all in one group has nothing to add for a member of that group.
            uniform = [group]
            for level in range(1, len(self.values)):
                heads = np.arange(0, len(uniform[-1]), FAN)
                low, high = np.minimum.reduceat(uniform[-1], heads), np.maximum.reduceat(uniform[-1], heads)
                uniform.append(np.where((low == high) & (low >= 0), low, -1))
            links: list[tuple[np.ndarray, np.ndarray]] = []
            found = 0
            while begin < size and found <= size:
                rows = np.arange(begin, min(size, begin + step))
                links.append(self._search(rows, distance, uniform))
                found += len(links[-1][0])
                begin = rows[-1] + 1
            group = join_groups(group, np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links]))
        out = np.empty(size, dtype=np.int64)
        out[self.order] = self.order[group]
        return out

    def _search(self, rows: np.ndarray, distance: int, uniform: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row and a later one within the distance, without pairs known to be in one group."""
        top = len(self.values) - 1
        count = len(self.values[top])
        row, node = np.repeat(rows, count), np.tile(np.arange(count), len(rows))
        sum_above = np.zeros(len(row), dtype=np.int64)
        settled = np.zeros(len(row), dtype=np.uint64)
        for level in range(top, -1, -1):
            reach = FAN ** level
            keep = ((node + 1) * reach > row + 1) & (uniform[level][node] != uniform[0][row])
            family = self.families[row]
            keep &= (self.first_family[level][node] <= family) & (self.last_family[level][node] >= family)
            row, node, sum_above, settled = row[keep], node[keep], sum_above[keep], settled[keep]
            shared = self.shared[level][node]
            sums = sum_above + np.bitwise_count((self.codes[row] ^ self.values[level][node]) & shared & ~settled)
            keep = sums <= distance
            row, node, sums, shared = row[keep], node[keep], sums[keep], shared[keep]
            if level:
                below = len(self.values[level - 1])
                child = (node[:, None] * FAN + np.arange(FAN)).ravel()
                row, sum_above, settled = np.repeat(row, FAN), np.repeat(sums, FAN), np.repeat(shared, FAN)
                real = child < below
                row, node, sum_above, settled = row[real], child[real], sum_above[real], settled[real]
        return row, node


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Group numbers after linking rows ``a`` and ``b``; a group is numbered by its smallest row."""
    parent = np.arange(len(group))
    while len(a):
        x, y = parent[group[a]], parent[group[b]]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent[group]
