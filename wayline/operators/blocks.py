"""Rows of a model packed into blocks, and the sums that fits need over them.

A design matrix with many categories is almost all zeros. A block therefore keeps the numeric columns as they are and, for each categorical column, the
position of every row's value. Sums over indicator columns become counts by position, which cost a few operations per pair of columns instead of one per
pair of terms. Packing reads the rows once; each pass of a fit then reads the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED = "size int, numbers binary, codes binary, values array<array<string>>, groups array<bigint>, places binary"
_PACKED = pa.schema([("size", pa.int32()), ("numbers", pa.binary()), ("codes", pa.binary()), ("values", pa.list_(pa.list_(pa.string()))),
                     ("groups", pa.list_(pa.int64())), ("places", pa.binary())])


def packed(rows: DataFrame, numbers: list[str], categorical: list[str], group: str | None = None) -> DataFrame:
    """One row per block of ``rows``: ``numbers`` are doubles, ``categorical`` text and ``group`` a bigint without NULL.

    ``values`` lists the block's own values of each categorical column, which ``codes`` count from 0; ``groups`` and ``places`` do the same for groups.
    A missing number is NaN and a missing value has the code -1. Models need blocks without either; ``complete_blocks`` takes them from others.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = dict(zip(batch.schema.names, batch.columns))
            coded = [columns[c].dictionary_encode() for c in categorical]
            block = {"size": batch.num_rows,
                     "numbers": np.array([columns[c].to_numpy(zero_copy_only=False) for c in numbers], dtype=float).tobytes(),
                     "codes": b"".join(c.indices.fill_null(-1).to_numpy().astype(np.int32).tobytes() for c in coded),
                     "values": [c.dictionary.to_pylist() for c in coded]}
            if group is not None:
                found = columns[group].dictionary_encode()
                block |= {"groups": found.dictionary.to_pylist(), "places": found.indices.to_numpy().astype(np.int32).tobytes()}
            yield pa.RecordBatch.from_pylist([block], schema=_PACKED)

    return rows.mapInArrow(pack, PACKED)


def complete_blocks(blocks: DataFrame, numbers: list[int], categorical: list[int], within: dict[int, tuple[float, float]]) -> DataFrame:
    """The chosen columns of packed rows, without the rows that miss one of them or lie outside the bounds.

    Columns are given by their positions among the numbers or categorical columns of ``blocks``; ``within`` bounds numbers, ends included.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                held = np.frombuffer(row["numbers"]).reshape(-1, row["size"])
                codes = np.frombuffer(row["codes"], np.int32).reshape(-1, row["size"])[categorical]
                kept = ~np.isnan(held[numbers]).any(axis=0) & (codes >= 0).all(axis=0)
                for at, (low, high) in within.items():
                    kept &= (held[at] >= low) & (held[at] <= high)
                if not kept.any():
                    continue
                values, renumbered = [], []
                for at, code in zip(categorical, codes[:, kept]):
                    # Only values that are left may become terms of a model.
                    left = np.bincount(code, minlength=len(row["values"][at])) > 0
                    values.append([v for v, found in zip(row["values"][at], left) if found])
                    renumbered.append((np.cumsum(left, dtype=np.int32) - 1)[code].astype(np.int32).tobytes())
                yield pa.RecordBatch.from_pylist([{"size": int(kept.sum()), "numbers": held[numbers][:, kept].tobytes(),
                                                   "codes": b"".join(renumbered), "values": values}], schema=_PACKED)

    return blocks.mapInArrow(choose, PACKED)


class Block:
    """The design matrix X of a block's rows, without its zeros.

    Its terms are the intercept if there is one, the ``numeric`` columns and an indicator of every level but the first of each categorical column;
    ``levels`` gives each level's position. The block's numbers start with the outcome and may end with an exposure.
    """

    def __init__(self, row, numeric: int, levels: list[dict[str, int]], intercept: bool = True):
        numbers = np.frombuffer(row.numbers).reshape(-1, row.size)
        self.rows, self.outcome, self.exposure = row.size, numbers[0], numbers[-1]
        self.dense = np.vstack([np.ones((int(intercept), row.size)), numbers[1:numeric + 1]])
        self.size, self.coded = len(self.dense), []
        codes = np.frombuffer(row.codes, np.int32).reshape(len(levels), row.size)
        for code, values, known in zip(codes, row.values, levels):
            positions = np.array([known.get(v, 0) for v in values], dtype=np.intp)
            count = max(len(known), 1)
            self.coded.append((positions[code], slice(self.size, self.size + count - 1), count))
            self.size += count - 1
        self.groups = row.groups
        self.places = None if row.places is None else np.frombuffer(row.places, np.int32).astype(np.intp)

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """X b: one number per row."""
        found = coefficients[:len(self.dense)] @ self.dense
        for code, at, _ in self.coded:
            found += np.append(0.0, coefficients[at])[code]
        return found

    def totals(self, weight: np.ndarray) -> np.ndarray:
        """X' w: one weighted sum per term."""
        return np.concatenate([self.dense @ weight, *[np.bincount(code, weight, count)[1:] for code, _, count in self.coded]])

    def products(self, weight: np.ndarray) -> np.ndarray:
        """X' diag(w) X."""
        m, out, weighted = len(self.dense), np.zeros((self.size, self.size)), self.dense * weight
        for code, at, count in self.coded:
            for i, column in enumerate(weighted):
                out[i, at] = np.bincount(code, column, count)[1:]
            out[at, at] = np.diag(np.bincount(code, weight, count)[1:])
        for (a, at_a, count_a), (b, at_b, count_b) in combinations(self.coded, 2):
            out[at_a, at_b] = np.bincount(a * count_b + b, weight, count_a * count_b).reshape(count_a, count_b)[1:, 1:]
        out += np.triu(out, 1).T
        out[:m, :m] = weighted @ self.dense.T
        return out

    def forms(self, matrix: np.ndarray) -> np.ndarray:
        """x' A x of every row x, for a symmetric A."""
        m = len(self.dense)
        found = np.einsum("in,in->n", self.dense, matrix[:m, :m] @ self.dense)
        for code, at, _ in self.coded:
            found += np.append(0.0, np.diag(matrix)[at])[code]
            for i, column in enumerate(self.dense):
                found += 2 * column * np.append(0.0, matrix[i, at])[code]
        for (a, at_a, _), (b, at_b, count_b) in combinations(self.coded, 2):
            found += 2 * np.pad(matrix[at_a, at_b], ((1, 0), (1, 0))).ravel()[a * count_b + b]
        return found

    def group_totals(self, weight: np.ndarray) -> np.ndarray:
        """Weighted sums per term, one row for each of the block's groups."""
        g, out = len(self.groups), np.empty((len(self.groups), self.size))
        for i, column in enumerate(self.dense):
            out[:, i] = np.bincount(self.places, column * weight, g)
        for code, at, count in self.coded:
            out[:, at] = np.bincount(self.places * count + code, weight, g * count).reshape(g, count)[:, 1:]
        return out

    def times_own(self, coefficients: np.ndarray) -> np.ndarray:
        """x b of every row x, where b is the row of ``coefficients`` for its group."""
        found = np.einsum("in,ni->n", self.dense, coefficients[self.places, :len(self.dense)])
        for code, at, count in self.coded:
            found += np.pad(coefficients[:, at], ((0, 0), (1, 0))).ravel()[self.places * count + code]
        return found
