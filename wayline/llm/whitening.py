"""Whitened embeddings: uncorrelated components of unit variance, from an exact covariance matrix.

Entries are rounded down to steps of 1/1024, so all sums are integers and do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.exact_spectrum import PLACES, characteristic_polynomial, eigenvectors, largest_roots
from wayline.llm.workers import Shared

STEPS = 1024
_LIMB = 2.0**20
#: Rows whose products are added in doubles without rounding: 2**13 * 2**20 * 2**20 = 2**53.
_ROWS = 8192


@dataclass(frozen=True)
class Whitening:
    """``rows`` vectors of sums ``sums`` (in steps), and for each component its direction, variance (in steps squared) and share of all variance."""

    length: int
    rows: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: tuple[float, ...]
    explained: tuple[float, ...]


def complete(vector: str) -> Column:
    """Whether a vector has entries and each is a finite number below 2**40 in size, so that its steps are exact."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < 2.0**40, F.lit(False))), F.lit(False))


def exact_products(steps: np.ndarray) -> np.ndarray:
    """``steps.T @ steps`` in Python integers for an array of whole doubles."""
    total = np.zeros((steps.shape[1], steps.shape[1]), dtype=object)
    for begin in range(0, len(steps), _ROWS):
        rest, limbs = steps[begin:begin + _ROWS], []
        while np.abs(rest).max() >= _LIMB:
            higher = np.floor(rest / _LIMB)
            limbs.append(rest - higher * _LIMB)
            rest = higher
        limbs.append(rest)
        for i, a in enumerate(limbs):
            for j, b in enumerate(limbs):
                total = total + (a.T @ b).astype(np.int64).astype(object) * (1 << 20 * (i + j))
    return total


def _steps(vectors: pa.Array, length: int) -> np.ndarray:
    return np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length) * STEPS)


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening:
    """Fit the ``components`` of largest variance to all ``complete`` vectors of the commonest length (of the longer one, if tied).

    Tasks send sums of products only. Components without variance are left out: there are fewer than asked for if vectors lie in a smaller space, and
    none if all are equal or there is no vector.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                own = _steps(batch.column(0).filter(pa.array(lengths == length)), length)
                products = exact_products(np.column_stack((np.ones(len(own)), own)))
                totals[length] = totals[length] + products if length in totals else products
        for length, total in totals.items():
            line, place = np.triu_indices(length + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(line), length)), pa.array(line), pa.array(place),
                 pa.array([Decimal(v) for v in total[line, place]], pa.decimal128(38, 0))], ["length", "line", "place", "total"])

    given = rows.select(F.col(vector).alias("vector")).where(complete("vector"))
    sums = (given.mapInArrow(moments, "length bigint, line bigint, place bigint, total decimal(38,0)")
            .groupBy("length", "line", "place").agg(F.sum("total").alias("total")).checkpoint())
    common = sums.where("line = 0 and place = 0").orderBy(F.desc("total"), F.desc("length")).first()
    if common is None:
        return Whitening(0, 0, (), np.empty((0, 0)), (), ())
    length, count = common.length, int(common.total)
    products = np.zeros((length + 1, length + 1), dtype=object)
    for row in sums.where(F.col("length") == length).collect():
        products[row.line, row.place] = products[row.place, row.line] = int(row.total)
    scatter = products[1:, 1:] * count - np.outer(products[0, 1:], products[0, 1:])
    roots = largest_roots(characteristic_polynomial(rows.sparkSession, scatter), components)
    variances = [Fraction(root, count * count << PLACES) for root in roots]
    whole = Fraction(int(np.trace(scatter)), count * count)
    return Whitening(length, count, tuple(products[0, 1:]), eigenvectors(scatter, roots), tuple(map(float, variances)),
                     tuple(float(v / whole) for v in variances))


def whitened(model: Whitening, rows: DataFrame, vector: str = "embedding") -> Column:
    """Column ``struct<deviation decimal(38,0), whitened array<double>>`` for a vector column of ``rows``.

    ``deviation`` is the squared distance from the mean in steps, times the squared number of fitted vectors, and exact. ``whitened`` has one value for each component. Null where a
    vector is not ``complete`` or has another length than the fitted ones.
    """
    kind = "struct<deviation: decimal(38,0), whitened: array<double>>"
    if not model.rows:
        return F.lit(None).cast(kind)
    shared = Shared(rows.sparkSession, model)

    @F.arrow_udf(kind)
    def project(vectors: pa.Array) -> pa.Array:
        model = shared.get()
        steps = _steps(vectors, model.length)
        mean = np.array([float(Fraction(s, model.rows)) for s in model.sums])
        values = (steps - mean) @ model.directions.T / np.sqrt(model.variances)
        apart = steps.astype(np.int64).astype(object) * model.rows - np.array(model.sums, dtype=object)
        ends = np.arange(len(steps) + 1, dtype=np.int32) * values.shape[1]
        return pa.StructArray.from_arrays(
            [pa.array([Decimal(d) for d in (apart * apart).sum(axis=1)], pa.decimal128(38, 0)), pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))],
            ["deviation", "whitened"])

    fits = complete(vector) & (F.size(vector) == model.length)
    # Other vectors are replaced before they reach the function, which takes one length.
    blank = F.array_repeat(F.lit(0.0), model.length)
    filled = F.when(fits, F.col(vector).cast("array<double>")).otherwise(blank)
    return F.when(fits, project.asNondeterministic()(filled))


def identity_error(whitened_rows: DataFrame, name: str, components: int) -> float:
    """Largest difference between the covariance of whitened values, centred first, and the identity matrix; 0 without rows."""
    values = [F.col(name)[i] for i in range(components)]
    means = whitened_rows.agg(*[F.avg(v) for v in values]).first() if components else None
    if means is None or means[0] is None:
        return 0.0
    centred = [v - F.lit(m) for v, m in zip(values, means)]
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = whitened_rows.agg(*[F.avg(centred[i] * centred[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
