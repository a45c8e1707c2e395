"""Largest eigenvalues and eigenvectors of a symmetric integer matrix without negative eigenvalues, to any precision.

The characteristic polynomial is worked out exactly: modulo many primes from the matrix's Hessenberg form, one prime at a time in Spark tasks, then
for the integers by the Chinese remainder theorem. All its roots are real, so Descartes' rule counts the roots above
any number exactly, and bisection isolates them, repeated ones included. Inverse iteration in long decimals finds each null space.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from wayline.llm.workers import Shared

#: Binary places of eigenvalues.
PLACES = 128
_PRIME_BITS = 31


def primes(count: int) -> list[int]:
    """The largest primes below 2 to the 31st, falling."""
    found, number = [], 2**_PRIME_BITS - 1
    while len(found) < count:
        if _is_prime(number):
            found.append(number)
        number -= 2
    return found


def _is_prime(number: int) -> bool:
    """Miller and Rabin's test, which these witnesses make certain below 3 billion."""
    odd, halvings = number - 1, 0
    while odd % 2 == 0:
        odd, halvings = odd // 2, halvings + 1
    for witness in (2, 3, 5, 7):
        value = pow(witness, odd, number)
        if value in (1, number - 1):
            continue
        for _ in range(halvings - 1):
            value = value * value % number
            if value == number - 1:
                break
        else:
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime, the constant first."""
    size = len(matrix)
    form = np.array(matrix % prime, dtype=np.int64)
    for column in range(size - 2):
        below = column + 1
        pivots = np.flatnonzero(form[below:, column])
        if not len(pivots):
            continue
        pivot = below + int(pivots[0])
        form[[below, pivot]] = form[[pivot, below]]
        form[:, [below, pivot]] = form[:, [pivot, below]]
        factors = form[below + 1:, column] * pow(int(form[below, column]), -1, prime) % prime
        form[below + 1:] = (form[below + 1:] - factors[:, None] * form[below] % prime) % prime
        form[:, below] = (form[:, below] + (form[:, below + 1:] * factors % prime).sum(axis=1)) % prime
    minors = np.zeros((size + 1, size + 1), dtype=np.int64)  # characteristic polynomials of the leading squares
    minors[0, 0] = 1
    chain = np.empty(0, dtype=np.int64)
    for k in range(size):
        chain = np.append(chain * form[k, k - 1] % prime if k else chain, 1)
        taken = (form[:k + 1, k] * chain % prime)[:, None] * minors[:k + 1] % prime
        minors[k + 1] = (np.roll(minors[k], 1) - taken.sum(axis=0)) % prime
    return minors[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Integer coefficients of det(x - matrix), the constant first, for a matrix of Python integers without negative eigenvalues.

    No coefficient exceeds the product of all eigenvalues plus one, which is largest if they are equal; that settles how many primes are needed.
    """
    size = len(matrix)
    if not size:
        return [1]
    bound = 2 * (1 + int(np.trace(matrix)) // size + 1) ** size
    moduli = primes(bound.bit_length() // (_PRIME_BITS - 1) + 1)
    shared = Shared(spark, (matrix, moduli))

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, every = shared.get()
        for batch in batches:
            for number in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([polynomial_modulo(own, every[number]).tolist()], pa.list_(pa.int64()))],
                                                 ["id", "remainders"])

    tasks = min(len(moduli), spark.sparkContext.defaultParallelism)
    rows = spark.range(0, len(moduli), 1, tasks).mapInArrow(remainders, "id bigint, remainders array<bigint>").collect()
    whole = 1
    for modulus in moduli:
        whole *= modulus
    totals = [0] * (size + 1)
    for row in rows:
        modulus = moduli[row.id]
        others = whole // modulus
        weight = others * pow(others, -1, modulus)
        totals = [total + remainder * weight for total, remainder in zip(totals, row.remainders)]
    return [value - whole if 2 * value > whole else value for value in (total % whole for total in totals)]


def _variations(coefficients: list[int]) -> int:
    signs = [c > 0 for c in coefficients if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _roots_above(coefficients: list[int], number: int) -> int:
    """How many roots exceed a positive number: changes of sign of the polynomial moved there, as all roots are real."""
    power, moved = 1, []
    for coefficient in coefficients:
        moved.append(coefficient * power)
        power *= number
    for done in range(len(moved) - 1):
        for i in range(len(moved) - 2, done - 1, -1):
            moved[i] += moved[i + 1]
    return _variations(moved)


def largest_roots(coefficients: list[int], count: int, places: int = PLACES) -> list[int]:
    """The largest positive roots, falling, repeated ones repeated, in units of 2 to the minus ``places``, rounded up.

    ``coefficients`` belong to a polynomial of which all roots are real and none is negative, and the last is 1.
    """
    degree = len(coefficients) - 1
    scaled = [c << places * (degree - i) for i, c in enumerate(coefficients)]
    positive = _variations(coefficients)
    above = {0: positive, -scaled[degree - 1] + 1 if degree else 1: 0}
    roots = []
    for rank in range(1, min(count, positive) + 1):
        low = max(a for a, n in above.items() if n >= rank)
        high = min(a for a, n in above.items() if n < rank)
        while high - low > 1 and above[low] - above[high] > 1:
            middle = (low + high) // 2
            above[middle] = _roots_above(scaled, middle)
            low, high = (middle, high) if above[middle] >= rank else (low, middle)
        side = -1 if above[high] % 2 else 1  # the polynomial's sign between this root and the next higher one
        while high - low > 1:
            middle, value = (low + high) // 2, 0
            for coefficient in reversed(scaled):
                value = value * middle + coefficient
            low, high = (low, middle) if value * side >= 0 else (middle, high)
        roots.append(high)
    return roots


def eigenvectors(matrix: np.ndarray, roots: list[int], places: int = PLACES) -> np.ndarray:
    """One unit eigenvector per root as a row, exact to double precision; those of a repeated root are at right angles.

    The largest entry of each is positive.
    """
    size, found = len(matrix), []
    with localcontext() as context:
        context.prec = len(str(int(np.trace(matrix)) << places)) + 60
        for number, root in enumerate(roots):
            shifted = matrix * (1 << places)
            shifted[np.arange(size), np.arange(size)] -= root
            factors, order = _factored(np.frompyfunc(Decimal, 1, 1)(shifted))
            same = [vector for vector, other in zip(found, roots) if abs(other - root) <= 2]
            vector = np.frompyfunc(Decimal, 1, 1)(np.random.default_rng(number).integers(1, 1000, size).astype(object))
            for _ in range(3):
                vector = _solved(factors, order, vector)
                for other in same:
                    vector = vector - other * (vector @ other)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    rows = np.array(found, dtype=np.float64).reshape(len(roots), size)
    largest = np.take_along_axis(rows, np.abs(rows).argmax(axis=1)[:, None], axis=1) if size else rows
    return rows * np.sign(largest)


def _factored(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both triangular factors in one matrix, and the order of rows; a pivot of zero becomes one unit."""
    order = np.arange(len(matrix))
    for k in range(len(matrix)):
        pivot = k + int(np.abs(matrix[k:, k]).argmax())
        matrix[[k, pivot]], order[[k, pivot]] = matrix[[pivot, k]], order[[pivot, k]]
        if not matrix[k, k]:
            matrix[k, k] = Decimal(1)
        matrix[k + 1:, k] = matrix[k + 1:, k] / matrix[k, k]
        matrix[k + 1:, k + 1:] -= np.outer(matrix[k + 1:, k], matrix[k, k + 1:])
    return matrix, order


def _solved(factors: np.ndarray, order: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = right[order]
    for k in range(len(out)):
        out[k + 1:] -= factors[k + 1:, k] * out[k]
    for k in range(len(out) - 1, -1, -1):
        out[k] = out[k] / factors[k, k]
        out[:k] -= factors[:k, k] * out[k]
    return out
