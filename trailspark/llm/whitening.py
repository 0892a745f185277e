"""Whitening of embeddings with exactly computed components.

Whitened vectors have uncorrelated entries of variance 1. Their axes are the
eigenvectors of the vectors' covariance, which are found without rounding in
the places where rounding hurts:

* Entries are rounded to whole numbers once. Their scatter (the covariance
  times the squared number of vectors) is then a matrix of integers, summed
  exactly over all tasks.
* Its characteristic polynomial is computed modulo many primes, each in a task
  of its own way through Hessenberg form, and put together by the Chinese
  remainder theorem.
* All roots of that polynomial are real, so the number of roots above a point
  equals the sign changes of the polynomial shifted there. Bisection on this
  count isolates each eigenvalue to as many digits as wanted.
* An eigenvector spans the null space of the scatter minus its eigenvalue;
  inverse iteration in decimal arithmetic finds it, at right angles to those
  before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import ceil, isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.llm.vectors import EXACT_BITS, as_integers, is_finite, whole_matrix
from trailspark.session import scratch_path, ship_with_tasks

ship_with_tasks(__name__)

#: Bits of each part in which sums too large for 64 bits travel.
PART_BITS = 48
#: Right bits of the largest eigenvalue, and digits of the arithmetic behind eigenvectors.
ROOT_BITS, DIGITS = 96, 50


# ------------------------------------------------------------- the scatter

def _sums(batches, scale: int):
    """Sums of entries (row -1) and of their products, cut into parts."""
    for batch in batches:
        x = whole_matrix(batch.column("vector"), scale)
        if not x.size:
            continue
        if float(np.abs(x).max()) ** 2 * len(x) >= 2 ** EXACT_BITS:
            x = as_integers(x)
        sums = np.vstack([x.sum(axis=0), x.T @ x])
        rows, columns = np.nonzero(sums)
        found = []
        for i, j, value in zip(rows.tolist(), columns.tolist(), sums[rows, columns].tolist()):
            value, part = int(value), 0
            while value:
                rest = value if abs(value) < 1 << 62 else value & (1 << PART_BITS) - 1
                found.append((i - 1, j, part, rest))
                value, part = value - rest >> PART_BITS, part + 1
        yield pa.record_batch([pa.array(c, t) for c, t in zip(
            zip(*found) if found else [[]] * 4, [pa.int32()] * 3 + [pa.int64()])], ["i", "j", "part", "value"])


def scatter(vectors: DataFrame, scale: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, the sum of each entry, and the integer scatter
    ``n * sum(x x') - sum(x) sum(x)'`` of the column ``vector``."""
    rows = vectors.select("vector").mapInArrow(
        lambda batches: _sums(batches, scale), "i int, j int, part int, value bigint")
    found = rows.groupBy("i", "j", "part").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    n, width = vectors.count(), 1 + max((r.j for r in found), default=-1)
    sums, products = [0] * width, np.zeros((width, width), object)
    for i, j, part, value in found:
        if i < 0:
            sums[j] += int(value) << PART_BITS * part
        else:
            products[i, j] += int(value) << PART_BITS * part
    return n, sums, n * products - np.outer(np.array(sums, object), np.array(sums, object))


# -------------------------------------------- the characteristic polynomial

def _is_prime(n: int) -> bool:
    return all(n % k for k in range(3, isqrt(n) + 1, 2))


def primes() -> Iterator[int]:
    """Odd primes below 2**31, from the largest down."""
    return (n for n in range(2 ** 31 - 1, 2, -2) if _is_prime(n))


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of ``det(x - matrix)`` modulo the prime ``p``, from that
    of 1 upwards."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for m in range(1, size - 1):  # similar matrices until all below the subdiagonal is 0
        below = np.flatnonzero(h[m:, m - 1])
        if not below.size:
            continue
        swap = [m + int(below[0]), m]
        h[swap[::-1]] = h[swap]
        h[:, swap[::-1]] = h[:, swap]
        factors = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factors[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factors % p).sum(axis=1)) % p
    leading = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    for k in range(size):
        chain, weights = 1, np.zeros(k + 1, np.int64)
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[:k + 1] % p).sum(axis=0)) % p
    return leading[size].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of ``det(x - matrix)`` of a symmetric matrix of
    Python integers, from that of 1 upwards."""
    size = len(matrix)
    # Coefficients are sums of minors, each at most a product of row lengths.
    longest = [isqrt(sum(v * v for v in row)) + 1 for row in matrix.tolist()]
    bound, moduli = 2 * prod(1 + x for x in longest), []
    for p in primes():
        if prod(moduli) > bound:
            break
        moduli.append(p)

    def reduce(batches):
        for batch in batches:
            chosen = batch.column("id").to_pylist()
            yield pa.record_batch([pa.array([moduli[i] for i in chosen], pa.int64()),
                                   pa.array([polynomial_modulo(matrix, moduli[i]) for i in chosen])],
                                  ["p", "rest"])

    rests = spark.range(len(moduli)).mapInArrow(reduce, "p bigint, rest array<bigint>").collect()
    whole, out = prod(moduli), [0] * (size + 1)
    for p, rest in rests:
        others = whole // p
        basis = others * pow(others, -1, p)
        out = [(a + basis * b) % whole for a, b in zip(out, rest)]
    return [a - whole if 2 * a > whole else a for a in out]


# --------------------------------------------------------------- its roots

def _roots_above(polynomial: list[int], at: int) -> int:
    """How many roots lie above ``at``, all roots being real."""
    shifted = list(polynomial)
    for start in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, start - 1, -1):
            shifted[k] += at * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int, bits: int = ROOT_BITS) -> list[Decimal]:
    """The ``most`` largest positive roots in falling order, repeated ones as
    often as they occur, of a polynomial with real roots only. The largest
    has ``bits`` right bits, the others as many places."""
    size = len(polynomial) - 1
    limit = 1 + max(-polynomial[-2], 0) if size else 1  # no root exceeds the sum of roots
    shift = max(0, bits - limit.bit_length())
    scaled = [c << shift * (size - k) for k, c in enumerate(polynomial)]
    out, top = [], limit << shift
    for i in range(min(most, _roots_above(polynomial, 0))):
        low, high = 0, top  # the root lies above low, and at most at high
        while high - low > 1:
            middle = low + high >> 1
            low, high = (middle, high) if _roots_above(scaled, middle) > i else (low, middle)
        top = high
        with localcontext(prec=DIGITS):
            out.append(Decimal(high) / (1 << shift))
    return out


# ---------------------------------------------------------- the components

def _solve(matrix: np.ndarray, right: np.ndarray, least: Decimal) -> np.ndarray:
    """Solve linear equations; pivots of 0 count as ``least``."""
    a = np.column_stack([matrix, right])
    size = len(a)
    for k in range(size):
        best = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
        a[[k, best]] = a[[best, k]]
        a[k, k] = a[k, k] or least
        a[k + 1:, k:] = a[k + 1:, k:] - np.outer(a[k + 1:, k] / a[k, k], a[k, k:])
    out = np.zeros(size, object)
    for k in range(size - 1, -1, -1):
        out[k] = (a[k, -1] - a[k, k + 1:size] @ out[k + 1:] if k + 1 < size else a[k, -1]) / a[k, k]
    return out


def null_vectors(matrix: np.ndarray, roots: list[Decimal], rounds: int = 2) -> np.ndarray:
    """Unit eigenvectors of a symmetric integer matrix for its eigenvalues
    ``roots``, a row each and at right angles to each other."""
    size, found = len(matrix), []
    with localcontext(prec=DIGITS):
        exact = np.frompyfunc(Decimal, 1, 1)(matrix)
        for i, root in enumerate(roots):
            shifted = exact - np.diag(np.full(size, root))
            # Any start will do that isn't at right angles to the component.
            v = np.array([Decimal(1 + (k * (2 * i + 3)) % 7) / (k + 1) for k in range(size)], object)
            for _ in range(rounds):
                v = _solve(shifted, v, root.scaleb(-DIGITS))
                for _ in range(2):
                    for u in found:
                        v = v - u * (u @ v)
                    v = v / (v @ v).sqrt()
            found.append(v)
    return np.array(found, float).reshape(len(found), size)


# --------------------------------------------------------------- whitening

@dataclass
class Whitening:
    """The axes found: a fixed-size table, whatever the number of vectors."""

    scale: int
    n: int
    sums: list[int]
    axes: np.ndarray  # a unit vector per component
    variances: np.ndarray
    explained: np.ndarray  # each component's share of the whole variance


def fit(vectors: DataFrame, components: int = 8, scale: int = 1024, vector: str = "embedding") -> Whitening:
    """Learn from all usable vectors; see :func:`whiten` for which they are.

    There are fewer than ``components`` where the vectors vary in fewer
    directions, and none for an empty table or equal vectors. The work grows
    with the fourth power of the vectors' length, not with their number."""
    rows = vectors.filter(is_finite(F.col(vector))).select(F.col(vector).alias("vector"))
    n, sums, matrix = scatter(rows, scale)
    trace = int(np.trace(matrix)) if len(matrix) else 0
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), components) if trace else []
    return Whitening(scale, n, sums, null_vectors(matrix, roots), np.array([float(r / n / n) for r in roots]),
                     np.array([float(r / trace) for r in roots]))


def whiten(vectors: DataFrame, model: Whitening, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, n, deviation, whitened)``, a row per usable row of ``vectors``.

    Entries count as ``floor(scale * x)``. ``whitened`` has a number per
    component. ``deviation`` is the squared distance to the mean, times the
    squared number ``n`` of vectors the model knows, and exact; it is null
    beyond 38 digits. Rows are left out whose vector is null or holds a null
    or a number that is not finite. Shorter vectors count as ending in zeros;
    entries beyond the model's are ignored. Repeated rows all return.
    """
    width = len(model.sums)
    mean = np.array([s / model.n for s in model.sums])
    axes = model.axes / np.sqrt(model.variances)[:, None]
    sums = np.array(model.sums, object)

    def project(batches):
        for batch in batches:
            x = whole_matrix(batch.column("vector"), model.scale, width)[:, :width]
            away = model.n * as_integers(x) - sums if width else as_integers(x)
            squares = [sum(v * v for v in row) for row in away.tolist()]
            yield pa.record_batch([
                batch.column("vec_id"),
                pa.array([Decimal(s) if s < 10 ** 38 else None for s in squares], pa.decimal128(38, 0)),
                pa.array(list((x - mean) @ axes.T), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    rows = vectors.filter(is_finite(F.col(vector))).select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    found = rows.mapInArrow(project, f"vec_id {dict(rows.dtypes)['vec_id']}, deviation decimal(38,0), whitened array<double>")
    return found.select("vec_id", F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened")


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """How far the covariance of the column ``whitened`` is from the identity:
    the largest difference of any entry. None without components or rows."""
    column = F.col("whitened")
    pairs = [F.abs(F.covar_pop(column[i], column[j]) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return whitened.agg(F.array_max(F.array(*pairs))).first()[0] if pairs else None


def whiten_table(vectors: DataFrame, components: int = 8, scale: int = 1024, vec_id: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """Fit and whiten one table: ``vec_id, component, n, deviation, whitened,
    explained, identity_error``, a row per usable vector and component."""
    spark = vectors.sparkSession
    model = fit(vectors, components, scale, vector)
    path = scratch_path(spark, "whitened")
    whiten(vectors, model, vec_id, vector).write.parquet(path)
    stored = spark.read.parquet(path)
    error = identity_error(stored, len(model.axes))
    shares = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    return stored.select("vec_id", "n", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
