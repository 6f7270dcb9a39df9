"""Whitening of vectors along principal components that come from an exact characteristic polynomial.

Entries are counted in whole steps, so sums and products over all vectors are exact integers. The characteristic
polynomial of their scatter is worked out modulo many primes, a few in each task, and put together by the Chinese
remainder theorem. All its roots are real, so the sign changes after a shift count the roots above a point exactly; the
largest ones are fenced in by halving. Inverse iteration at each root, corrected by exact residuals, gives its component.
The driver holds one matrix, a polynomial and a few vectors, whose size depends on the length of the vectors alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate
from math import comb, isqrt, ldexp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Steps stay below 2 ** STEP_BITS, so that a product of two halves of them, summed over LOT rows, is exact in a double.
STEP_BITS, HALF, LOT = 40, 20, 1 << 13
# Binary places behind the point of a root, and of a component while it is corrected.
ROOT_BITS, VECTOR_BITS = 64, 96
_SUM = T.DecimalType(38, 0)


@dataclass(frozen=True)
class Whitening:
    """What whitening takes from the fitted vectors: ``rows`` of them, each of ``size`` entries counted in steps of 1 / ``scale``.

    ``sums`` holds the total steps of each entry. Column i of ``axes`` is the unit vector of component i + 1,
    ``roots`` are the eigenvalues of ``rows ** 2`` times the covariance of the steps, and ``explained`` are the components'
    shares in all variance.
    """

    scale: int
    rows: int
    size: int
    sums: list[int]
    axes: np.ndarray
    roots: list[float]
    explained: list[float]


def is_sound(vector: Column, scale: int) -> Column:
    """Whether no entry is missing, not finite or of a size (2 ** 40 steps) that can't be summed exactly."""
    bound = F.lit(float(1 << STEP_BITS) / scale)
    return F.coalesce(F.forall(vector.cast("array<double>"), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < bound)), F.lit(False))


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 8, scale: int = 1024) -> Whitening | None:
    """The largest ``components`` of all sound vectors; fewer if the others have no variance, ``None`` without vectors.

    Vectors of the most frequent length count (the longer of two), empty ones never. An entry c counts as floor(``scale`` * c) steps.
    """
    sound = vectors.select(F.col(vector).cast("array<double>").alias("v")).where(is_sound(F.col("v"), scale) & (F.size("v") > 0))
    found = sound.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if found is None:
        return None
    size, rows = found
    sums, products = _moments(sound.where(F.size("v") == size), size, scale)
    scatter = [[rows * products[i][j] - sums[i] * sums[j] for j in range(size)] for i in range(size)]
    trace = sum(scatter[i][i] for i in range(size))
    roots = _largest_roots(_characteristic_polynomial(vectors.sparkSession, scatter), trace, components + 1) if trace else []
    axes = _components(scatter, roots, trace)[:, :components]
    largest = [r / (1 << ROOT_BITS) for r in roots[:components]]
    return Whitening(scale, rows, size, sums, axes, largest, [r / (trace << ROOT_BITS) for r in roots[:components]])


def _steps(batch: pa.RecordBatch, name: str, size: int, scale: int) -> np.ndarray:
    """A batch's vectors in whole steps, a row each."""
    return np.floor(batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(-1, size) * scale).astype(np.int64)


def _moments(sound: DataFrame, size: int, scale: int) -> tuple[list[int], list[list[int]]]:
    """Exact sums of the entries' steps and of their products."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products = np.zeros(size, object), np.zeros((size, size), object)
        for batch in batches:
            steps = _steps(batch, "v", size, scale)
            for lot in (steps[i : i + LOT] for i in range(0, len(steps), LOT)):
                high, low = (lot >> HALF).astype(float), (lot & ((1 << HALF) - 1)).astype(float)
                mixed = (high.T @ low).astype(np.int64).astype(object)
                sums += lot.sum(0).astype(object)
                products += ((high.T @ high).astype(np.int64).astype(object) << 2 * HALF) + ((mixed + mixed.T) << HALF) + (low.T @ low).astype(np.int64).astype(object)
        for i in range(size):
            yield pa.RecordBatch.from_arrays([pa.array([i] * (size - i + 1)), pa.array([-1, *range(i, size)]), pa.array(map(Decimal, [sums[i], *products[i, i:]]), pa.decimal128(38, 0))], names=["i", "j", "total"])

    schema = T.StructType([T.StructField("i", T.LongType()), T.StructField("j", T.LongType()), T.StructField("total", _SUM)])
    totals = {(r.i, r.j): int(r.total) for r in sound.mapInArrow(add_up, schema).groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    return [totals[i, -1] for i in range(size)], [[totals[min(i, j), max(i, j)] for j in range(size)] for i in range(size)]


def _primes(bits: int) -> list[int]:
    """The largest primes under 2 ** 31, as many as make a product of over ``bits`` bits."""
    count, top = bits // 30 + 1, 1 << 31
    small = np.ones(isqrt(top) + 1, bool)
    for q in range(2, isqrt(len(small)) + 1):
        small[q * q :: q] &= not small[q]
    first = top - 64 * count - 4096
    prime = np.ones(top - first, bool)
    for q in np.flatnonzero(small)[2:].tolist():
        prime[-first % q :: q] = False
    return (np.flatnonzero(prime)[-count:] + first).tolist()


def _polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime ``p``, lowest power first, by way of Hessenberg form."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(1, size - 1):
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        swap = [k + pivots[0], k]
        h[[k, swap[0]]] = h[swap]
        h[:, [k, swap[0]]] = h[:, swap]
        times = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - times[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * times % p).sum(1)) % p
    out = np.zeros((size + 1, size + 1), np.int64)  # row m: the polynomial of the first m rows and columns
    out[0, 0] = 1
    for m in range(size):
        out[m + 1, 1:] = out[m, :-1]
        chain, factors = 1, np.zeros(m + 1, np.int64)
        for i in range(m, -1, -1):
            factors[i] = int(h[i, m]) * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        out[m + 1] = (out[m + 1] - (factors[:, None] * out[: m + 1] % p).sum(0)) % p
    return out[size]


def _characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(x - matrix), lowest power first, of a matrix without negative eigenvalues."""
    size, trace = len(matrix), sum(row[i] for i, row in enumerate(matrix))
    largest = max(comb(size, k) * trace**k // size**k for k in range(size + 1)) + 1
    primes = _primes(largest.bit_length() + 1)
    whole = np.array(matrix, object)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_polynomial_modulo(whole, p).tolist() for p in batch.column("p").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array(found, pa.list_(pa.int64()))], names=["p", "rest"])

    dealt = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    value, modulus = np.zeros(size + 1, object), 1
    for p, rest in dealt.mapInArrow(work, "p long, rest array<bigint>").collect():
        value += modulus * ((np.array(rest, object) - value) * pow(modulus, -1, p) % p)
        modulus *= p
    return [v - modulus if 2 * v > modulus else v for v in value.tolist()]


def _roots_above(polynomial: list[int], point: int) -> int:
    """How many roots, all of them real, lie above ``point``, which is not negative."""
    power, rest = 1, []
    for c in polynomial:
        rest.append(c * power)
        power *= point or 1
    if point:  # the polynomial in units of ``point``, shifted by one
        rest.reverse()
        shifted = []
        while rest:
            *rest, last = accumulate(rest)
            shifted.append(last)
        rest = shifted
    signs = [c > 0 for c in rest if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _largest_roots(polynomial: list[int], bound: int, wanted: int) -> list[int]:
    """The ``wanted`` largest positive roots in falling order, repeated ones repeated, times 2 ** ROOT_BITS, rounded up.

    All roots are real and none is above ``bound``.
    """
    degree = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (degree - k) for k, c in enumerate(polynomial)]
    high = bound << ROOT_BITS
    found, spans = [], [(0, high, _roots_above(scaled, 0), 0)]
    while spans and len(found) < wanted:
        low, high, above_low, above_high = spans.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1 or high - low == 1:
            root = _fenced(scaled, low, high, above_high % 2 == 1) if high - low > 1 else high
            found += [root] * (above_low - above_high)
            continue
        middle = (low + high) // 2
        above = _roots_above(scaled, middle)
        spans += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:wanted]


def _fenced(polynomial: list[int], low: int, high: int, negative: bool) -> int:
    """The only root above ``low`` and up to ``high``, rounded up; the polynomial is ``negative`` or not just above it."""
    while high - low > 1:
        middle, value = (low + high) // 2, 0
        for c in reversed(polynomial):
            value = value * middle + c
        if value == 0:
            return middle
        low, high = (low, middle) if (value < 0) == negative else (middle, high)
    return high


def _components(matrix: list[list[int]], roots: list[int], trace: int) -> np.ndarray:
    """A unit eigenvector in each column, for each root. Roots that can't be told apart share an orthogonal set."""
    size, whole, unit = len(matrix), np.array(matrix, object), trace << ROOT_BITS
    axes = np.zeros((size, len(roots)))
    start = np.random.default_rng(1).normal(size=(size, len(roots)))
    at = 0
    while at < len(roots):
        end = at + 1
        while end < len(roots) and (roots[end - 1] - roots[end]) << 40 < unit:
            end += 1
        shifted = (whole << ROOT_BITS) - np.diag(np.array([roots[at]] * size, object))
        near = (shifted / unit).astype(float)
        basis = start[:, at:end]
        for _ in range(4):  # a shift just beside the root keeps the matrix regular
            basis = np.linalg.qr(np.linalg.solve(near - 1e-15 * np.eye(size), basis))[0]
        axes[:, at:end] = basis if end - at > 1 else _corrected(shifted, near, unit, basis)
        at = end
    return axes


def _corrected(shifted: np.ndarray, near: np.ndarray, unit: int, axis: np.ndarray) -> np.ndarray:
    """``axis`` moved towards the null space of ``shifted`` until its entries are right to the last place of a double."""
    size, exact = len(axis), np.array([int(ldexp(v, VECTOR_BITS)) for v in axis[:, 0]], object)
    bordered = np.block([[near, axis], [axis.T, np.zeros((1, 1))]])
    for _ in range(4):
        off = (shifted @ exact / (unit << VECTOR_BITS)).astype(float)
        step = np.linalg.lstsq(bordered, np.append(-off, 0), rcond=None)[0][:size]
        if not np.abs(step).max() < 1e-3:  # another root is too near
            break
        exact = exact + np.array([int(ldexp(v, VECTOR_BITS)) for v in step], object)
    return (exact / isqrt(int((exact * exact).sum()))).astype(float)[:, None]


def with_whitened(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """The sound vectors of the fitted length, plus ``deviation`` and ``whitened``.

    ``whitened`` has an entry for each component: the vector's steps less their mean, along the component, in units of its
    standard deviation. ``deviation`` is the exact sum of the squares of ``rows`` times the steps less ``sums``. Input
    columns with these names are replaced.
    """
    kept = [c for c in vectors.columns if c not in ("deviation", "whitened")]
    sound = vectors.select(*[f"`{c}`" for c in kept], F.col(vector).cast("array<double>").alias("_v")).where(is_sound(F.col("_v"), model.scale) & (F.size("_v") == model.size))
    schema = T.StructType([*sound.schema.fields[:-1], T.StructField("deviation", _SUM), T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    sums, turn = np.array(model.sums, object), model.axes / np.sqrt(np.array(model.roots))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _steps(batch, "_v", model.size, model.scale)
            largest = model.rows * int(np.abs(steps).max(initial=0)) + int(np.abs(sums).max())
            small = model.size * largest**2 < 1 << 63  # else Python's integers take over
            centred = model.rows * steps - sums.astype(np.int64) if small else model.rows * steps.astype(object) - sums
            whitened = centred.astype(float) @ turn
            deviation = pa.array(map(Decimal, (centred * centred).sum(1).tolist()), pa.decimal128(38, 0))
            lists = pa.ListArray.from_arrays(np.arange(len(steps) + 1, dtype=np.int32) * turn.shape[1], whitened.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], deviation, lists], names=schema.names)

    return sound.mapInArrow(work, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute entry of the covariance of ``whitened`` less the identity."""
    one = lambda i: F.col("whitened")[i]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    row = whitened.agg(*[F.covar_pop(one(i), one(j)) for i, j in pairs]).first()
    return max(abs(v - (i == j)) for (i, j), v in zip(pairs, row))
