"""Whitened principal components of embeddings, from an exact characteristic polynomial.

Entries are scaled to whole numbers, so the scatter matrix of a table of any size is exact, however
Spark splits the sums. The eigenvalues are the roots of its characteristic polynomial, which is
found modulo many primes, one task each, by reduction to Hessenberg form, and put together by the
Chinese remainder theorem. All its roots are real, so the sign changes of the polynomial shifted to
x count the roots above x; halving intervals isolates each root to about 39 digits. A component
spans the null space of the matrix less its eigenvalue, found by inverse iteration with 60 digits.

Only sums by pairs of dimensions reach the driver. Their number depends on the vectors' length, not
on the rows. The method suits lengths up to some hundreds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 64
_ROOT_BITS = 130
_DIGITS = 60
_ROWS = 2_000  # vectors worked on at once in a task


@dataclass
class Components:
    """What whitening needs: number of vectors, sums by dimension, eigenvalues of n * n * covariance, unit vectors as columns."""

    n: int
    sums: list[int]
    total: int
    values: list[float]
    vectors: np.ndarray


def _vectors(df: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has only finite entries, at least one."""
    usable = F.forall("_v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.withColumn("_v", F.col(vector).cast("array<double>")).where((F.size("_v") > 0) & usable)


def _whole(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Entries as whole numbers, some rows at a time."""
    for start in range(0, len(batch), _ROWS):
        part = batch.slice(start, _ROWS)
        values = part["_v"].flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
        yield np.floor(SCALE * values).astype(np.int64), part


def _exact_product(x: np.ndarray) -> np.ndarray:
    """x transposed times x, in doubles where they are exact, else in Python's whole numbers."""
    top = int(np.abs(x).max())
    if top * top * len(x) < 1 << 53:
        real = x.astype(np.float64)
        return (real.T @ real).astype(np.int64).astype(object)
    return x.astype(object).T @ x.astype(object)


def _pair_sums(rows: DataFrame, size: int) -> list[list[int]]:
    """Sums over all rows of the products of any two dimensions; the last dimension is 1 in every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), dtype=object)
        for batch in batches:
            for x, _ in _whole(batch):
                total += _exact_product(np.hstack((x, np.ones((len(x), 1), dtype=np.int64))))
        i, j = np.triu_indices(size + 1)
        sums = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], names=["i", "j", "total"])

    parts = rows.select("_v").mapInArrow(run, "i int, j int, total decimal(38,0)")
    out = [[0] * (size + 1) for _ in range(size + 1)]
    for i, j, total in parts.groupBy("i", "j").agg(F.sum("total")).collect():
        out[i][j] = out[j][i] = int(total)
    return out


def _is_prime(n: int) -> bool:
    """Exact for numbers below 3,215,031,751."""
    if n % 2 == 0:
        return n == 2
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def polynomial_modulo(matrix: list[list[int]], p: int) -> list[int]:
    """Coefficients, highest power first, of det(x - matrix) modulo a prime below 2 ** 31."""
    h = np.array([[v % p for v in row] for row in matrix], dtype=np.int64)
    d = len(h)
    for m in range(1, d - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        pivot = m + int(below[0])
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factor = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factor[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factor % p).sum(axis=1)) % p
    # The polynomial of each leading block follows from those of the smaller ones; lowest power first.
    found = np.zeros((d + 1, d + 1), dtype=np.int64)
    found[0, 0] = 1
    for k in range(1, d + 1):
        found[k, 1:] = found[k - 1, :-1]
        weight, weights = 1, [int(h[k - 1, k - 1])]
        for i in range(k - 2, -1, -1):
            weight = weight * int(h[i + 1, i]) % p
            weights.append(int(h[i, k - 1]) * weight % p)
        earlier = found[k - 1 :: -1] * np.array(weights, dtype=np.int64)[:, None] % p
        found[k] = (found[k] - earlier.sum(axis=0)) % p
    return found[d, ::-1].tolist()


def characteristic_polynomial(spark, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients, highest power first, of det(x - matrix) for a scatter matrix (no negative eigenvalue)."""
    d, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    bound = max(math.comb(d, k) * trace**k // d**k + 1 for k in range(d + 1))
    primes, modulus, candidate = [], 1, (1 << 31) - 1
    while modulus <= bound:
        if _is_prime(candidate):
            primes.append(candidate)
            modulus *= candidate
        candidate -= 2
    residues = spark.sparkContext.parallelize(primes, min(len(primes), 64)).map(lambda p: (p, polynomial_modulo(matrix, p))).collect()
    sums = [0] * (d + 1)
    for p, found in residues:
        rest = modulus // p
        unit = rest * pow(rest, -1, p)
        for k, c in enumerate(found):
            sums[k] += (-c if k % 2 else c) * unit  # signs alternate, so these are never negative
    return [(-1) ** k * (s % modulus) for k, s in enumerate(sums)]


def _roots_above(polynomial: list[int], x: int, bits: int) -> int:
    """How many roots, all real, lie above x / 2 ** bits: the sign changes of the polynomial moved there."""
    c = [a << (bits * k) for k, a in enumerate(polynomial)]
    for end in range(len(c), 1, -1):
        for k in range(1, end):
            c[k] += c[k - 1] * x
    signs = [a > 0 for a in c if a]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def _is_negative(polynomial: list[int], x: int, bits: int) -> bool | None:
    value = 0
    for k, a in enumerate(polynomial):
        value = value * x + (a << (bits * k))
    return value < 0 if value else None


def largest_roots(polynomial: list[int], top: int) -> list[tuple[int, int, int]]:
    """(x, bits, times) of the largest positive roots, falling, until top are found; the root is x / 2 ** bits.

    Roots that agree in their first _ROOT_BITS bits count as one that occurs several times.
    """
    high = -polynomial[1] + 1 if len(polynomial) > 1 else 1
    out, found = [], 0
    todo = [(0, high, 0, _roots_above(polynomial, 0, 0), 0)]  # roots in (low, high], with the counts above both
    while todo and found < top:
        low, high, bits, above_low, above_high = todo.pop()
        while above_low > above_high and (high - low) << _ROOT_BITS > low:
            if high - low == 1:
                low, high, bits = 2 * low, 2 * high, bits + 1
            middle = (low + high) // 2
            if above_low - above_high == 1:
                negative = _is_negative(polynomial, middle, bits)
                above = above_high + (negative is not None and negative != bool(above_high % 2))
            else:
                above = _roots_above(polynomial, middle, bits)
            if above_high < above < above_low:
                todo.append((low, middle, bits, above_low, above))
            if above > above_high:
                low, above_low = middle, above
            else:
                high = middle
        if above_low > above_high:
            out.append((low + high, bits + 1, above_low - above_high))
            found += above_low - above_high
    return out


def null_space(matrix: list[list[int]], x: int, bits: int, times: int) -> list[list[float]]:
    """Unit vectors at right angles that the matrix only stretches by its eigenvalue x / 2 ** bits, which occurs so many times."""
    d, rng = len(matrix), Random(x)
    with localcontext() as context:
        context.prec = _DIGITS
        scale = Decimal(sum(matrix[i][i] for i in range(d)))
        root = Decimal(x) / Decimal(1 << bits) / scale
        start = [[Decimal(rng.randint(1, 1 << 30)) for _ in range(times)] for _ in range(d)]
        for _ in range(2):
            a = np.array([[Decimal(v) / scale for v in row] + start[i] for i, row in enumerate(matrix)], dtype=object)
            a[np.arange(d), np.arange(d)] -= root
            for k in range(d):
                pivot = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
                a[[k, pivot]] = a[[pivot, k]]
                if not a[k, k]:
                    a[k, k] = Decimal(10) ** -_DIGITS
                if k + 1 < d:
                    a[k + 1 :, k:] -= np.outer(a[k + 1 :, k] / a[k, k], a[k, k:])
            found = np.zeros((d, times), dtype=object)
            for k in range(d - 1, -1, -1):
                found[k] = (a[k, d:] - (a[k, k + 1 : d] @ found[k + 1 :] if k + 1 < d else 0)) / a[k, k]
            units: list[np.ndarray] = []
            for column in found.T:
                column = column / max(abs(v) for v in column)
                for _ in range(2):
                    for u in units:
                        column = column - u * (u @ column)
                units.append(column / (column @ column).sqrt())
            start = [[u[i] for u in units] for i in range(d)]
    return [[float(v) for v in u] for u in units]


def fit(df: DataFrame, vector: str = "embedding", top: int = 32) -> Components | None:
    """Components of all usable vectors, by falling eigenvalue; those with eigenvalue zero have no whitened form and are left out.

    None if there is no usable vector. Vectors of different lengths are an error.
    """
    spark, rows = df.sparkSession, _vectors(df, vector)
    shortest, longest = rows.agg(F.min(F.size("_v")), F.max(F.size("_v"))).first()
    if shortest is None:
        return None
    if shortest != longest:
        raise ValueError(f"vectors have {shortest} to {longest} entries")
    products = _pair_sums(rows, longest)
    n, sums = products[-1][-1], products[-1][:-1]
    scatter = [[n * products[i][j] - sums[i] * sums[j] for j in range(longest)] for i in range(longest)]
    total = sum(scatter[i][i] for i in range(longest))
    if not total:
        return Components(n, sums, 0, [], np.zeros((longest, 0)))
    roots = largest_roots(characteristic_polynomial(spark, scatter), top)
    spaces = spark.sparkContext.parallelize(roots, min(len(roots), 64)).map(lambda r: null_space(scatter, *r)).collect()
    values = [x / (1 << bits) for x, bits, times in roots for _ in range(times)]
    return Components(n, sums, total, values[:top], np.array([v for space in spaces for v in space][:top]).T)


def _whitened(x: np.ndarray, model: Components) -> tuple[np.ndarray, pa.Array]:
    """(whitened vectors, exact squared distance of n * x from the sums) of some rows."""
    top = model.n * int(np.abs(x).max()) + max(map(abs, model.sums))
    exact = np.int64 if top * top * x.shape[1] < 1 << 63 else object
    centred = x.astype(exact) * model.n - np.array(model.sums, dtype=exact)
    distance = (centred * centred).sum(axis=1)
    distance = pa.array(distance).cast(pa.decimal128(38, 0)) if exact is np.int64 else pa.array(map(Decimal, distance), pa.decimal128(38, 0))
    # Both sides are n times too large: the distances from the mean, and the roots of the eigenvalues.
    return centred.astype(np.float64) @ (model.vectors / np.sqrt(model.values)), distance


def _identity_error(rows: DataFrame, model: Components) -> float:
    """The largest difference between the whitened vectors' covariance and the identity."""
    k = len(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            for x, _ in _whole(batch):
                white = np.hstack((_whitened(x, model)[0], np.ones((len(x), 1))))
                total += white.T @ white
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], names=["i", "j", "total"])

    sums = np.zeros((k + 1, k + 1))
    for i, j, total in rows.select("_v").mapInArrow(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total")).collect():
        sums[i, j] = total
    mean = sums[k, :k] / model.n
    return float(np.abs(sums[:k, :k] / model.n - np.outer(mean, mean) - np.eye(k)).max())


def whitened_components(df: DataFrame, key: Column | str = "vec_id", vector: str = "embedding", top: int = 32) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for every usable vector and component.

    An entry c counts as floor(64 * c). n is the number of usable vectors, deviation the exact sum
    of squares of n * x less the sums by dimension, whitened the centred vector on the component in
    standard deviations, explained the component's share of the variance. identity_error, the same
    in all rows, is how far the covariance of all whitened vectors is from the identity.

    Vectors that are null, empty or hold a null, NaN or infinite entry give no rows, nor do
    components without variance. Repeated rows count each time, a null key stays null, an empty
    table gives no rows, and other columns are ignored.
    """
    key = F.col(key) if isinstance(key, str) else key
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    model = fit(df, vector, top)
    if model is None or not model.values:
        return df.sparkSession.createDataFrame([], schema)
    rows = _vectors(df.select(key.cast("long").alias("vec_id"), vector), vector).select("vec_id", "_v")
    error, k = _identity_error(rows, model), len(model.values)
    explained = np.array([v / model.total for v in model.values])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, part in _whole(batch):
                white, distance = _whitened(x, model)
                each = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["vec_id"].take(each), pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                        pa.array(np.full(len(each), model.n)), distance.take(each), pa.array(white.ravel()),
                        pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error)),
                    ],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.mapInArrow(run, schema)
