"""Whitened components against double-precision linear algebra, and the exact steps against small known cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerpulse.llm import whitening


def by_component(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["component"], []).append(r)
    return out


def test_components_match_a_double_precision_solver(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 12)) @ np.diag(np.linspace(0.05, 0.6, 12)) + 0.3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [float("nan")] * 12), (904, [float("inf")] + [0.0] * 11), (5, rows[5][1]), (None, rows[6][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("n", F.lit("x")).withColumn("_v", F.lit(1))
    got = by_component(whitening.whitened_components(df, top=5))
    used = [v for i, v in rows + odd[-2:]]
    x = np.floor(64 * np.array(used)) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert sorted(got) == [1, 2, 3, 4, 5]
    for k, found in got.items():
        expected = (x - x.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        by_id = {r["vec_id"]: r for r in found}
        sign = np.sign(by_id[0]["whitened"] * expected[0])
        assert len(found) == 302 and {r["n"] for r in found} == {302}
        assert np.allclose([by_id[i]["whitened"] * sign for i in range(300)], expected[:300], atol=1e-9)
        assert np.isclose(by_id[0]["explained"], values[-k] / values.sum(), rtol=1e-12)
        assert by_id[0]["identity_error"] < 1e-10
        whole = [int(v) for v in x[7]]
        assert by_id[7]["deviation"] == sum((302 * v - int(s)) ** 2 for v, s in zip(whole, x.sum(axis=0), strict=True))
        assert by_id[None]["whitened"] == by_id[6]["whitened"]


def test_equal_eigenvalues_get_vectors_at_right_angles(spark):
    """Corners of a made-up box: two equal variances, one larger, one dimension without any."""
    rows = [(i, [float(i & 1), float(i >> 1 & 1), 2.0 * (i >> 2 & 1), 5.0]) for i in range(8)]
    got = by_component(whitening.whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>")))
    assert [round(got[k][0]["explained"], 12) for k in sorted(got)] == [round(4 / 6, 12), round(1 / 6, 12), round(1 / 6, 12)]
    assert got[1][0]["identity_error"] < 1e-12


def test_vectors_without_variance_or_rows_give_nothing(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened_components(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whitened_components(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whitening.whitened_components(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], schema))


def test_polynomial_and_roots_are_exact(spark):
    rng = random.Random(1)
    b = [[rng.randint(-(10**9), 10**9) for _ in range(5)] for _ in range(5)]
    a = [[sum(x * y for x, y in zip(r, s, strict=True)) for s in b] for r in b]
    coefficients = whitening.characteristic_polynomial(spark, a)
    trace = sum(a[i][i] for i in range(5))
    squares = sum(a[i][j] * a[j][i] for i in range(5) for j in range(5))
    assert coefficients[:3] == [1, -trace, (trace * trace - squares) // 2]
    assert whitening.characteristic_polynomial(spark, [[2, 0, 0], [0, 2, 0], [0, 0, 7]]) == [1, -11, 32, -28]
    roots = whitening.largest_roots([1, -11, 32, -28], 3)
    assert [(round(x / 2**bits, 12), times) for x, bits, times in roots] == [(7.0, 1), (2.0, 2)]


def test_products_too_large_for_doubles_are_exact():
    x = np.array([[2**31 + 1, 5], [2**31 + 3, -7]], dtype=np.int64)
    assert whitening._exact_product(x).tolist() == [[(2**31 + 1) ** 2 + (2**31 + 3) ** 2, 5 * (2**31 + 1) - 7 * (2**31 + 3)], [5 * (2**31 + 1) - 7 * (2**31 + 3), 74]]
