import numpy as np
import pytest

from ledgerloom.llm import whitening


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


@pytest.mark.parametrize("count_copies", [True, False])
def test_equals_plain_computation(spark, count_copies):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3000, 3000, (90, 12)) @ rng.integers(-3, 4, (12, 12)) + 100_000
    vectors[20:50] = vectors[3]
    odd = [(900, None), (901, [None] * 12), (902, [])]
    rows = table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)] + odd).selectExpr("*", "'x' as n", "7 as other")
    found = whitening.whiten(rows, most=8, count_copies=count_copies).orderBy("vec_id", "component").toPandas()
    fit = vectors if count_copies else np.unique(vectors, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    variances, axes = variances[::-1], axes[:, ::-1]
    want = (vectors - total / n) @ axes[:, :8] / np.sqrt(variances[:8])
    got = found["whitened"].to_numpy().reshape(90, 8)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert found["component"].tolist() == [*range(1, 9)] * 90
    assert [int(d) for d in found["deviation"][::8]] == [sum(int(x) ** 2 for x in n * v - total) for v in vectors]
    assert np.allclose(found["explained"][:8], variances[:8] / variances.sum(), rtol=1e-9)
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9 and set(found["other"]) == {7}


def test_huge_deviations_stay_exact():
    vectors = np.array([[2**40, 5], [0, 7], [3, 2**39]])
    total = vectors.sum(axis=0)
    want = [sum((3 * int(x) - int(s)) ** 2 for x, s in zip(v, total, strict=True)) for v in vectors]
    assert whitening.squared_deviation(vectors, 3, total) == want


def test_odd_tables(spark):
    assert whitening.whiten(table(spark, [(1, None)])).collect() == []
    single = whitening.whiten(table(spark, [(1, [5, 6]), (1, [5, 6])])).collect()
    assert [(r["component"], r["whitened"], r["explained"], r["deviation"]) for r in sorted(single)] == [
        (1, None, 0.0, 0), (1, None, 0.0, 0), (2, None, 0.0, 0), (2, None, 0.0, 0)
    ]
    lengths = whitening.whiten(table(spark, [(1, [1]), (2, [3]), (3, [1, 9]), (4, [5, 1])])).collect()
    assert sorted((r["vec_id"], r["component"], r["n"]) for r in lengths) == [
        (1, 1, 2), (2, 1, 2), (3, 1, 2), (3, 2, 2), (4, 1, 2), (4, 2, 2)
    ]
