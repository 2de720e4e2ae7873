import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm.whitening import fit_whitening, refined_eigenvectors, whiten


def test_eigenvectors_of_clustered_values():
    rng = np.random.default_rng(3)
    q, _ = np.linalg.qr(rng.normal(size=(12, 12)))
    for values in (np.arange(12, 0, -1.0), [5, 5 - 1e-7, 5 - 2e-7, 3, 3 - 1e-11, 2, 1, 1, 1, 0.5, 1e-6, 0], np.ones(12), np.zeros(12)):
        high = q.astype(np.longdouble)
        high = high + high @ (np.eye(12) - high.T @ high) / 2
        matrix = high * np.array(values, np.longdouble) @ high.T
        matrix = (matrix + matrix.T) / 2
        found, x = refined_eigenvectors(matrix)
        assert np.abs(found - np.array(values, np.longdouble)).max() < 1e-15
        assert np.abs(x.T @ x - np.eye(12)).max() < 1e-15
        assert np.abs(matrix @ x - x * found).max() < 1e-15


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(1)
    mixed = rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5)) + 300
    rows = [(i, [float(v) for v in r], "old") for i, r in enumerate(mixed)]
    rows += [(1000 + i, rows[7][1], "old") for i in range(500)]  # copies count once
    rows += [(2000, None, None), (2001, [1.0, None, 1.0, 1.0, 1.0], None), (2002, [1.0, float("nan"), 1.0, 1.0, 1.0], None)]
    rows += [(2003, [float("-inf")] * 5, None), (2004, [], None)]
    vectors = spark.createDataFrame(rows, "id int, v array<float>, Deviation string")
    fitted = fit_whitening(vectors, "v")
    x = np.floor(64 * np.array([r[1] for r in rows[:400]], np.float32).astype(float)) + 1_000_000
    assert fitted.count == 400 and fitted.sums == x.sum(axis=0).astype(int).tolist()
    assert fitted.identity_error < 1e-12
    out = whiten(vectors, fitted, "v", components=4)
    assert out.columns == ["id", "v", "deviation", "whitened"]
    found = {r["id"]: r for r in out.collect()}
    assert len(found) == 900 and found[7]["whitened"] == found[1499]["whitened"]
    w = np.array([found[i]["whitened"] for i in range(400)])
    assert np.abs(w.T @ w / 400 - np.eye(4)).max() < 1e-10 and np.abs(w.mean(axis=0)).max() < 1e-10
    variances = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert fitted.variances == pytest.approx(variances) and fitted.total_variance == pytest.approx(variances.sum())
    sums = [int(s) for s in x.sum(axis=0)]
    assert all(r["deviation"] == sum((400 * int(v) - s) ** 2 for v, s in zip(x[i], sums)) for i, r in found.items() if i < 400)


def test_degenerate_tables(spark):
    vectors = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], "id int, v array<double>")
    assert fit_whitening(vectors.limit(0), "v") is None
    alone = fit_whitening(vectors, "v")
    assert [r["whitened"] for r in whiten(vectors, alone, "v").collect()] == [[], []]
    line = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)], "id int, v array<double>")
    assert [len(r["whitened"]) for r in whiten(line, fit_whitening(line, "v"), "v").collect()] == [1] * 4
    far = line.withColumn("v", F.transform("v", lambda c: c * 1e9))  # products beyond a long
    assert np.std([r["whitened"][0] for r in whiten(far, fit_whitening(far, "v"), "v").collect()]) == pytest.approx(1)
