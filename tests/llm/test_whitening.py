import math

import numpy as np
import pytest

from stationclimate.llm.whitening import (count_above, embedding_components, fit_whitening, leading_eigenvectors,
                                          usable_vectors, whiten)


def spread(values, seed=1):
    """A covariance with the given eigenvalues in random directions."""
    axes = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return axes @ np.diag(values) @ axes.T


def test_counts_of_eigenvalues_above_a_shift():
    matrix = spread([9.0, 4.0, 4.0, 1.0, 0.5, 0.0])
    assert [count_above(matrix, s) for s in (10, 5, 3, 0.7, 0.1, -1)] == [0, 1, 3, 4, 5, 6]
    assert count_above(np.array([[0.0, 2.0], [2.0, 0.0]]), 0) == 1
    assert count_above(np.zeros((3, 3)), 0) == 0


@pytest.mark.parametrize("values", [
    [5.0, 3.0, 2.0, 1.0], [4.0, 4.0, 4.0, 1.0], [1.0] * 6, [1e9, 1.0, 1e-3], [3.0, 3.0 - 1e-9, 1.0], [2.0, 0.0, 0.0]])
def test_leading_eigenvectors_match_a_full_decomposition(values):
    matrix = spread(values)
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenvectors(matrix, 10)
    positive = [v for v in values if v > 0]
    assert len(found) == len(positive)
    assert np.allclose(found, positive, atol=1e-10 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(positive)), atol=1e-10)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-10 * max(values))


def test_whitened_vectors_match_numpy(spark):
    entries = np.random.default_rng(3).normal(size=(300, 6)) * [9, 7, 5, 3, 2, 1]
    entries[7] = entries[8]
    odd = [(1000, None, 0), (1001, [1.0] * 5 + [math.nan], 0), (1002, [1.0] * 5 + [None], 0),
           (1003, [1.0] * 5 + [math.inf], 0), (1004, [1.0], 0), (1005, [], 0)]
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(entries)] + odd
    rows.append((None, rows[0][1], 0))
    embeddings = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, whitened int")
    vectors = usable_vectors(embeddings)
    model = fit_whitening(vectors, 4)
    x = np.floor(64 * np.vstack([entries, entries[:1]])).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(0)) @ axes / np.sqrt(values))[:, ::-1][:, :4]
    got = whiten(vectors, model).collect()
    assert len(got) == 301 and model.n == 301 and model.identity_error < 1e-10
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    by_id = {r.vec_id: r for r in got}
    whitened = np.array([by_id[i].whitened for i in [*range(300), None]])
    assert np.allclose(np.abs(whitened), np.abs(want), atol=1e-8)
    total = x.sum(0)
    assert all(by_id[i].deviation == sum((301 * int(v) - int(t)) ** 2 for v, t in zip(x[i], total)) for i in range(300))


def test_vectors_without_spread_and_without_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id bigint, embedding array<float>")
    line = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(5)], "vec_id bigint, embedding array<float>")
    for table, components in [(same, 0), (line, 1), (same.limit(0), 0)]:
        vectors = usable_vectors(table)
        model = fit_whitening(vectors)
        assert [len(r.whitened) for r in whiten(vectors, model).collect()] == [components] * table.count()


def test_stored_embeddings_have_all_components(spark, tmp_path):
    entries = np.random.default_rng(5).normal(size=(100, 40))
    spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(entries)], "vec_id bigint, embedding array<float>"
                          ).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = embedding_components(spark, str(tmp_path)).collect()
    assert len(got) == 3200 and {r.component for r in got} == set(range(1, 33))
    assert max(r.identity_error for r in got) < 1e-10
