"""Test whitening against a dense eigendecomposition, including repeated eigenvalues and very large means."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallylight.llm import queries
from tallylight.llm.eigen import leading_eigenpairs, tridiagonalise
from tallylight.llm.whitening import fit_whitening, identity_error, whiten

RNG = np.random.default_rng(7)
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [math.inf, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
]


def matrix_with_eigenvalues(eigenvalues) -> np.ndarray:
    basis, _ = np.linalg.qr(RNG.standard_normal((len(eigenvalues), len(eigenvalues))))
    matrix = basis * np.asarray(eigenvalues, float) @ basis.T
    return (matrix + matrix.T) / 2


MATRICES = {
    "one by one": np.array([[3.0]]),
    "two by two": np.array([[2.0, 1.0], [1.0, 2.0]]),
    "identity": np.eye(9),
    "diagonal with ties": np.diag([1.0, 5.0, 5.0, 2.0, 5.0, 1.0]),
    "equal blocks": np.kron(np.eye(4), matrix_with_eigenvalues([3, 2, 1])),
    "spread": matrix_with_eigenvalues(np.logspace(0, -9, 40)),
    "one value twenty times": matrix_with_eigenvalues([4.0] * 20 + [1.0] * 10),
    "a tight cluster": matrix_with_eigenvalues(1 + 1e-13 * np.arange(30)),
    "close pairs": np.diag(np.abs(np.arange(-10.0, 11)) + 2)
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "huge": 1e200 * matrix_with_eigenvalues([3, 2, 1]),
    "tiny": 1e-200 * matrix_with_eigenvalues([3, 2, 1]),
}


def make_embeddings(spark, vectors):
    table = pa.table({"vec_id": pa.array(range(len(vectors)), pa.int64())})
    df = spark.createDataFrame(
        table.append_column("embedding", pa.array(vectors, pa.list_(pa.float64())))
    )
    return df.repartition(3).withColumns(
        {name: F.lit(name) for name in ("whitened", "vector", "length", "count")}
    )


def collect_whitened(df, model) -> list:
    return [row.whitened for row in whiten(df, model).orderBy("vec_id").collect()]


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_match_a_dense_solver(name):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 25)

    expected = np.linalg.eigvalsh(matrix)[::-1][:25]
    np.testing.assert_allclose(
        eigenvalues / expected[0], expected / expected[0], atol=1e-14
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-12
    )
    np.testing.assert_allclose(
        (matrix @ eigenvectors - eigenvectors * eigenvalues) / expected[0],
        0,
        atol=1e-12,
    )


def test_sturm_count_equals_number_of_eigenvalues_below_shift():
    tridiagonal, _ = tridiagonalise(matrix_with_eigenvalues([-2, 0, 1, 1, 7]))
    assert tridiagonal.count_below(np.array([-3, -1, 0.5, 2, 8])).tolist() == [
        0,
        1,
        2,
        4,
        5,
    ]


def test_large_constant_offset_preserves_precision(spark):
    samples = np.round(RNG.standard_normal((400, 6)) @ RNG.standard_normal((6, 6)) * 50)
    df = make_embeddings(spark, (samples + 1e13).tolist())

    model = fit_whitening(df, 4)

    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(samples.T, bias=True))
    np.testing.assert_allclose(model.variances, eigenvalues[:1:-1], rtol=1e-11)
    expected = (
        (samples - samples.mean(axis=0))
        @ eigenvectors[:, :1:-1]
        / np.sqrt(eigenvalues[:1:-1])
    )
    np.testing.assert_allclose(
        np.abs(collect_whitened(df, model)), np.abs(expected), atol=1e-9
    )
    assert identity_error(df, model) < 1e-11


def test_excludes_invalid_and_wrong_dimension_vectors_but_counts_duplicates(spark):
    valid_vectors = [[0.0, 0.0, 1.0], [4.0, 0.0, 1.0], [4.0, 0.0, 1.0], [4.0, 0.0, 1.0]]
    df = make_embeddings(spark, [*valid_vectors, [1.0, 2.0], *INVALID_VECTORS])

    model = fit_whitening(df, 16)

    assert (model.rows, *model.variances, *model.explained) == pytest.approx((4, 3, 1))
    assert collect_whitened(df, model) == [
        *([pytest.approx(x / 3**0.5)] for x in (-3, 1, 1, 1)),
        *[None] * 7,
    ]


def test_whitens_components_with_equal_variance(spark):
    df = make_embeddings(spark, np.vstack([np.eye(5), -np.eye(5)]).tolist())
    model = fit_whitening(df, 5)
    np.testing.assert_allclose(
        np.cov(np.transpose(collect_whitened(df, model)), bias=True),
        np.eye(5),
        atol=1e-12,
    )


def test_identity_error_detects_drift(spark):
    vectors = RNG.standard_normal((50, 3))
    model = fit_whitening(make_embeddings(spark, vectors.tolist()), 3)
    assert identity_error(
        make_embeddings(spark, (2 * vectors).tolist()), model
    ) == pytest.approx(3)


@pytest.mark.parametrize(
    "vectors, expected",
    [([], []), (INVALID_VECTORS, [None] * 6), ([[1.0, 2.0]] * 3, [[]] * 3)],
)
def test_zero_variance_yields_no_components(spark, tmp_path, vectors, expected):
    df = make_embeddings(spark, vectors)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))

    assert collect_whitened(df, fit_whitening(df, 2)) == expected
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_report_matches_dense_reference_on_distinct_quantised_vectors(
    spark, sample_dir, tmp_path
):
    vectors = pq.read_table(f"{sample_dir}/embeddings.parquet")["embedding"].to_pylist()
    vectors += vectors[:3] * 40
    make_embeddings(spark, [*vectors, *INVALID_VECTORS, [3e38] * 64]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )

    report = (
        queries.whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )

    actual = {
        name: report[name].to_numpy().reshape(len(vectors), 16)
        for name in report.column_names
    }
    quantised = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    points = np.unique(quantised, axis=0)
    scaled_deviations = len(points) * quantised - points.sum(axis=0)
    eigenvalues, eigenvectors = (
        part[..., :-17:-1] for part in np.linalg.eigh(np.cov(points.T, bias=True))
    )
    expected = scaled_deviations / len(points) @ eigenvectors / np.sqrt(eigenvalues)
    assert (actual["n"] == len(points)).all() and (
        actual["component"] == np.arange(1, 17)
    ).all()
    assert (
        actual["deviation"].T == (scaled_deviations**2).sum(axis=1)
    ).all() and actual["identity_error"].max() < 1e-12
    np.testing.assert_allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] / expected[0]),
        expected,
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual["explained"][0], eigenvalues / points.var(axis=0).sum(), rtol=1e-10
    )
