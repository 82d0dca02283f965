"""Tests for whitening against NumPy's eigensolver and exact integer arithmetic."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from courtform.llm import eigen, queries, whitening
from tests.checks import collect_rows

INVALID_VECTORS = [None, [1.0, None], [math.nan, 0.0], [0.0, -math.inf]]


def _make_embeddings_table(
    vectors: list, element_type: pa.DataType = pa.float64()
) -> pa.Table:
    return pa.table(
        {
            "vec_id": pa.array(range(len(vectors)), "int64"),
            "embedding": pa.array(vectors, pa.list_(element_type)),
        }
    )


def _generate_correlated_vectors(
    count: int, dimension: int, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, dimension)) @ rng.normal(size=(dimension, dimension))


@pytest.mark.parametrize(
    ("count", "width"), [(1, 1), (9, 2), (3, 7), (40, 33), (300, 64), (20, 64)]
)
def test_eigenpairs_match_lapack_and_are_truncated_to_rank(count, width):
    sample = _generate_correlated_vectors(count, width)
    scatter = sample.T @ sample
    rank = min(count, width)
    factor, permutation = eigen.pivoted_cholesky(scatter)
    assert np.array_equal(factor, np.tril(factor)) and np.all(
        np.diff(factor.diagonal()) <= 0
    )
    assert np.allclose(
        factor @ factor.T, scatter[np.ix_(permutation, permutation)], rtol=0, atol=1e-9
    )

    eigenvalues, eigenvectors = eigen.eigenpairs(scatter)
    assert np.allclose(
        eigenvalues, np.linalg.eigvalsh(scatter)[::-1][:rank], rtol=1e-9, atol=1e-9
    )
    assert np.allclose(eigenvectors.T @ eigenvectors, np.eye(rank), rtol=0, atol=1e-13)
    assert np.allclose(
        scatter @ eigenvectors,
        eigenvectors * eigenvalues,
        rtol=0,
        atol=1e-13 * eigenvalues[0],
    )


def test_tiny_eigenvalues_keep_relative_accuracy_and_repeated_ones_yield_orthonormal_basis():
    sample = np.random.default_rng(1).normal(size=(50, 4))
    scales = np.array([1e-12, 1e12, 1.0, 1e-6])
    eigenvalues, _ = eigen.eigenpairs((sample * scales).T @ (sample * scales))
    assert eigenvalues.prod() == pytest.approx(
        np.linalg.det(sample.T @ sample) * scales.prod() ** 2, rel=1e-12, abs=0
    )
    eigenvalues, eigenvectors = eigen.eigenpairs(np.eye(3) + 1)
    assert np.allclose(eigenvalues, [4, 1, 1]) and np.allclose(
        eigenvectors.T @ eigenvectors, np.eye(3)
    )


def test_whitens_vectors_with_large_mean_and_skips_invalid_rows(spark):
    sample = np.column_stack(
        [1e8 + _generate_correlated_vectors(500, 5), np.full(500, 0.1)]
    )
    passthrough_columns = dict.fromkeys(
        ["vector", "cell", "part", "whitened"], lit("own")
    )
    df = (
        spark.createDataFrame(
            _make_embeddings_table([*sample.tolist(), *INVALID_VECTORS])
        )
        .repartition(7)
        .withColumns(passthrough_columns)
    )
    model = whitening.fit(df)
    assert (model.count, len(model.variances)) == (500, 5)
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(sample[:, :5].T, bias=True))[::-1], rel=1e-9
    )

    actual = sorted(
        collect_rows(whitening.whiten(df, model, output="white")),
        key=lambda row: row["vec_id"],
    )
    assert [row["white"] for row in actual[500:]] == [None] * 4 and {
        row["whitened"] for row in actual
    } == {"own"}
    assert np.allclose(
        np.cov([row["white"] for row in actual[:500]], rowvar=False, bias=True),
        np.eye(5),
        atol=1e-9,
    )
    assert whitening.identity_error(df, model) < 1e-9
    assert whitening.identity_error(df.filter("vec_id < 9"), model) > 0.1


def test_oversized_vectors_raise_in_fit_and_whiten_to_null(spark):
    df = spark.createDataFrame(
        _make_embeddings_table([[1.0], [3.0], [0.5] * (whitening.MAX_DIMENSIONS + 1)])
    )
    with pytest.raises(ValueError, match="4097 dimensions"):
        whitening.fit(df)
    whitened_df = whitening.whiten(df, whitening.fit(df.filter("vec_id < 2"))).orderBy(
        "vec_id"
    )
    assert [row.whitened for row in whitened_df.collect()] == [
        pytest.approx([-1.0]),
        pytest.approx([1.0]),
        None,
    ]


def _assert_query_matches_reference(spark, data_dir) -> None:
    quantized = {
        row["vec_id"]: [math.floor(256 * value) for value in row["embedding"]]
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
        if row["embedding"] is not None
        and None not in row["embedding"]
        and np.isfinite(row["embedding"]).all()
    }
    dimension = max(map(len, quantized.values()))
    quantized = {
        vec_id: (*vector, *[0] * (dimension - len(vector)))
        for vec_id, vector in quantized.items()
    }
    distinct_vectors = np.array(list(set(quantized.values())))
    count = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0).tolist()
    eigenvalues, eigenvectors = (
        part[..., ::-1]
        for part in np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))
    )
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(dimension)]
    )

    actual = collect_rows(queries.whitened_embeddings(spark, str(data_dir)))
    expected_keys = product(quantized, range(1, min(4, count - 1) + 1))
    assert sorted((row["vec_id"], row["component"]) for row in actual) == sorted(
        expected_keys
    )
    for row in actual:
        vector, component_index = quantized[row["vec_id"]], row["component"] - 1
        deviation = sum(
            (count * value - total) ** 2 for value, total in zip(vector, sums)
        )
        assert (row["n"], row["wide_deviation"]) == (count, deviation)
        assert row["deviation"] == (deviation if deviation < 2**63 else None)
        projected = (vector - np.divide(sums, count)) @ eigenvectors[:, component_index]
        assert row["whitened"] == pytest.approx(
            projected / math.sqrt(eigenvalues[component_index]), abs=1e-9
        )
        assert (
            row["explained"]
            == pytest.approx(
                eigenvalues[component_index] / eigenvalues.sum(), rel=1e-11
            )
            and row["identity_error"] < 1e-11
        )


def test_query_matches_reference_on_sample_table(spark, data_dir):
    _assert_query_matches_reference(spark, data_dir)


@pytest.mark.parametrize(("count", "scale"), [(1, 1.0), (60, 1.0), (60, 1e5)])
def test_query_deduplicates_quantized_vectors_before_fitting(
    spark, tmp_path, count, scale
):
    vectors = (scale * _generate_correlated_vectors(count, 6)).tolist()
    near_zero_vectors = [[], [0.0, -0.0, 0.001], [0.0] * 6]
    table = _make_embeddings_table(
        [
            *vectors,
            *[vectors[0]] * 30,
            *near_zero_vectors,
            [0.5, -0.001],
            *INVALID_VECTORS,
        ],
        pa.float32(),
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    _assert_query_matches_reference(spark, tmp_path)


@pytest.mark.parametrize("vectors", [[], [*INVALID_VECTORS, [0.5, 0.25], [0.5, 0.25]]])
def test_zero_variance_input_returns_no_rows(spark, tmp_path, vectors):
    pq.write_table(_make_embeddings_table(vectors), tmp_path / "embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).isEmpty()
