"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance.

Each task computes partial sums, first for the mean and then for the scatter matrix, and Spark aggregates
them element-wise. The only matrix collected to the driver is the d x d scatter matrix, for ``eigen``.
Applying a model requires no shuffle.

A vector is invalid if it is null or contains a null or non-finite element. Vectors shorter than the
longest, including empty ones, are zero-padded.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, size, when

from courtform.llm.eigen import eigenpairs
from courtform.llm.tasks import make_batch_udf, limit_arrow_batch_size, lists

# The scatter matrix is held in each task and collected to the driver: 128 MB at this size.
MAX_DIMENSIONS = 4096

_MAX_CELLS_PER_BATCH = 1 << 20
# A dimension whose standard deviation is below this fraction of its mean is constant up to rounding error in the mean.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted model. ``components`` has one column per entry of ``variances``; ``total_variance`` covers all dimensions."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def is_valid_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all its elements are non-null and finite."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")).eqNullSafe(
        True
    )


def _iter_matrix_batches(vectors: pa.Array, num_dims: int) -> Iterator[np.ndarray]:
    """Yield matrices of bounded size with one row per vector. Null vectors become rows of zeros."""
    batch_size = _MAX_CELLS_PER_BATCH // max(num_dims, 1)
    for start in range(0, len(vectors), batch_size):
        batch = vectors[start : start + batch_size]
        matrix = np.zeros((len(batch), num_dims))
        matrix[
            np.arange(num_dims) < batch.value_lengths().fill_null(0).to_numpy()[:, None]
        ] = batch.flatten()
        yield matrix


def _sum_over_batches(
    vectors: DataFrame,
    num_dims: int,
    num_cells: int,
    batch_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``batch_fn``, which maps a matrix of vectors to ``num_cells`` values, over a single-column DataFrame."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(num_cells)
        for batch in batches:
            for matrix in _iter_matrix_batches(batch[0], num_dims):
                total += batch_fn(matrix).ravel()
        for start in range(0, num_cells, _MAX_CELLS_PER_BATCH):
            nonzero_indices = start + np.flatnonzero(
                total[start : start + _MAX_CELLS_PER_BATCH]
            )
            yield pa.record_batch(
                {"cell": nonzero_indices, "part": total[nonzero_indices]}
            )

    limit_arrow_batch_size(vectors.sparkSession)
    partial_sums = vectors.mapInArrow(sum_partition, "cell long, part double")
    cell_sums = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    total = np.zeros(num_cells)
    total[cell_sums["cell"].to_numpy()] = cell_sums["total"].to_numpy()
    return total


def compute_moments(df: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and scatter matrix of the valid vectors. Vectors are centred before multiplication."""
    vectors = df.filter(is_valid_vector(col(column))).select(
        col(column).cast("array<double>").alias("vector")
    )
    count, num_dims = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()
    if num_dims > MAX_DIMENSIONS:
        raise ValueError(
            f"A vector has {num_dims} dimensions, and {MAX_DIMENSIONS} is the most that can be whitened"
        )
    mean = _sum_over_batches(
        vectors, num_dims, num_dims, lambda matrix: matrix.sum(axis=0)
    ) / max(count, 1)

    def compute_upper_scatter(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - mean
        return np.triu(centred.T @ centred)

    upper = _sum_over_batches(
        vectors, num_dims, num_dims * num_dims, compute_upper_scatter
    ).reshape(num_dims, num_dims)
    return count, mean, upper + np.triu(upper, 1).T


def fit(
    df: DataFrame, column: str = "embedding", num_components: int | None = None
) -> WhiteningModel:
    """Fit the top ``num_components`` (default: all) on the valid vectors, using population variance (divisor n).

    Duplicate vectors each count, so deduplicate first to avoid biasing the model. Zero-variance directions
    are dropped: an empty DataFrame or a single vector yields no components. Components with equal variance
    form an arbitrary orthogonal basis of their eigenspace. Other columns are not read.
    """
    count, mean, scatter = compute_moments(df, column)
    if not np.isfinite(scatter).all():
        raise ValueError("The vectors are too large for their squares to be summed")
    has_variance = scatter.diagonal() > count * (_ROUNDING_TOLERANCE * mean) ** 2
    scatter *= np.outer(has_variance, has_variance)
    eigenvalues, eigenvectors = eigenpairs(scatter)
    divisor = max(count, 1)
    return WhiteningModel(
        count,
        mean,
        eigenvectors[:, :num_components],
        eigenvalues[:num_components] / divisor,
        scatter.trace() / divisor,
    )


def _make_whitening_fn(
    spark: SparkSession, model: WhiteningModel
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast the model and return a function that whitens the rows of a matrix on the executors."""
    model_broadcast = spark.sparkContext.broadcast(
        (model.mean, model.components / np.sqrt(model.variances))
    )

    def project(matrix: np.ndarray) -> np.ndarray:
        mean, whitening_matrix = model_broadcast.value
        return (matrix - mean) @ whitening_matrix

    return project


def _is_compatible_vector(vector: Column, model: WhiteningModel) -> Column:
    return is_valid_vector(vector) & (size(vector) <= len(model.mean))


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    output: str = "whitened",
) -> DataFrame:
    """Add the whitened vector: its projection onto each component, in standard deviations from the mean.

    The result is null for invalid vectors and those with more dimensions than the model. Rows are whitened
    independently, so duplicates are retained. Other columns are preserved unless their name matches ``output``.
    """
    project = _make_whitening_fn(df.sparkSession, model)
    num_dims = len(model.mean)
    num_components = len(model.variances)

    def whiten_batch(vectors: pa.Array) -> pa.Array:
        whitened = np.concatenate(
            [project(matrix) for matrix in _iter_matrix_batches(vectors, num_dims)]
        )
        return lists(
            pa.array(whitened.ravel()), np.arange(len(vectors) + 1) * num_components
        )

    is_compatible = _is_compatible_vector(col(column), model)
    whiten_udf = make_batch_udf(df.sparkSession, lambda: whiten_batch, "array<double>")
    return df.withColumn(
        output,
        when(
            is_compatible,
            whiten_udf(when(is_compatible, col(column).cast("array<double>"))),
        ),
    )


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened vectors' empirical covariance and the identity.

    Whitened vectors are already centred, so a single pass computes their cross products and residual mean.
    Rows that cannot be whitened are ignored. Returns 0 if no rows remain.
    """
    num_components = len(model.variances)
    vectors = df.filter(_is_compatible_vector(col(column), model)).select(
        col(column).cast("array<double>")
    )
    project = _make_whitening_fn(df.sparkSession, model)

    def compute_gram_matrix(matrix: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(matrix)), project(matrix)])
        return augmented.T @ augmented

    gram = _sum_over_batches(
        vectors, len(model.mean), (num_components + 1) ** 2, compute_gram_matrix
    ).reshape(num_components + 1, num_components + 1)
    if not (count := gram[0, 0]):
        return 0.0
    mean = gram[0, 1:] / count
    return float(
        np.abs(
            gram[1:, 1:] / count - np.outer(mean, mean) - np.eye(num_components)
        ).max(initial=0)
    )
