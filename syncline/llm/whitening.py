"""PCA whitening for embeddings: project onto the principal components and scale each to unit variance.

Spark aggregates the mean and then the centred covariance over all distinct vectors. Only the covariance
matrix, whose size depends solely on the dimensionality, is decomposed on the driver, using ``qdwh``. The
fitted model is sent to the tasks, which whiten each row without a shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, posexplode, size, when

from syncline.llm.qdwh import leading_eigenpairs
from syncline.llm.vectors import as_matrix, is_finite
from syncline.workspace import scratch, stage_with_counts

MAX_DIMENSIONS = 4_096


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening model fitted on ``n`` distinct vectors. The per-dimension ``sums`` are exact for integer vectors.

    ``components`` holds one component per column, ordered by descending ``variances``. ``identity_error`` is the
    maximum absolute difference between the whitened covariance, computed in a separate pass, and the identity.
    """

    n: int
    sums: Sequence[float]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the components whose variance exceeds floating-point rounding error."""
        return (
            self.variances
            > len(self.sums) * np.finfo(np.float64).eps * self.total_variance
        )

    @property
    def explained(self) -> list[float]:
        """Explained variance ratio of each component."""
        return np.divide(
            self.variances,
            self.total_variance,
            np.zeros(len(self.variances)),
            where=self.varies,
        ).tolist()

    def apply(self, vectors: pa.Array) -> np.ndarray:
        """Return the whitened vectors, with zero-variance components set to 0."""
        scale_factors = np.where(self.varies, self.variances, np.inf) ** -0.5
        return (
            _centre_vectors(vectors, self.sums, self.n)
            @ self.components
            * scale_factors
        )


@scratch()
def fit_whitening(
    rows: DataFrame, vector: Column, components: int | None = None
) -> WhiteningModel:
    """Fit the top ``components`` (default: all) on the distinct values of ``vector``, using population covariance.

    Vectors are deduplicated so that repeats cannot bias the fit. Null vectors and those with null or
    non-finite elements are excluded; shorter vectors are zero-padded. Components with equal variance get an
    arbitrary orthonormal basis of their subspace. Empty input yields a model with no components.
    """
    distinct_vectors = (
        rows.select(vector.alias("vector")).distinct().filter(is_finite(col("vector")))
    )
    vectors, n, num_dims = stage_with_counts(
        distinct_vectors, coalesce(F.max(size("vector")), lit(0))
    )
    if num_dims > MAX_DIMENSIONS:
        raise ValueError(
            f"a covariance of more than {MAX_DIMENSIONS} dimensions is too large for the driver"
        )
    dimension_sums = (
        vectors.select(posexplode("vector")).groupBy("pos").agg(F.sum("col"))
    )
    sums = [total for _, total in sorted(dimension_sums.collect())]

    covariance = _mean_outer_product(
        vectors, lambda batch: _centre_vectors(batch, sums, n), num_dims, n
    )
    variances, basis = leading_eigenpairs(
        covariance, num_dims if components is None else components
    )
    model = WhiteningModel(n, sums, basis, variances, float(covariance.trace()))
    residual = _mean_outer_product(vectors, model.apply, len(variances), n) - np.diag(
        model.varies.astype(float)
    )
    return replace(model, identity_error=float(np.abs(residual).max(initial=0)))


def whiten(rows: DataFrame, vector: Column, model: WhiteningModel) -> DataFrame:
    """Add ``whitened``: the centred vector projected onto each component and divided by its standard deviation.

    Zero-variance components are null. The whole result is null if the vector is null, has a null or non-finite
    element, or has more dimensions than the model. Rows are transformed independently, so duplicates have no
    effect. Empty input yields empty output. Other columns are preserved, but an existing ``whitened`` is replaced.
    """

    @arrow_udf("array<double>")
    def whiten_udf(vectors: pa.Array) -> pa.Array:
        values = pa.array(
            model.apply(vectors).ravel(), mask=np.tile(~model.varies, len(vectors))
        )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(model.variances)
        return pa.ListArray.from_arrays(offsets, values, mask=vectors.is_null())

    valid_vector = when(is_finite(vector) & (size(vector) <= len(model.sums)), vector)
    return rows.withColumn("whitened", whiten_udf.asNondeterministic()(valid_vector))


def _centre_vectors(vectors: pa.Array, sums: Sequence[float], n: int) -> np.ndarray:
    return as_matrix(vectors, len(sums)) - np.array([total / n for total in sums])


def _mean_outer_product(
    vectors: DataFrame,
    transform: Callable[[pa.Array], np.ndarray],
    num_dims: int,
    n: int,
) -> np.ndarray:
    """Compute the mean outer product of the transformed vectors by summing one partial matrix per task element-wise."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros((num_dims, num_dims))
        for batch in batches:
            matrix = transform(batch["vector"])
            partial_sum += matrix.T @ matrix
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "product": partial_sum.ravel()}
        )

    cell_sums = (
        vectors.mapInArrow(sum_outer_products, "cell bigint, product double")
        .groupBy("cell")
        .agg(F.sum("product"))
    )
    return cell_sums.toArrow().sort_by("cell")[1].to_numpy().reshape(
        num_dims, num_dims
    ) / max(n, 1)
