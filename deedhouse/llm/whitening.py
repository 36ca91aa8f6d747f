"""PCA whitening of embeddings: centre them, rotate them onto their principal axes and scale each axis to unit variance.

Forming the covariance matrix would square the condition number and lose low-variance components to rounding error.
Instead, each task incrementally reduces its centred rows to the R factor of a QR decomposition, and the factors are
merged by tree reduction. Only the final factor, whose size depends only on the dimension, is passed to the solver in
`bidiagonal`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    flatten,
    forall,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from deedhouse.llm.bidiagonal import EPSILON, compute_right_singular_pairs
from deedhouse.llm.frames import materialize_large


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A transform fitted on `n_vectors` vectors. `directions` has one unit column per component, by descending variance."""

    n_vectors: int
    mean: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    total_deviation: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return (self.deviations / self.total_deviation) ** 2

    def whiten(self, embedding: Column | str) -> Column:
        """Return the whitened vector, or null if it fails `is_usable`. Dimensions beyond the fitted ones are ignored."""
        mean = self.mean
        projection = self.directions / self.deviations

        def project(vectors: pa.Array) -> pa.Array:
            whitened = (_to_matrix(vectors, len(mean)) - mean) @ projection
            offsets = pa.array(
                np.arange(len(vectors) + 1) * projection.shape[1], pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=vectors.is_null()
            )

        vector = (col(embedding) if isinstance(embedding, str) else embedding).cast(
            "array<double>"
        )
        return arrow_udf(project, "array<double>")(when(is_usable(vector), vector))

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the maximum absolute difference between the covariance of all whitened vectors and the identity."""
        n_vectors, _, r_factor = _compute_mean_and_r_factor(
            vectors.select(self.whiten("embedding").alias("embedding")), store=True
        )
        return float(
            np.abs(
                r_factor.T @ r_factor / max(n_vectors, 1) - np.eye(len(r_factor))
            ).max(initial=0)
        )


def is_usable(embedding: Column | str) -> Column:
    """Return whether a vector is non-null and all its elements are finite."""
    return forall(
        embedding, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )


def fit_whitening(
    vectors: DataFrame, n_components: int | None = None, fan_in: int = 16
) -> WhiteningModel:
    """Fit the top `n_components` principal components (all by default) of the `embedding` column.

    Uses population variance (divisor n). Each direction's largest-magnitude element is positive; components with equal
    variance get an arbitrary orthonormal basis of their subspace. Directions with numerically zero variance cannot be
    whitened and are dropped, so empty input or a single distinct vector yields no components. R factors are merged
    `fan_in` at a time, which affects only rounding.

    Vectors that fail `is_usable` are skipped, shorter vectors are zero-padded, and duplicates count once per occurrence.
    Other columns are ignored. Each task holds `fan_in` d x d matrices, where d is the length of the longest vector.
    """
    if fan_in < 2 or (n_components is not None and n_components < 1):
        raise ValueError(
            "whitening needs at least one component, and merges at least two triangles at a time"
        )
    n_vectors, mean, r_factor = _compute_mean_and_r_factor(vectors, fan_in)
    scaled_r = r_factor / max(n_vectors, 1) ** 0.5
    total_deviation = float(np.hypot.reduce(scaled_r.ravel(), initial=0))
    tolerance = (
        8 * len(mean) * EPSILON * (total_deviation + np.abs(mean).max(initial=0))
    )
    deviations, directions = compute_right_singular_pairs(
        scaled_r, n_components or len(mean), tolerance
    )
    signs = [
        np.sign(direction[np.abs(direction).argmax()]) for direction in directions.T
    ]
    return WhiteningModel(
        n_vectors, mean, directions * signs, deviations, total_deviation
    )


def sum_dimensions(vectors: DataFrame, element_type: str = "double") -> list:
    """Return the per-dimension sums of the `embedding` column, after casting its elements to `element_type`."""
    elements_df = vectors.select(posexplode("embedding").alias("dimension", "entry"))
    sums_df = elements_df.groupBy("dimension").agg(
        F.sum(col("entry").cast(element_type))
    )
    return [total for _, total in sorted(sums_df.collect())]


def _compute_mean_and_r_factor(
    vectors: DataFrame, fan_in: int = 16, store: bool = False
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count and mean of the usable vectors, and a triangular R such that `R.T @ R` is their scatter matrix.

    This makes three passes over the data. Set `store` to materialize the vectors first if they are expensive to compute.
    """
    vectors = vectors.select(col("embedding").cast("array<double>"))
    vectors = (materialize_large(vectors) if store else vectors).filter(
        is_usable("embedding")
    )
    n_vectors = vectors.count()
    mean = np.array(sum_dimensions(vectors)) / max(n_vectors, 1)
    n_dims = len(mean)
    if not n_dims:
        return n_vectors, mean, np.zeros((0, 0))
    if not np.isfinite(mean).all():
        raise OverflowError(
            "the vectors are too large to be summed in double precision"
        )

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        r_factor = np.zeros((n_dims, n_dims))
        for batch in batches:
            r_factor = np.linalg.qr(
                np.vstack([r_factor, _to_matrix(batch["embedding"], n_dims) - mean]),
                mode="r",
            )
        yield pa.record_batch({"triangle": [r_factor.ravel()]})

    def merge_factors(stacks: pa.Array) -> pa.Array:
        merged = [
            np.linalg.qr(stack.values.to_numpy().reshape(-1, n_dims), mode="r").ravel()
            for stack in stacks
        ]
        return pa.array(merged, pa.list_(pa.float64()))

    partition_factors_df = vectors.mapInArrow(
        factorize_partition, "triangle array<double>"
    )
    factors_df = materialize_large(
        partition_factors_df.withColumn("slot", spark_partition_id())
    )
    (max_slot,) = factors_df.agg(F.max("slot")).first()
    stack = flatten(
        sort_array(collect_list(struct("slot", "triangle")))["triangle"]
    ).alias("stack")
    while max_slot:
        stacks_df = factors_df.groupBy(expr(f"slot DIV {fan_in}").alias("parent")).agg(
            stack
        )
        merged_df = stacks_df.select(
            "parent", arrow_udf(merge_factors, "array<double>")("stack")
        )
        factors_df = materialize_large(merged_df.toDF("slot", "triangle"))
        max_slot //= fan_in
    return n_vectors, mean, np.reshape(factors_df.first().triangle, (n_dims, n_dims))


def _to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Convert vectors to a matrix with `n_dims` columns, zero-padding or truncating each row."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=n_dims)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :n_dims]
