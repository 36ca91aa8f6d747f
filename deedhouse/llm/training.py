"""Shared utilities for the text classifiers: labelled examples, bounded sampling, gradient descent and scoring."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from deedhouse.llm.arrays import slices
from deedhouse.llm.frames import broadcast_if_few, materialize_large

# Extract features in slices small enough to fit in the CPU cache.
SLICE_BYTES = 256 << 10

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the number of examples and total feature bytes collected to the driver for training."""

    rows: int = 20_000
    feature_bytes: int = 24 << 20


def get_labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return the `text` and `label` of each document whose `label_col` in `labels` is 0 or 1.

    Null labels, null IDs and documents with conflicting labels are ignored. Null texts become empty strings.
    """
    valid_df = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    doc_labels_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    doc_labels_df = broadcast_if_few(
        doc_labels_df.filter("label = highest").drop("highest")
    )
    return (
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .join(doc_labels_df, "doc_id")
        .select("text", "label")
    )


def sanitize_text(text: Column | str) -> Column:
    return coalesce(make_valid_utf8(text), lit(""))


def sample_features(
    examples: DataFrame,
    limits: SampleLimits,
    encode: Callable[[pa.Array], list[np.ndarray]],
    dtype: type,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect features and labels for a random sample of distinct examples. The sample is independent of partitioning.

    `encode` runs on the executors and returns one array of `dtype` for each full text.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE_BYTES):
            features = pa.array(
                [row.astype(dtype).tobytes() for row in encode(batch["text"])],
                pa.binary(),
            )
            yield batch.select(["lot", "label"]).append_column("features", features)

    keyed_df = examples.withColumn("lot", xxhash64("text", "label"))
    (max_key,) = (
        keyed_df.select("lot")
        .distinct()
        .orderBy("lot")
        .limit(limits.rows)
        .agg(F.max("lot"))
        .first()
    )
    selected_df = keyed_df.filter(col("lot") <= max_key).dropDuplicates(["lot"])
    encoded_df = materialize_large(
        selected_df.mapInArrow(encode_batches, "lot bigint, label int, features binary")
    )

    encoded_df = encoded_df.withColumn("size", octet_length("features")).filter(
        col("size") <= limits.feature_bytes
    )
    keys, sizes = (
        column.to_numpy()
        for column in encoded_df.select("lot", "size").toArrow().sort_by("lot").columns
    )
    keys_in_budget = keys[np.cumsum(sizes, dtype=np.int64) <= limits.feature_bytes]
    sample = (
        encoded_df.filter(col("lot") <= max(keys_in_budget.tolist(), default=None))
        .toArrow()
        .sort_by("lot")
    )
    return [
        np.frombuffer(row.as_buffer(), dtype) for row in sample["features"]
    ], sample["label"].to_numpy()


def minimize_with_adam[B](
    params: Parameters,
    compute_gradients: Callable[[Parameters, B], Parameters],
    batches: Iterable[B],
    rate: float,
) -> Parameters:
    """Minimize a loss with Adam (Kingma and Ba, 2015), taking one step per batch."""
    params = dict(params)
    first_moment = dict.fromkeys(params, 0.0)
    second_moment = dict.fromkeys(params, 0.0)
    for step, batch in enumerate(batches, start=1):
        for name, gradient in compute_gradients(params, batch).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
            denominator = np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8
            params[name] = (
                params[name] - rate * first_moment[name] / (1 - 0.9**step) / denominator
            )
    return params


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def score_column(
    text: Column | str, score_fn: Callable[[pa.Array], np.ndarray]
) -> Column:
    """Apply `score_fn` to a text column in Arrow batches."""

    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = slices(pa.table({"text": texts}).to_batches(), SLICE_BYTES)
        return pa.array(
            np.concatenate(
                [np.empty(0), *(score_fn(chunk["text"]) for chunk in chunks)]
            )
        )

    return arrow_udf(score_batch, "double")(sanitize_text(text))
