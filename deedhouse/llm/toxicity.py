"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

An n-gram's feature value is its log-count ratio if it occurs in the passage, and 0 otherwise (Wang and Manning, 2012).
Regularization therefore suppresses n-grams that are equally common in both classes far more than discriminative ones.

Each text is split into passages of bounded length, and passage scores are max-pooled in both training and inference.
This keeps clean text from diluting an insult, and chance n-gram matches from accumulating in long texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedhouse.llm.arrays import (
    flatten_to_bytes,
    is_new,
    expand_group_ids,
    concat_ranges,
    slices,
)
from deedhouse.llm.training import (
    SLICE_BYTES,
    Parameters,
    SampleLimits,
    minimize_with_adam,
    sample_features,
    score_column,
    sigmoid,
)

# An odd multiplier with well-mixed bits: 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Chi-squared critical value for one degree of freedom at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.1
# Stride and overlap are in characters. Passages overlap so that a word on a boundary appears intact in one of them.
_PASSAGE_STRIDE = 1000
_PASSAGE_OVERLAP = 50
_SPACE = ord(" ")


@dataclass(frozen=True)
class CharacterNGrams:
    """Hashes the character n-grams of each lowercased, space-padded word into `2 ** bits` buckets.

    Line breaks and other control characters count as spaces. Cross-word n-grams are excluded because most are rare and
    would add hash collisions. This allows n-grams long enough to distinguish an insult from a similar harmless word.
    """

    shortest: int = 4
    longest: int = 8
    bits: int = 20

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, bucket) pairs."""
        text_ids, _, buckets = self._occurrences(texts)
        return self._distinct(text_ids, buckets)

    def in_passages(
        self, texts: pa.Array, bucket_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted, distinct (passage index, bucket) pairs and each text's passage count (at least one).

        `bucket_mask` selects the buckets to include. An n-gram belongs to every passage in which it starts.
        """
        text_ids, offsets, buckets = self._occurrences(texts, bucket_mask)
        n_passages = pc.utf8_length(texts).to_numpy() // _PASSAGE_STRIDE + 1
        local_ids = np.minimum(offsets // _PASSAGE_STRIDE, n_passages[text_ids] - 1)
        passage_ids = (np.cumsum(n_passages) - n_passages)[text_ids] + local_ids
        overlaps = (local_ids > 0) & (
            offsets - local_ids * _PASSAGE_STRIDE < _PASSAGE_OVERLAP
        )
        return (
            *self._distinct(
                np.append(passage_ids, passage_ids[overlaps] - 1),
                np.append(buckets, buckets[overlaps]),
            ),
            n_passages,
        )

    def _occurrences(
        self, texts: pa.Array, bucket_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, character offset and bucket of each n-gram."""
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts.cast(pa.string())), "", " "
        )
        chars = np.frombuffer(
            flatten_to_bytes(padded)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        lengths = pc.utf8_length(padded).to_numpy()
        chars = np.maximum(chars, _SPACE)
        text_ids = expand_group_ids(lengths)
        offsets = concat_ranges(0, lengths).astype(np.int32)
        hashes = np.zeros(len(chars) + 1, np.uint32)
        within_word = np.ones(len(chars) + 1, bool)
        matches = []
        for length in range(1, self.longest + 1):
            hashes = (
                (hashes[:-1] ^ (hashes[:-1] >> 15)) + chars[length - 1 :]
            ) * _HASH_MULTIPLIER
            within_word = within_word[:-1] & (
                length <= 2 or chars[length - 2 : -1] != _SPACE
            )
            if length >= self.shortest:
                buckets = hashes >> (32 - self.bits)
                start_text_ids = text_ids[: len(hashes)]
                is_valid = within_word & (start_text_ids == text_ids[length - 1 :])
                if bucket_mask is not None:
                    is_valid &= bucket_mask[buckets]
                indices = np.flatnonzero(is_valid)
                matches.append((text_ids[indices], offsets[indices], buckets[indices]))
        return tuple(map(np.concatenate, zip(*matches)))

    def _distinct(
        self, group_ids: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.sort(group_ids << self.bits | buckets)
        pairs = pairs[is_new(pairs)]
        return pairs >> self.bits, pairs & ((1 << self.bits) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the selected `buckets`, each with its log-count ratio and weight."""

    grams: CharacterNGrams
    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability of each text's highest-scoring passage.

        Null and empty texts are scored from the bias alone. Scores are deterministic and depend only on the text. Each
        text must fit in task memory. Empty input returns no rows.
        """
        return score_column(text, self.score_texts)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        passage_ids, feature_ids, n_passages = _features(
            self.grams, self.buckets, texts
        )
        passage_scores = np.bincount(
            passage_ids,
            self.ratios[feature_ids] * self.weights[feature_ids],
            n_passages.sum(),
        )
        return sigmoid(_max_over_passages(passage_scores, n_passages) + self.bias)


def train_toxicity(
    examples: DataFrame,
    grams: CharacterNGrams = CharacterNGrams(),
    bound: SampleLimits = SampleLimits(),
    penalty: float = 1.0,
    steps: int = 150,
) -> ToxicityModel:
    """Train a model on `examples` as returned by `get_labelled_texts`, where label 1 means toxic.

    Log-count ratios are computed over all examples. Weights are fitted on a sample limited by `bound`, with L2
    regularization strength `penalty`. Examples are deduplicated so that one large group of duplicates cannot dominate
    its class. With no examples, every text scores 0.5.
    """
    buckets, ratios = compute_log_count_ratios(
        examples.select("text", "label").distinct(), grams
    )

    def encode(texts: pa.Array) -> list[np.ndarray]:
        """Encode each text as its passage count, the feature count of each passage, and then the feature indices."""
        passage_ids, feature_ids, n_passages = _features(grams, buckets, texts)
        boundaries = np.cumsum(n_passages)[:-1]
        sizes = np.split(
            np.bincount(passage_ids, minlength=n_passages.sum()), boundaries
        )
        rows = np.split(feature_ids, np.searchsorted(passage_ids, boundaries))
        return [
            np.concatenate([[len(size)], size, row]) for size, row in zip(sizes, rows)
        ]

    rows, labels = sample_features(examples, bound, encode, np.int32)
    if not rows:
        return ToxicityModel(grams, buckets, ratios, np.zeros(len(buckets)), 0.0)
    n_passages, sizes, feature_ids = map(
        np.concatenate, zip(*(np.split(row, [1, 1 + row[0]]) for row in rows))
    )
    text_ids = expand_group_ids(n_passages)
    passage_ids = expand_group_ids(sizes)

    def compute_gradients(params: Parameters, _: int) -> Parameters:
        passage_scores = np.bincount(
            passage_ids, (ratios * params["weights"])[feature_ids], len(text_ids)
        )
        max_scores = _max_over_passages(passage_scores, n_passages)
        errors = sigmoid(max_scores + params["bias"]) - labels
        # Split each text's error evenly among passages tied for the maximum. All passages tie while the weights are zero.
        is_max = passage_scores == max_scores[text_ids]
        passage_grads = is_max * (errors / np.bincount(text_ids, is_max))[text_ids]
        weight_grads = ratios * np.bincount(
            feature_ids, passage_grads[passage_ids], len(buckets)
        )
        return {
            "weights": weight_grads + penalty * params["weights"],
            "bias": errors.sum(),
        }

    initial_params = {
        "weights": np.zeros(len(buckets)),
        "bias": np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)),
    }
    params = minimize_with_adam(
        initial_params, compute_gradients, range(steps), rate=0.05
    )
    return ToxicityModel(
        grams, buckets, ratios, params["weights"], float(params["bias"])
    )


def compute_log_count_ratios(
    examples: DataFrame, grams: CharacterNGrams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discriminative buckets and the log ratio of their smoothed frequencies in toxic versus clean texts.

    A bucket is selected if it is at least twice as frequent in one class and the difference is significant under a
    likelihood-ratio test (Dunning, 1993). Smoothing adds two pseudocounts per bucket, split in proportion to the
    classes' total counts.
    """

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << grams.bits, np.int64)
        for batch in slices(batches, SLICE_BYTES):
            text_ids, batch_buckets = grams.present(batch["text"])
            np.add.at(
                counts, 2 * batch_buckets + batch["label"].to_numpy()[text_ids], 1
            )
        nonzero = np.flatnonzero(counts[::2] + counts[1::2])
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "clean": counts[::2][nonzero],
                "toxic": counts[1::2][nonzero],
            }
        )

    partial_counts_df = examples.mapInArrow(
        count_buckets, "bucket bigint, clean bigint, toxic bigint"
    )
    totals = (
        partial_counts_df.groupBy("bucket")
        .agg(F.sum("clean"), F.sum("toxic"))
        .toArrow()
        .sort_by("bucket")
    )
    buckets, *class_counts = (column.to_numpy() for column in totals.columns)
    counts = np.array(class_counts)
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_clean, log_toxic = np.log(counts / class_priors + 2)
    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / (class_priors * counts.sum(axis=0)))
    ).sum(axis=0)
    is_discriminative = (g_statistic >= _SIGNIFICANCE_THRESHOLD) & (
        np.abs(log_toxic - log_clean) >= np.log(2)
    )
    return buckets[is_discriminative], (log_toxic - log_clean)[is_discriminative]


def _max_over_passages(
    passage_scores: np.ndarray, n_passages: np.ndarray
) -> np.ndarray:
    return np.maximum.reduceat(passage_scores, np.cumsum(n_passages) - n_passages)


def _features(
    grams: CharacterNGrams, buckets: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (passage index, index into `buckets`) pairs and each text's passage count."""
    bucket_mask = np.zeros(1 << grams.bits, bool)
    bucket_mask[buckets] = True
    passage_ids, matched_buckets, n_passages = grams.in_passages(texts, bucket_mask)
    return passage_ids, np.searchsorted(buckets, matched_buckets), n_passages
