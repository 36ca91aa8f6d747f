"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only the bag has a label. Each passage is encoded as h = tanh(x W + b) from its
surface features x. Its gated attention weight is the softmax, over the document, of (tanh(h V) * sigmoid(h U)) w. A
logistic layer scores the weighted sum of the encodings. The network is trained end to end on document labels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from deedhouse.llm.arrays import (
    extend_hash,
    flatten_to_bytes,
    is_new,
    expand_group_ids,
    concat_ranges,
    split_words,
)
from deedhouse.llm.training import (
    Parameters,
    SampleLimits,
    minimize_with_adam,
    sample_features,
    score_column,
    sigmoid,
)

# Byte classes whose frequencies are passage features. Each ASCII punctuation mark has its own class, and the unlisted
# control bytes fall into class 0.
_BYTE_CLASSES = [
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0x100)),
    *(bytes([char]) for char in rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""),
]
_BYTE_TO_CLASS = np.array(
    [
        next((k for k, chars in enumerate(_BYTE_CLASSES, 1) if b in chars), 0)
        for b in range(256)
    ]
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
N_FEATURES = _N_BYTE_CLASSES + 5


def extract_passage_features(
    texts: pa.Array, passage_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into evenly sized passages of at most `passage_bytes` and extract their features.

    Returns one feature row per passage and the passage count per text. An empty text yields one empty passage. The
    features are language-agnostic: byte class frequencies, passage length, mean word length and repetition rates.
    """
    data, offsets = flatten_to_bytes(texts)
    lengths = np.diff(offsets)
    n_passages = np.maximum(-(-lengths // passage_bytes), 1)
    text_idx = expand_group_ids(n_passages)
    passage_offsets = np.append(
        offsets[text_idx]
        + concat_ranges(0, n_passages) * lengths[text_idx] // n_passages[text_idx],
        len(data),
    )
    sizes = np.diff(passage_offsets)
    total = len(text_idx)
    class_counts = np.bincount(
        np.repeat(np.arange(total) * _N_BYTE_CLASSES, sizes) + _BYTE_TO_CLASS[data],
        minlength=total * _N_BYTE_CLASSES,
    )

    passages = pa.LargeStringArray.from_buffers(
        total, pa.py_buffer(passage_offsets), pa.py_buffer(data)
    )
    words, passage_idx, hashes = split_words(passages)
    n_words = np.maximum(np.bincount(passage_idx, minlength=total), 1)
    unigrams = hashes[words]
    bigrams = extend_hash(np.roll(unigrams, 1), unigrams)
    bigrams[is_new(passage_idx)] = 0

    def compute_repetition_rate(ngrams: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(
            passage_idx << 32 | (ngrams >> np.uint64(32)).astype(np.int64)
        )
        return np.bincount(passage_idx, ~is_new(sorted_keys), total) / n_words

    passage_stats = [
        np.log1p(sizes),
        np.log1p(sizes / n_words),
        np.bincount(passage_idx, ~(is_new(words) | is_new(passage_idx)), total)
        / n_words,
        compute_repetition_rate(unigrams),
        compute_repetition_rate(bigrams),
    ]
    class_features = np.sqrt(
        class_counts.reshape(total, _N_BYTE_CLASSES) / np.maximum(sizes, 1)[:, None]
    )
    return np.column_stack([class_features, *passage_stats]), n_passages


@dataclass(frozen=True)
class QualityModel:
    """The network's `parameters`, and the `centre` and `scale` that standardise its features."""

    passage_bytes: int
    centre: np.ndarray
    scale: np.ndarray
    parameters: Parameters

    def score(self, text: Column | str) -> Column:
        """Return the probability that each text, scored in full, is high quality. Null is treated as empty.

        The score is deterministic and depends only on the text. Each text must fit in a task's memory. Empty input
        yields no rows.
        """
        return score_column(text, lambda texts: self.read(texts).probability)

    def read(self, texts: pa.Array) -> "Reading":
        features, n_passages = extract_passage_features(texts, self.passage_bytes)
        return Reading(
            self.parameters, (features - self.centre) / self.scale, n_passages
        )


class Reading:
    """A forward pass over a batch of documents, with per-passage `attention` and per-document `probability`."""

    def __init__(
        self, parameters: Parameters, features: np.ndarray, n_passages: np.ndarray
    ):
        self._parameters = parameters
        self._features = features
        self._starts = np.cumsum(n_passages) - n_passages
        self._document = expand_group_ids(n_passages)
        self._encoded = np.tanh(
            features @ parameters["encoder"] + parameters["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ parameters["content"])
        self._gate = sigmoid(self._encoded @ parameters["gate"])
        logits = (self._content * self._gate) @ parameters["attention"]
        exp_logits = np.exp(
            logits - np.maximum.reduceat(logits, self._starts)[self._document]
        )
        self.attention = (
            exp_logits / np.add.reduceat(exp_logits, self._starts)[self._document]
        )
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, self._starts
        )
        self.probability = sigmoid(
            self._pooled @ parameters["output"] + parameters["output_bias"]
        )

    def gradients(self, labels: np.ndarray) -> Parameters:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        parameters = self._parameters
        errors = (self.probability - labels) / len(labels)
        weighted_errors = errors[self._document] * self.attention
        grad_logits = weighted_errors * (
            (self._encoded - self._pooled[self._document]) @ parameters["output"]
        )
        grad_product = np.outer(grad_logits, parameters["attention"])
        grad_content = grad_product * self._gate * (1 - self._content**2)
        grad_gate = grad_product * self._content * self._gate * (1 - self._gate)
        grad_encoding = np.outer(weighted_errors, parameters["output"])
        grad_encoding += (
            grad_content @ parameters["content"].T + grad_gate @ parameters["gate"].T
        )
        grad_encoding *= 1 - self._encoded**2
        return {
            "encoder": self._features.T @ grad_encoding,
            "encoder_bias": grad_encoding.sum(axis=0),
            "content": self._encoded.T @ grad_content,
            "gate": self._encoded.T @ grad_gate,
            "attention": grad_logits @ (self._content * self._gate),
            "output": errors @ self._pooled,
            "output_bias": errors.sum(),
        }


def train_quality(
    examples: DataFrame,
    passage_bytes: int = 512,
    width: int = 16,
    bound: SampleLimits = SampleLimits(),
    steps: int = 800,
    batch_size: int = 64,
    decay: float = 1e-4,
    seed: int = 0,
) -> QualityModel:
    """Train on a sample of `examples` limited by `bound`. Label 1 means high quality (see `get_labelled_texts`).

    Examples are deduplicated. With no examples, every text scores 0.5.
    """

    def encode(texts: pa.Array) -> list[np.ndarray]:
        features, n_passages = extract_passage_features(texts, passage_bytes)
        return np.split(features, np.cumsum(n_passages)[:-1])

    rng = np.random.default_rng(seed)
    initial_parameters = init_parameters(rng, width)
    bags, labels = sample_features(examples, bound, encode, np.float32)
    if not bags:
        return QualityModel(
            passage_bytes, np.zeros(N_FEATURES), np.ones(N_FEATURES), initial_parameters
        )
    features = np.concatenate(bags).reshape(-1, N_FEATURES)
    n_passages = np.array([len(bag) // N_FEATURES for bag in bags])
    starts = np.cumsum(n_passages) - n_passages
    # Clamp the scale so that a byte class that is rare in the sample cannot saturate the encoder when it appears.
    centre = features.mean(axis=0, dtype=float)
    scale = np.maximum(features.std(axis=0, dtype=float), 0.1)

    def compute_gradients(parameters: Parameters, batch: np.ndarray) -> Parameters:
        batch_features = (
            features[concat_ranges(starts[batch], n_passages[batch])] - centre
        ) / scale
        loss_gradients = Reading(
            parameters, batch_features, n_passages[batch]
        ).gradients(labels[batch])
        return {
            name: gradient + decay * parameters[name]
            for name, gradient in loss_gradients.items()
        }

    batches = rng.integers(len(bags), size=(steps, batch_size))
    return QualityModel(
        passage_bytes,
        centre,
        scale,
        minimize_with_adam(initial_parameters, compute_gradients, batches, rate=0.01),
    )


def init_parameters(rng: np.random.Generator, width: int) -> Parameters:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return {
        "encoder": init_weights(N_FEATURES, width),
        "encoder_bias": np.zeros(width),
        "content": init_weights(width, width),
        "gate": init_weights(width, width),
        "attention": init_weights(width),
        "output": np.zeros(width),
        "output_bias": np.zeros(()),
    }
