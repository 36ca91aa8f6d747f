"""Reference toxicity and quality scorers that apply a model's weights to one text at a time."""

import math
import re
from itertools import pairwise
from string import ascii_uppercase, digits, punctuation

import numpy as np

BYTE_CLASSES = [
    *(
        chars.encode()
        for chars in (
            "aeiou",
            "bcdfghjklmnpqrstvwxyz",
            ascii_uppercase,
            digits,
            " \t",
            "\r\n",
        )
    ),
    range(0x80, 0xC0),
    range(0xC0, 0x100),
    *(char.encode() for char in punctuation),
]


def logistic(x):
    return 1 / (1 + np.exp(-x))


def hash_bucket(gram: str) -> int:
    state = 0
    for character in gram:
        state = ((state ^ state >> 15) + ord(character)) * 0x9E3779B1 % 2**32
    return state >> 12


def reference_toxicity(model, text: str | None) -> float:
    text = text or ""
    padded = re.sub(r"[\x00-\x1f]", " ", f" {text.lower()} ")
    weights = dict(zip(model.buckets, model.ratios * model.weights))
    passage_scores = []
    for start in range(0, len(text) + 1, 1000):
        grams = {
            padded[i : i + n]
            for i in range(start, start + 1050)
            for n in range(4, 9)
            if i + n <= len(padded)
        }
        buckets = {hash_bucket(gram) for gram in grams if " " not in gram[1:-1]}
        passage_scores.append(sum(weights.get(bucket, 0) for bucket in buckets))
    return logistic(max(passage_scores) + model.bias)


def extract_features(passage: bytes) -> list[float]:
    counts = [
        sum(byte in byte_class for byte in passage) for byte_class in BYTE_CLASSES
    ]
    sqrt_freqs = [
        math.sqrt(count / max(len(passage), 1))
        for count in (len(passage) - sum(counts), *counts)
    ]
    words = passage.lower().split()
    bigrams = list(pairwise(words))
    n_words = max(len(words), 1)
    repeats = (
        sum(a == b for a, b in bigrams),
        len(words) - len(set(words)),
        len(bigrams) - len(set(bigrams)),
    )
    return [
        *sqrt_freqs,
        math.log1p(len(passage)),
        math.log1p(len(passage) / n_words),
        *(n / n_words for n in repeats),
    ]


def reference_quality(model, text: str | None) -> float:
    data = (text or "").encode()
    params = model.parameters
    n_passages = max(math.ceil(len(data) / model.passage_bytes), 1)
    pooled, total_weight = 0, 0
    for start, end in pairwise(
        len(data) * n // n_passages for n in range(n_passages + 1)
    ):
        features = (extract_features(data[start:end]) - model.centre) / model.scale
        encoded = np.tanh(features @ params["encoder"] + params["encoder_bias"])
        weight = math.exp(
            np.tanh(encoded @ params["content"])
            * logistic(encoded @ params["gate"])
            @ params["attention"]
        )
        pooled = pooled + weight * encoded
        total_weight = total_weight + weight
    return logistic(pooled / total_weight @ params["output"] + params["output_bias"])
