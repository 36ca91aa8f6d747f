"""Small synthetic test corpora and reference implementations of the operators."""

import math
import random
import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "key",
    "block",
    "cell",
    "place",
    "seat",
    "words",
    "position",
    "label",
    "group",
    "probability",
    "part",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï çödé ÉÉ 漢字 😀",
    "a\x00b c\x00",
    "x" * 700,
    "ab " * 300,
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(n_words))


def word(word_id: int) -> str:
    rng = random.Random(word_id)
    return "".join(
        rng.choice("bdgklmnrst") + rng.choice("aeiou") for _ in range(2 + word_id % 3)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, partitions: int = 3
) -> DataFrame:
    table = pa.table(
        {
            "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def split(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def word_shingles(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    ]


def reference_repeats(
    texts: list, length: int
) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    """Remove repeated substrings and return (size in bytes, removed spans, remaining bytes) for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (
                len(data),
                spans,
                bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
            )
        )
    return results


def reference_duplicate_groups(
    texts: list, shingle_words: int = 5, threshold_pct: int = 80
) -> list[tuple[int, int, int]]:
    """Compare all pairs and return (index, shingle set size, lowest index in its connected component) per text."""
    sets = [set(word_shingles(split(text), shingle_words)) for text in texts]
    component_ids = list(range(len(sets)))
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right) if component_ids[a] != component_ids[b] else 0
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(sets[doc_id]), component_ids[doc_id])
        for doc_id in range(len(sets))
    ]


class ReferenceNgramModel:
    """Smoothed n-gram model that computes probabilities recursively, with `smoothing` given per context length."""

    END = "end of text"

    def __init__(self, training_texts: list, order: int, *smoothing):
        self.order, self.smoothing = order, smoothing
        full_ngrams = [gram for text in training_texts for gram in self.grams(text)]
        self.counts = Counter(
            gram[start:] for gram in full_ngrams for start in range(len(gram))
        )
        self.words = [gram[0] for gram in self.counts if len(gram) == 1]
        self.n_tokens = sum(self.counts[(word,)] for word in self.words)

    def grams(self, text: str | None) -> list[tuple[str, ...]]:
        tokens = [self.END, *split(text), self.END]
        return [
            tuple(tokens[max(0, i - self.order + 1) : i + 1])
            for i in range(1, len(tokens))
        ]

    def probability(self, gram: tuple[str, ...]) -> float:
        if len(gram) == 1:
            return (self.counts[gram] + 0.5) / (
                self.n_tokens + 0.5 * (len(self.words) + 1)
            )
        context_count = self.counts[gram[:-1]]
        params = self.smoothing[min(len(gram) - 1, len(self.smoothing)) - 1]
        prior = params.prior * max(context_count, 1) ** params.growth
        return (self.counts[gram] + prior * self.probability(gram[1:])) / (
            context_count + prior
        )

    def report(self, text: str | None) -> tuple:
        grams = self.grams(text)
        unigram_log_prob = sum(
            math.log10(self.probability(gram[-1:])) for gram in grams
        )
        log_prob = sum(math.log10(self.probability(gram)) for gram in grams)
        return (
            len(grams),
            sum(self.counts[gram[-1:]] > 0 for gram in grams),
            self.n_tokens,
            unigram_log_prob,
            log_prob,
        )
