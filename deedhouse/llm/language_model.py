"""Score texts with an n-gram language model trained on the corpus and represented as a weighted backoff automaton.

Each training n-gram is an arc, each context is a state, and a state's failure arc leads to the context that is one word
shorter (Allauzen, Mohri and Roark, 2003). The model is not pruned, so it grows with the corpus and is never built in
full on one node. Each block of documents receives only the states and arcs reachable from its own words.

Smoothing uses a Dirichlet prior (MacKay and Peto, 1995). With h' denoting the context h without its first word,

    p(w | h) = (c(h w) + m(h) p(w | h')) / (c(h) + m(h)),      m(h) = prior * c(h) ** growth.

This requires only counts, and the backoff weight of h is exactly m(h) / (c(h) + m(h)). The prior grows with the count,
as does the number of distinct words following a context, and is configured per context length. The empty context uses
additive smoothing with a pseudocount of 0.5.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct
from pyspark.sql.types import StructType

from deedhouse.llm.arrays import (
    unique_with_inverse,
    extend_hash,
    expand_group_ids,
    concat_ranges,
    split_words,
)
from deedhouse.llm.blocks import (
    BLOCK_BYTES,
    MARKER_BIT,
    Block,
    GlobalCounts,
    TextBlocks,
)

_END_HASH = np.uint64(0x656E64206F662074)
_ROOT_STATE = 0
# A block's tokens are split into chunks of this length and scored in lockstep, so that each step is vectorized.
_CHUNK_SIZE = 64

_SCORES_SCHEMA = "is_training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


@dataclass(frozen=True)
class Smoothing:
    prior: float
    growth: float


# Defaults for one-word and longer contexts, respectively. These gave the lowest perplexity on held-out texts.
SMOOTHING = (Smoothing(6.0, 0.9), Smoothing(1.0, 1.0))


def score_with_corpus_model(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: Smoothing | Sequence[Smoothing] = SMOOTHING,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train an n-gram model on the documents where `is_training` is true, then score all documents.

    Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended. Returns each input row's
    `doc_id`, `is_training`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (total training tokens),
    and log10 probability under the unigram model (`base_score`) and the full model (`score`). Other columns are
    ignored. `smoothing` has one entry per context length; the last entry also applies to longer contexts.

    Null text is treated as empty and contains only the end token. Duplicate rows are each counted in training and
    scored. With no training documents, every token has probability 1. Each text must fit in a task's memory. Empty
    input returns no rows.
    """
    if order < 1:
        raise ValueError("the order of the model must be at least 1")
    smoothing = [smoothing] if isinstance(smoothing, Smoothing) else smoothing
    metadata = struct("doc_id", coalesce(is_training, lit(False)).alias("is_training"))
    blocks = TextBlocks(docs, metadata, block_bytes)

    def score_block(block: Block, ngrams: NGrams, counts: GlobalCounts) -> pa.Table:
        automaton = BackoffAutomaton(ngrams, counts, smoothing)
        starts = np.cumsum(ngrams.lengths) - ngrams.lengths
        return pa.table(
            {
                "doc_id": block.carried.field("doc_id"),
                "is_training": block.carried.field("is_training"),
                "n_tokens": ngrams.lengths,
                "n_known": np.add.reduceat(
                    counts.of_keys[ngrams.tokens] > 0, starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(starts), counts.marked_total),
                "base_score": np.add.reduceat(
                    automaton.arc_weight[ngrams.tokens], starts
                ),
                "score": np.add.reduceat(automaton.walk(ngrams.tokens), starts),
            }
        )

    schema = StructType(
        [blocks.carried_type["doc_id"], *StructType.fromDDL(_SCORES_SCHEMA)]
    )
    return blocks.with_counts(lambda block: NGrams(block, order), score_block, schema)


class NGrams:
    """The distinct n-grams in a block, ordered by length starting with unigrams. N-gram i maps to state i + 1.

    `labels` encodes each n-gram's context and last word as `state * n_words + word`, in ascending order. `suffixes`
    holds the state reached by dropping the first word. The end token also serves as the context of a text's first word.
    Each key contains 63 bits of the n-gram's hash. Unigram keys have the marker bit set, so that each block receives
    the vocabulary size and the training token count.
    """

    def __init__(self, block: Block, order: int):
        words, text_indices, word_hashes = split_words(block.texts)
        word_hashes = np.append(word_hashes, _END_HASH)
        self.order, self.n_words = order, len(word_hashes)
        self.end = self.n_words - 1
        self.lengths = np.bincount(text_indices, minlength=len(block.carried)) + 1
        self.tokens = np.full(self.lengths.sum(), self.end, np.int32)
        self.tokens[np.arange(len(words)) + text_indices] = words

        is_training = block.carried.field("is_training").to_numpy(zero_copy_only=False)[
            expand_group_ids(self.lengths)
        ]
        token_positions = concat_ranges(0, self.lengths)
        self.labels, self.suffixes = np.arange(self.n_words), np.zeros(
            self.n_words, np.int32
        )
        self.weights = np.bincount(self.tokens[is_training], minlength=self.n_words)
        self._level_ends = [self.n_words]
        hashes = word_hashes
        token_states = self.tokens + np.int64(1)
        for length in range(2, order + 1):
            indices = np.flatnonzero(token_positions >= length - 2)
            labels, ngram_ids = unique_with_inverse(
                token_states[indices - 1] * self.n_words + self.tokens[indices]
            )
            suffixes = np.empty(len(labels), np.int32)
            suffixes[ngram_ids] = token_states[indices]
            token_states[indices] = ngram_ids + len(self.labels) + 1
            context, word = np.divmod(labels, self.n_words)
            hashes = np.append(
                hashes, extend_hash(hashes[context - 1], word_hashes[word])
            )
            self._level_ends.append(len(hashes))
            self.labels, self.suffixes = np.append(self.labels, labels), np.append(
                self.suffixes, suffixes
            )
            self.weights = np.append(
                self.weights,
                np.bincount(ngram_ids[is_training[indices]], minlength=len(labels)),
            )
        self.keys = np.append(
            word_hashes | MARKER_BIT, hashes[self.n_words :] & ~MARKER_BIT
        )

    def by_length(self, batch_size: int = 1 << 16) -> Iterator[tuple[int, slice]]:
        """Yield `(length, slice)` batches of same-length n-grams to limit memory use."""
        for length, (start, end) in enumerate(
            pairwise([0, *self._level_ends]), start=1
        ):
            yield from (
                (length, slice(i, min(i + batch_size, end)))
                for i in range(start, end, batch_size)
            )


class BackoffAutomaton:
    """The part of the model reachable from one block. The root has an arc for every word, even if out of vocabulary."""

    def __init__(
        self, ngrams: NGrams, counts: GlobalCounts, smoothing: Sequence[Smoothing]
    ):
        state_counts = np.append(0, counts.of_keys)
        prior = np.ones(len(state_counts))
        probability = (state_counts + 0.5) / (
            counts.marked_total + 0.5 * (counts.n_marked + 1)
        )
        target = np.zeros(len(state_counts), np.int32)
        for length, batch in ngrams.by_length():
            states = np.arange(batch.start, batch.stop) + 1
            backoff_states = ngrams.suffixes[batch]
            context, word = np.divmod(ngrams.labels[batch], ngrams.n_words)
            is_context = (state_counts[states] > 0) & (length < ngrams.order)
            params = smoothing[:length][-1]
            prior[states] = (
                params.prior * np.maximum(state_counts[states], 1) ** params.growth
            )
            if length > 1:
                pseudocounts = prior[context] * probability[backoff_states]
                probability[states] = (state_counts[states] + pseudocounts) / (
                    state_counts[context] + prior[context]
                )
                is_context &= word != ngrams.end
            target[states] = np.where(is_context, states, target[backoff_states])

        self.failure_target = np.append(np.int32(_ROOT_STATE), ngrams.suffixes)
        self.failure_weight = np.log10(prior / (state_counts + prior), out=prior)
        is_arc = (counts.of_keys > 0) | (ngrams.labels < ngrams.n_words)
        self.arc_weight = np.log10(probability, out=probability)[1:][is_arc]
        self.arc_label = ngrams.labels[is_arc]
        self.arc_target = target[1:][is_arc]
        self._n_words = ngrams.n_words
        self._end = ngrams.end
        self._memory = ngrams.order - 1

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, scanning left to right.

        The state depends only on the last `order - 1` tokens. Each chunk replays those tokens first, so it starts in
        the state where the previous chunk ends.
        """
        padded = np.pad(
            tokens,
            (self._memory, -len(tokens) % _CHUNK_SIZE),
            constant_values=self._end,
        )
        chunk_starts = np.arange(0, len(tokens), _CHUNK_SIZE)
        states = np.full(len(chunk_starts), _ROOT_STATE)
        weights = [
            self._step(states, padded[chunk_starts + step])
            for step in range(self._memory + _CHUNK_SIZE)
        ]
        return np.stack(weights[self._memory :], axis=1).reshape(-1)[: len(tokens)]

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state in place by one word, following failure arcs as needed, and return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            query_labels = states[pending] * self._n_words + words[pending]
            arcs = query_labels.copy()
            is_non_root = query_labels >= self._n_words
            # Look up labels in sorted order to improve CPU cache locality in the binary search.
            labels, inverse = unique_with_inverse(query_labels[is_non_root])
            arcs[is_non_root] = np.searchsorted(self.arc_label[:-1], labels)[inverse]
            found = self.arc_label[arcs] == query_labels
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            weights[matched] += self.arc_weight[arcs]
            states[matched] = self.arc_target[arcs]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure_target[states[pending]]
        return weights
