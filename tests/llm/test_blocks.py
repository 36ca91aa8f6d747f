from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from deedhouse.llm.arrays import (
    unique_with_inverse,
    merge_intervals,
    slices,
    split_words,
)
from deedhouse.llm.blocks import MARKER_BIT, TextBlocks
from deedhouse.llm.frames import materialize_large
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split

DETERMINISTIC_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@pytest.mark.parametrize("max_fan", [512, 6, 3])
def test_corpus_word_counts_are_correct_for_any_fan_out(spark, max_fan):
    texts = [
        f"hot hot {generate_text(seed, 30, vocabulary=200)}" for seed in range(60)
    ] + EDGE_CASE_TEXTS
    blocks = TextBlocks(
        documents(spark, texts), col("doc_id"), block_bytes=1000, max_fan=max_fan
    )
    assert blocks.n_blocks > 9

    def extract_keys(block):
        word_ids, text_indices, hashes = split_words(block.texts)
        return SimpleNamespace(
            keys=hashes[word_ids] | MARKER_BIT,
            weights=np.ones(len(word_ids)),
            text=text_indices,
        )

    def build_counts_table(block, extracted, counts):
        doc_counts = [
            [*counts[1:], *counts.of_keys[extracted.text == i]]
            for i in range(len(block.carried))
        ]
        return pa.table(
            {
                "doc_id": block.carried,
                "counts": pa.array(doc_counts, pa.list_(pa.int64())),
            }
        )

    word_counts = Counter(word for text in texts for word in split(text))
    counts_df = blocks.with_counts(
        extract_keys, build_counts_table, "doc_id bigint, counts array<bigint>"
    )
    expected = [
        [
            len(word_counts),
            word_counts.total(),
            *(word_counts[word] for word in split(text)),
        ]
        for text in texts
    ]
    assert dict(counts_df.collect()) == dict(enumerate(expected))


@DETERMINISTIC_SETTINGS
@given(st.lists(st.none() | st.text(" \t\x0b\x1c\x85 aAbÉ", max_size=12), max_size=8))
def test_splits_words_on_ascii_whitespace_only(texts):
    word_ids, text_indices, _ = split_words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split(text)]
    assert word_ids.tolist() == [
        list(dict.fromkeys(expected)).index(word) for word in expected
    ]
    assert text_indices.tolist() == [
        i for i, text in enumerate(texts) for _ in split(text)
    ]


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.lists(st.none() | st.text(max_size=300), max_size=8), max_size=5),
    st.integers(1, 500),
)
def test_slices_preserve_rows_and_order_within_byte_limit(text_batches, max_bytes):
    batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in text_batches
    ]
    chunks = [chunk["text"].to_pylist() for chunk in slices(batches, max_bytes)]
    assert sum(chunks, []) == sum(text_batches, [])
    assert all(
        chunk and sum(len((text or "").encode()) for text in chunk[1:]) <= max_bytes
        for chunk in chunks
    )


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.integers(0, 2**64 - 1) | st.integers(0, 9) | st.integers(2**63, 2**63 + 9)
    )
)
def test_unique_with_inverse_matches_numpy(numbers):
    values = np.array(numbers, np.uint64)
    assert all(
        map(
            np.array_equal,
            unique_with_inverse(values),
            np.unique(values, return_inverse=True),
        )
    )


def test_materialize_large_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    assert materialize_large(spark.range(10).repartition(3)).count() == 10
    assert spark.conf.getAll == original_conf


def test_merges_adjacent_and_nested_intervals():
    starts, ends = merge_intervals(
        np.array([10, 0, 3, 11, 30]), np.array([20, 3, 5, 12, 31])
    )
    assert list(zip(starts, ends)) == [(0, 5), (10, 20), (30, 31)]
