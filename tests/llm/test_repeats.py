import random

import pyarrow as pa
import pytest

from deedhouse.llm.arrays import flatten_to_bytes
from deedhouse.llm.prefix_free import SuffixArray, Triggers
from deedhouse.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sort_rows,
    reference_repeats,
    generate_text,
    with_conflicting_columns,
)


def assert_matches_reference(spark, texts, min_length, ids=None, **options):
    result = remove_repeats(
        with_conflicting_columns(documents(spark, texts, ids)), min_length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    expected = [
        (doc_id, *fields)
        for doc_id, fields in zip(
            ids or range(len(texts)), reference_repeats(texts, min_length)
        )
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_removes_repeats_at_min_length_and_keeps_shorter_ones(spark):
    at_min = generate_text(1, 60)[:200]
    below_min = generate_text(2, 60)[:199]
    texts = [
        f"A{at_min}B",
        f"CC{at_min}",
        f"D{below_min}E",
        f"F{below_min}G",
        at_min[:100],
        at_min[100:],
    ]
    result = {
        row.doc_id: row for row in remove_repeats(documents(spark, texts)).collect()
    }
    assert [list(map(tuple, result[n].spans)) for n in range(6)] == [
        [(1, 201)],
        [(2, 202)],
        [],
        [],
        [],
        [],
    ]
    assert [bytes(result[n].kept).decode() for n in range(6)] == [
        "AB",
        "CC",
        *texts[2:],
    ]


@pytest.mark.parametrize(
    "options", [{}, {"block_bytes": 6000, "bucket_windows": 2000, "crowded_uses": 5}]
)
def test_handles_duplicates_shared_passages_and_edge_case_texts(spark, options):
    passage = generate_text(1, 70)
    original = generate_text(2, 400)
    texts = [
        f"{generate_text(seed, seed % 30)} {passage} {generate_text(-seed * 7, seed % 7)}"
        for seed in range(10, 40)
    ]
    texts += (
        [original] * 3
        + [apply_random_edits(original, seed, 4) for seed in range(6)]
        + [generate_text(3, 50) * 2, generate_text(4, 30_000)]
    )
    assert_matches_reference(
        spark,
        texts + EDGE_CASE_TEXTS + ["é" * 101, "y" * 200, "z" * 201],
        200,
        **options,
    )


@pytest.mark.parametrize(("length", "crowded_uses"), [(16, 10_000), (17, 3), (33, 8)])
def test_handles_dense_overlapping_repeats_with_small_alphabet(
    spark, length, crowded_uses
):
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("ab\x00", k=rng.randint(1, length))) for _ in range(12)
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(60)]
    assert_matches_reference(
        spark,
        texts,
        length,
        block_bytes=2000,
        bucket_windows=500,
        crowded_uses=crowded_uses,
    )


def test_prefix_free_parsing_produces_sorted_suffix_array():
    text = " ".join(
        [
            *(apply_random_edits(generate_text(1, 60), seed, 2) for seed in range(20)),
            "ab" * 50,
            "c" * 80,
            "end",
        ]
    ).encode()
    triggers = Triggers(window_bytes=40, reach=16)
    offsets, _ = triggers.find(*flatten_to_bytes(pa.array([text])))
    segments = [
        text[prev + 1 : offset + 40]
        for prev, offset in zip([-1, *offsets], offsets)
        if prev + 40 < len(text)
    ]
    suffix_array = SuffixArray(*flatten_to_bytes(pa.array(segments)), triggers)
    suffixes = [
        segments[n][start:]
        for n, start in zip(suffix_array.segment, suffix_array.skipped)
    ]
    assert len(suffixes) == len(text) - 39
    assert [suffixes[n] for n in suffix_array.order] == sorted(suffixes)


def test_preserves_rows_with_null_or_duplicate_ids(spark):
    texts = [
        generate_text(1, 60),
        generate_text(1, 60),
        generate_text(2, 60),
        generate_text(3, 60),
        None,
    ]
    assert_matches_reference(spark, texts, 200, ids=[7, 7, 7, None, None])


@pytest.mark.parametrize("texts", [[], [None], ["short"]])
def test_handles_empty_null_and_short_inputs(spark, texts):
    assert_matches_reference(spark, texts, 200)


def test_rejects_min_length_below_two_hashed_substrings(spark):
    with pytest.raises(ValueError, match="min_length"):
        remove_repeats(documents(spark, ["text"]), 15)
