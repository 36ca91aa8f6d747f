import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedhouse.llm import jaccard
from deedhouse.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sort_rows,
    reference_duplicate_groups,
    generate_text,
    collect_sorted,
    split,
    with_conflicting_columns,
)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = generate_text(1, 200).split()
    # Sets of 125, 100, 80 and 63 shingles, each a subset of the previous one.
    texts = [" ".join(words[: size + 4]) for size in (125, 100, 80, 63)] + [
        "Two words",
        "two\tWORDS",
        "two words more",
    ]
    expected = [
        (0, 125, 0),
        (1, 100, 0),
        (2, 80, 0),
        (3, 63, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
    ]
    assert (
        collect_sorted(find_near_duplicate_groups(documents(spark, texts))) == expected
    )


@pytest.mark.parametrize("options", [{}, {"slab_weight": 900, "block_bytes": 20_000}])
def test_groups_match_all_pairs_reference(spark, options):
    boilerplate = generate_text(2, 100)
    texts = [
        apply_random_edits(generate_text(1, 150), seed, seed % 7) for seed in range(80)
    ]
    texts += [
        f"{boilerplate} {generate_text(seed, 8 + seed % 20)}"
        for seed in range(100, 140)
    ]
    texts += (
        [generate_text(3, 40)] * 30
        + [generate_text(seed, 50) for seed in range(200, 220)]
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        generate_text(4, 30_000),
        apply_random_edits(generate_text(4, 30_000), 1, 300),
    ]
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts)), **options
    )
    assert collect_sorted(groups_df) == sort_rows(reference_duplicate_groups(texts))


@pytest.mark.parametrize("percent", [60, 100])
def test_finds_sparse_matches_among_overlapping_sets(spark, percent):
    texts = [generate_text(seed, 4 + seed % 12, vocabulary=24) for seed in range(250)]
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), Similarity(1, percent / 100), slab_weight=700
    )
    assert collect_sorted(groups_df) == sort_rows(
        reference_duplicate_groups(texts, 1, percent)
    )


def test_similarity_join_returns_all_matching_pairs_of_distinct_sets(spark):
    texts = [
        generate_text(seed % 150, 4 + seed % 150 % 12, vocabulary=14)
        for seed in range(170)
    ] + ["", ""]
    sets = [frozenset(split(text)) for text in texts]
    canonical_ids = [
        sets.index(word_set) if word_set else n for n, word_set in enumerate(sets)
    ]
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(set(canonical_ids)), 2)
    ]
    expected = [
        (a, b, overlap / union_size)
        for a, b, overlap, union_size in pairs
        if 10 * overlap >= 7 * union_size > 0
    ]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, texts), Similarity(1, 0.7), slab_weight=700
    )
    assert len(expected) > 50 and collect_sorted(pairs_df) == sort_rows(expected)
    assert collect_sorted(members_df) == sort_rows(enumerate(canonical_ids))


def test_tile_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    tile_counts = []
    original_compare = jaccard._compare_tiles
    monkeypatch.setattr(
        jaccard,
        "_compare_tiles",
        lambda *args: tile_counts.append(args[3].count()) or original_compare(*args),
    )
    base_text = generate_text(1, 136)
    texts = [f"{base_text} copy{i}" for i in range(600)]
    groups_df = find_near_duplicate_groups(documents(spark, texts), slab_weight=4000)
    assert {row.component_id for row in groups_df.collect()} == {0}
    n_slabs = 30
    assert sum(tile_counts) <= 2 * n_slabs


def test_many_small_sets_are_distributed_across_tiles(spark, monkeypatch):
    tile_sizes = []
    original_broadcast = jaccard.broadcast_if_few

    def record_tile_sizes(df):
        if "tile" in df.columns:
            tile_sizes.extend(
                n_sets for _, n_sets in df.groupBy("tile").count().collect()
            )
        return original_broadcast(df)

    monkeypatch.setattr(jaccard, "broadcast_if_few", record_tile_sizes)
    base_text = generate_text(1, 20)
    groups_df = find_near_duplicate_groups(
        documents(spark, [f"{base_text} copy{i}" for i in range(3000)])
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert max(tile_sizes) < 2.5 * jaccard.SLAB_SETS


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    docs_df = documents(
        spark,
        [text_a, text_a, text_a, text_b, text_b, "", "", generate_text(3, 9)],
        [None, 5, 5, 5, 9, 3, 3, None],
    )
    expected = [
        (None, 46, 5),
        (5, 46, 5),
        (5, 46, 5),
        (5, 46, 5),
        (9, 46, 5),
        (3, 0, 3),
        (3, 0, 3),
        (None, 5, None),
    ]
    assert collect_sorted(find_near_duplicate_groups(docs_df)) == sort_rows(expected)

    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs_df))
    assert deduplicated_df.columns == with_conflicting_columns(docs_df).columns
    expected = [(5, text_a), (5, text_b), (3, ""), (3, ""), (None, generate_text(3, 9))]
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == sort_rows(
        expected
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sets(st.integers(0, 300), min_size=1), min_size=2, max_size=5))
def test_signatures_never_underestimate_overlap(sets):
    signatures = jaccard.compute_bitmap_signatures(
        [np.array(sorted(shingles), np.uint64) for shingles in sets]
    )
    sizes = np.array([len(shingles) for shingles in sets])
    bounds = jaccard.compute_overlap_bounds(signatures[0], signatures, sizes[0], sizes)
    assert all(bound >= len(sets[0] & other) for bound, other in zip(bounds, sets))
