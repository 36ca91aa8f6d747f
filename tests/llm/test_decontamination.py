import math

import pytest

from deedhouse.llm.decontamination import (
    WORD_PATTERN,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    collect_sorted,
    word_shingles,
    split,
    with_conflicting_columns,
)


def items(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id bigint, text string")
    )


def reference_contamination(text, benchmark, shingle_words, containment):
    words = split(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in benchmark:
        for window in word_shingles(split(item, WORD_PATTERN), 10):
            item_shingles = word_shingles(window, shingle_words)
            for start in range(len(words) - len(window) + 1):
                doc_shingles = word_shingles(
                    words[start : start + len(window)], shingle_words
                )
                if sum(
                    a == b for a, b in zip(item_shingles, doc_shingles)
                ) >= math.ceil(containment * len(item_shingles)):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_ids - {None})


def test_matching_ignores_ascii_case_and_punctuation(spark):
    benchmark_df = items(
        spark, [(1, "a b c d e f g h i j k l"), (2, "Énorme x"), (3, "?!")]
    )
    texts = [
        "So: A, b; C d-e f g h i j. k Z",
        "a b c d e f g h i z j",
        "j i h g f e d c b a",
        "énorme x Énorme X",
    ]
    actual = (
        find_contamination(documents(spark, texts), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.n_words, list(map(tuple, row.spans)), row.n_hit, row.item_ids)
        for row in actual
    ] == [
        (13, [(1, 12)], 11, [1]),
        (11, [], 0, []),
        (10, [], 0, []),
        (4, [(2, 4)], 2, [2]),
    ]


@pytest.mark.parametrize(
    ("shingle_words", "containment", "broadcast_bytes"),
    [(5, 1.0, 1 << 20), (5, 1.0, 0), (1, 0.75, 1 << 20)],
)
def test_contamination_matches_brute_force_reference(
    spark, shingle_words, containment, broadcast_bytes
):
    benchmark = [(n, generate_text(n, 8 + 3 * n, vocabulary=9)) for n in range(5)]
    benchmark += [
        (10, benchmark[3][1]),
        benchmark[4],
        (None, generate_text(9, 12)),
        (11, None),
        (12, "one"),
        (13, "ab " * 11),
    ]
    benchmark += [
        (14, generate_text(14, 3, vocabulary=9)),
        (15, generate_text(15, 7, vocabulary=9)),
    ]
    texts = [
        f"{generate_text(n, n, 9)} {item} {generate_text(-n, n % 3, 9)}"
        for n, (_, item) in enumerate(benchmark)
    ]
    texts += (
        [apply_random_edits(text, 1, 1) for text in texts]
        + [f"{benchmark[2][1]} {benchmark[2][1]}"]
        + EDGE_CASE_TEXTS
    )
    docs_df = with_conflicting_columns(documents(spark, texts))
    result_df = find_contamination(
        docs_df,
        items(spark, benchmark),
        10,
        shingle_words,
        containment,
        broadcast_bytes,
    )
    expected = [
        (n, *reference_contamination(text, benchmark, shingle_words, containment))
        for n, text in enumerate(texts)
    ]
    assert collect_sorted(result_df.drop("spans")) == sort_rows(expected)


def test_checks_full_text_of_each_row_with_null_or_duplicate_ids(spark):
    item = generate_text(1, 10)
    long_text = generate_text(2, 40_000)
    docs_df = documents(
        spark, [item, item, "clean", f"{long_text} {item}", None], [1, 1, 1, None, None]
    )
    result_df = find_contamination(docs_df, items(spark, [(1, item)])).select(
        "doc_id", "n_words", "n_hit"
    )
    assert collect_sorted(result_df) == sort_rows(
        [(1, 10, 10), (1, 10, 10), (1, 1, 0), (None, 40_010, 10), (None, 0, 0)]
    )
    clean_df = drop_contaminated(
        with_conflicting_columns(docs_df), items(spark, [(1, item)])
    )
    assert collect_sorted(clean_df.select("doc_id", "text", "key")) == [
        (1, "clean", "own key"),
        (None, None, "own key"),
    ]


def test_handles_empty_inputs(spark):
    assert collect_sorted(
        find_contamination(documents(spark, ["a b"]), items(spark, []))
    ) == [(0, 2, [], 0, [])]
    assert (
        find_contamination(documents(spark, []), items(spark, [(1, "a")])).count() == 0
    )
