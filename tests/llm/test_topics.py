import random

import pytest

from deedhouse.llm.topics import TERM_BUCKETS, fit_topics, hash_terms
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns, word


def about(subject: int, seed: int) -> str:
    """Generate text with about two thirds of its words from the subject's vocabulary and the rest from a shared one."""
    rng = random.Random(seed)
    vocab_offsets = rng.choices(
        [0, 1000 * (subject + 1)], [1, 2], k=rng.randint(80, 400)
    )
    return " ".join(word(offset + rng.randrange(150)) for offset in vocab_offsets)


def predict_topics(docs_df, model):
    return [
        topic
        for _, topic in sorted(docs_df.select("doc_id", model.of("text")).collect())
    ]


def test_assigns_distinct_vocabularies_to_distinct_topics(spark):
    subjects = random.Random(0).choices(range(6), [8, 4, 2, 2, 1, 1], k=600)
    docs_df = documents(
        spark, [about(subject, seed) for seed, subject in enumerate(subjects)]
    )
    model = fit_topics(docs_df, n_topics=6, sample_rows=150)
    pairs = set(zip(subjects, predict_topics(docs_df, model)))
    assert sorted(topic for _, topic in pairs) == list(range(6)) and (0, 0) in pairs
    assert fit_topics(docs_df.repartition(7), n_topics=6, sample_rows=150) == model

    counts = [[0] * TERM_BUCKETS for _ in range(6)]
    for buckets, topic in docs_df.select(
        hash_terms("text"), model.of("text")
    ).collect():
        scores = [
            sum(centroid[bucket] for bucket in buckets) for centroid in model.centroids
        ]
        assert topic == scores.index(max(scores))
        for bucket in buckets:
            counts[topic][bucket] += 1
    for centroid, term_counts, total in zip(model.centroids, counts, map(sum, counts)):
        assert centroid == pytest.approx(
            [10_000 * (count / total) ** 0.5 for count in term_counts], abs=0.5
        )


def test_handles_edge_case_texts(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "lengthy " * 200_000] * 2)
    ).selectExpr("*", "1 AS lot")
    topics = predict_topics(docs_df, fit_topics(docs_df, n_topics=4))
    assert [topic is not None for topic in topics[:9]] == [0, 0, 0, 0, 1, 0, 1, 0, 1]
    assert topics[:9] == topics[9:] and set(topics) == {None, 0, 1, 2}


@pytest.mark.parametrize("texts", [[], [None, "", "a b c"]])
def test_corpus_without_terms_produces_no_topics(spark, texts):
    model = fit_topics(documents(spark, texts), n_topics=2)
    assert not model.centroids and predict_topics(
        documents(spark, ["some words"]), model
    ) == [None]
