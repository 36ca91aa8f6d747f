"""Tests for the toxicity and quality classifiers. All insults and spam texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from deedhouse.llm.quality import (
    N_FEATURES,
    Reading,
    init_parameters,
    extract_passage_features,
    train_quality,
)
from deedhouse.llm.toxicity import (
    CharacterNGrams,
    compute_log_count_ratios,
    train_toxicity,
)
from deedhouse.llm.training import SampleLimits, get_labelled_texts, sample_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.llm.plain_classifiers import reference_quality, reference_toxicity

INSULTS = ["zyxwyf", "qwörph", "vexxuj"]
SPAM_TEXTS = ["BUY!! NOW!! " * 50, "home | about | shop | " * 30, "spam " * 120]


def generate_text_with_insert(seed, snippets, n_words):
    """Generate text with one of the snippets inserted at a random position."""
    rng = random.Random(seed)
    words = generate_text(seed, n_words, vocabulary=300).split()
    words.insert(rng.randrange(len(words) + 1), rng.choice(snippets))
    return " ".join(words)


def generate_mixed_texts(seeds, snippets, n_words):
    return [
        (
            generate_text_with_insert(seed, snippets, n_words)
            if seed % 4 == 0
            else generate_text(seed, n_words, 300)
        )
        for seed in seeds
    ]


def make_labeled_df(spark, texts, labels):
    return spark.createDataFrame(list(zip(texts, labels)), "text string, label int")


def scores(spark, model, texts):
    scored_df = with_conflicting_columns(documents(spark, texts)).select(
        "doc_id", model.score("text")
    )
    return np.array([score for _, score in sorted(scored_df.collect())])


@pytest.fixture(scope="module")
def toxicity(spark):
    return train_toxicity(
        make_labeled_df(
            spark,
            generate_mixed_texts(range(400), INSULTS, 60),
            [int(n % 4 == 0) for n in range(400)],
        )
    )


@pytest.fixture(scope="module")
def quality(spark):
    return train_quality(
        make_labeled_df(
            spark,
            generate_mixed_texts(range(300), SPAM_TEXTS, 700),
            [int(n % 4 != 0) for n in range(300)],
        )
    )


def test_toxicity_classifies_unseen_texts(spark, toxicity):
    assert (
        list(
            scores(
                spark, toxicity, generate_mixed_texts(range(1000, 1200), INSULTS, 60)
            )
            >= 0.5
        )
        == [1, 0, 0, 0] * 50
    )
    long_text = generate_text(1, 50_000, vocabulary=300)
    clean_score, toxic_score = scores(
        spark, toxicity, [long_text, f"{long_text} QWÖRPH"]
    )
    assert toxic_score > clean_score


def test_toxicity_matches_reference(spark, toxicity):
    texts = [
        *generate_mixed_texts(range(2000, 2008), INSULTS, 500),
        *EDGE_CASE_TEXTS,
        f"{'é ' * 498}{INSULTS[1]}\n{INSULTS[0]}",
    ]
    assert scores(spark, toxicity, texts) == pytest.approx(
        [reference_toxicity(toxicity, text) for text in texts]
    )


def test_quality_matches_reference(spark, quality):
    texts = [
        *generate_mixed_texts(range(2000, 2008), SPAM_TEXTS, 300),
        *EDGE_CASE_TEXTS,
        "Twice TWICE 12, é\r\n" * 70,
    ]
    assert scores(spark, quality, texts) == pytest.approx(
        [reference_quality(quality, text) for text in texts]
    )


def test_large_text_is_classified_by_most_toxic_passage(spark, toxicity):
    clean = generate_text(1, 150_000, vocabulary=300)
    toxic = generate_text_with_insert(1000, INSULTS, 60)
    assert len(clean) > 1_000_000
    injected = [
        f"{clean[:offset]} {toxic} {clean[offset:]}"
        for offset in (0, 500_000, len(clean))
    ]
    repeated = " ".join([toxic] * (len(clean) // len(toxic)))
    assert list(scores(spark, toxicity, [clean, *injected, repeated]) >= 0.5) == [
        0,
        1,
        1,
        1,
        1,
    ]


def test_toxicity_is_unchanged_when_insult_spans_passage_boundary(toxicity):
    actual = toxicity.score_texts(
        pa.array([" " * offset + INSULTS[0] for offset in range(2100)])
    )
    assert actual[0] >= 0.5 and actual == pytest.approx(actual[0])


def test_toxicity_trains_on_long_texts_with_one_toxic_passage(spark):
    labels = [int(n % 4 == 0) for n in range(200)]
    model = train_toxicity(
        make_labeled_df(spark, generate_mixed_texts(range(200), INSULTS, 1500), labels)
    )
    texts = [
        text
        for n_words in (20, 30_000)
        for text in generate_mixed_texts(range(1000, 1004), INSULTS, n_words)
    ]
    assert list(scores(spark, model, texts) >= 0.5) == [1, 0, 0, 0] * 2


def test_duplicate_examples_do_not_change_model(spark, toxicity):
    seeds = [*range(400), *[0] * 300]
    model = train_toxicity(
        make_labeled_df(
            spark,
            generate_mixed_texts(seeds, INSULTS, 60),
            [int(n % 4 == 0) for n in seeds],
        )
    )
    assert np.array_equal(model.buckets, toxicity.buckets) and np.allclose(
        model.weights, toxicity.weights
    )


def test_log_count_ratios_use_all_examples(spark):
    grams = CharacterNGrams(shortest=3, longest=3)
    buckets, ratios = compute_log_count_ratios(
        make_labeled_df(spark, ["x"] * 29 + ["y"] * 69, [1] * 29 + [0] * 69), grams
    )
    x, y = grams.present(pa.array(["X", "y"]))[1]
    assert dict(zip(buckets, np.exp(ratios))) == pytest.approx(
        {x: (29 / 0.3 + 2) / 2, y: 2 / (69 / 0.7 + 2)}
    )


@pytest.mark.parametrize("grams", [CharacterNGrams(), CharacterNGrams(3, 5)])
def test_ngrams_are_character_based_and_respect_word_boundaries(grams):
    def count_distinct_ngrams(text):
        words = [f" {word} " for word in text.lower().split()]
        lengths = range(grams.shortest, grams.longest + 1)
        return len(
            {
                word[i : i + n]
                for word in words
                for n in lengths
                for i in range(len(word) - n + 1)
            }
        )

    texts = ["é😀é😀é😀", "", "abcd", "a", "One\ttwo  one\nextraordinary b ", " \n "]
    ngram_counts = np.bincount(grams.present(pa.array(texts))[0], minlength=len(texts))
    assert list(ngram_counts) == list(map(count_distinct_ngrams, texts))
    assert [len(grams.present(pa.array([text]))[0]) for text in texts] == list(
        ngram_counts
    )


def test_quality_flags_unseen_texts_with_one_spam_passage(spark, quality):
    assert (
        list(
            scores(
                spark, quality, generate_mixed_texts(range(1000, 1100), SPAM_TEXTS, 700)
            )
            >= 0.3
        )
        == [0, 1, 1, 1] * 25
    )


def test_attention_focuses_on_spam_at_end_of_long_text(quality):
    forward_pass = quality.read(
        pa.array([f"{generate_text(1, 3000, 300)} {SPAM_TEXTS[0]}"])
    )
    assert forward_pass.attention.sum() == pytest.approx(1)
    assert len(forward_pass.attention) > 30 and forward_pass.attention[-2:].sum() > 0.5
    assert forward_pass.probability[0] < 0.3


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: rng.normal(0, 0.3, value.shape)
        for name, value in init_parameters(rng, 4).items()
    }
    features = rng.normal(size=(8, N_FEATURES))
    n_passages = np.array([3, 1, 4])
    labels = np.array([1, 0, 0])

    def compute_loss(overrides):
        probability = Reading(parameters | overrides, features, n_passages).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for name, gradient in (
        Reading(parameters, features, n_passages).gradients(labels).items()
    ):
        step = 1e-6 * rng.normal(size=np.shape(gradient))
        difference = compute_loss({name: parameters[name] + step}) - compute_loss(
            {name: parameters[name] - step}
        )
        assert difference == pytest.approx(2 * np.sum(gradient * step), rel=1e-4)


def test_passage_features_cover_all_bytes_and_are_independent_of_batching():
    batch_features, n_passages = extract_passage_features(
        pa.array(EDGE_CASE_TEXTS, pa.string()), 100
    )
    assert list(n_passages) == [1, 1, 1, 1, 1, 1, 7, 9]
    per_text_features = [
        extract_passage_features(pa.array([text], pa.string()), 100)[0]
        for text in EDGE_CASE_TEXTS
    ]
    assert np.allclose(batch_features, np.concatenate(per_text_features))


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_edge_case_texts_get_valid_probabilities(spark, request, name):
    actual = scores(spark, request.getfixturevalue(name), EDGE_CASE_TEXTS * 2)
    assert ((actual >= 0) & (actual <= 1)).all() and actual[0] == pytest.approx(
        actual[1]
    )
    assert actual[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        actual[len(EDGE_CASE_TEXTS) :]
    )
    assert not len(scores(spark, request.getfixturevalue(name), []))


@pytest.mark.parametrize("train", [train_toxicity, train_quality])
def test_training_handles_empty_and_single_class_input(spark, train):
    assert list(
        scores(spark, train(make_labeled_df(spark, [], [])), ["text", None])
    ) == [0.5, 0.5]
    assert (
        scores(spark, train(make_labeled_df(spark, ["", "text"], [1, 1])), ["text"])
        > 0.5
    )


def test_examples_exclude_missing_and_conflicting_labels(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["a", "a", None, "c", "d", "e", "f"], [1, 1, 2, 3, 4, 5, None])
    )
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, None),
        (None, 1),
        (9, 1),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id bigint, toxic int")
    assert collect_sorted(get_labelled_texts(docs_df, labels_df, "toxic")) == sort_rows(
        [("a", 1), ("a", 1), ("", 0)]
    )


@pytest.mark.parametrize(
    ("bound", "size"),
    [(SampleLimits(), 50), (SampleLimits(rows=7), 7), (SampleLimits(9, 23), 5)],
)
def test_sample_respects_limits(spark, bound, size):
    examples_df = make_labeled_df(
        spark, [f"{n % 50:02d}" for n in range(200)], [0] * 200
    )
    rows, labels = sample_features(
        examples_df,
        bound,
        lambda texts: np.array(texts.to_pylist(), int)[:, None],
        np.int32,
    )
    assert len({row[0] for row in rows}) == len(labels) == size
