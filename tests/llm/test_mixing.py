import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from deedhouse.llm.mixing import (
    Marginal,
    count_words,
    fit_sampling_rates,
    mix_to_targets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    with_conflicting_columns,
)

SHARES = {
    "source": {"web": 0.4, "books": 0.4, None: 0.2},
    "lang": {"en": 0.5, "de": 0.5},
    "topic": {"0": 0.2, "1": 0.3, "2": 0.5},
}
MARGINALS = [Marginal(name, shares) for name, shares in SHARES.items()]


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with most tokens in one source and with correlated source, language and topic columns."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1 + id % 7) AS text",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "if(pmod(hash(id), 16) < 3 + id % 10, 'de', 'en') AS lang",
        "pmod(hash(id, 1), 3 + id % 2) % 3 AS topic",
    )


@pytest.mark.parametrize("one_task_cells", [100_000, 0])
def test_sampling_rates_match_dense_raking_reference(corpus, one_task_cells):
    cells = fit_sampling_rates(
        corpus, MARGINALS, count_words("text"), 0.1, 1e-4, one_task_cells=one_task_cells
    ).collect()
    indices = [
        tuple(list(shares).index(value) for shares, value in zip(SHARES.values(), cell))
        for cell in cells
    ]
    tokens = np.zeros((3, 2, 3))
    tokens[*zip(*indices)] = [cell.tokens for cell in cells]
    raked = tokens.copy()
    for axis, shares in list(enumerate(SHARES.values())) * 100:
        other_axes = tuple(other for other in range(3) if other != axis)
        raked *= np.expand_dims(
            0.1
            * tokens.sum()
            * np.array(list(shares.values()))
            / raked.sum(other_axes),
            other_axes,
        )
    assert [cell.probability for cell in cells] == pytest.approx(
        [raked[idx] / tokens[idx] for idx in indices], rel=1e-3
    )


def test_sample_matches_target_shares_regardless_of_partitioning(corpus):
    mixed_df = mix_to_targets(corpus, MARGINALS, count_words("text"), 0.2).withColumn(
        "n", count_words("text")
    )
    total_tokens = mixed_df.agg(F.sum("n")).first()[0]
    assert total_tokens == pytest.approx(0.2 * 240_000, rel=0.03)
    for name, shares in SHARES.items():
        shares_df = mixed_df.groupBy(col(name).cast("string")).agg(
            F.sum("n") / total_tokens
        )
        assert dict(shares_df.collect()) == pytest.approx(shares, abs=0.015)
    repartitioned_mix_df = mix_to_targets(
        corpus.repartition(3), MARGINALS, count_words("text"), 0.2
    )
    assert collect_sorted(repartitioned_mix_df.select("doc_id")) == collect_sorted(
        mixed_df.select("doc_id")
    )


def test_rate_is_one_for_scarce_values_and_zero_for_unlisted_values(corpus):
    marginal = Marginal("source", {"web": 0.1, "books": 0.9, "absent": 5})
    rates_df = fit_sampling_rates(corpus, [marginal], lit(1), 0.5).select(
        "value_0", "probability"
    )
    assert dict(rates_df.collect()) == pytest.approx(
        {"web": 0.05 / 0.7, "books": 1.0, None: 0.0}
    )


def test_warns_when_raking_does_not_converge(corpus, caplog):
    for max_sweeps, should_warn in [(30, False), (1, True)]:
        fit_sampling_rates(
            corpus, MARGINALS, count_words("text"), 0.1, max_sweeps=max_sweeps
        )
        assert ("not settled" in caplog.text) == should_warn


def test_preserves_edge_case_rows_and_input_columns(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, EDGE_CASE_TEXTS * 2 + ["lengthy " * 100_000], [None, 1] * 8 + [2]
        )
    )
    identity_marginals = [
        Marginal(length("text"), exponent=1),
        Marginal("doc_id", exponent=1),
    ]
    mixed_df = mix_to_targets(
        docs_df, identity_marginals, count_words("text"), keep_share=1
    )
    assert mixed_df.columns == [*docs_df.columns, "sampling_probability"]
    assert collect_sorted(mixed_df.drop("sampling_probability")) == collect_sorted(
        docs_df
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_tokens(spark, texts):
    marginals = [Marginal("text"), Marginal("text", {None: 1})]
    assert mix_to_targets(
        documents(spark, texts), marginals, count_words("text"), 1
    ).count() == len(texts)
