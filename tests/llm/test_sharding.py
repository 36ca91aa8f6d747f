from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import permutations
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col, corr, lit

from deedhouse.llm.sharding import (
    draw_hypergeometric,
    sample_allocation_row,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    with_conflicting_columns,
)
from tests.plans import get_executed_plan


@pytest.mark.parametrize(
    ("n_rows", "piece_rows"), [(0, 10), (3, 10), (1003, 50_000), (1003, 17)]
)
def test_assigns_each_slot_exactly_once(spark, n_rows, piece_rows):
    sharded_rows = shuffle_into_shards(
        spark.range(n_rows, numPartitions=5), 7, piece_rows=piece_rows
    ).collect()
    assert sorted(row.id for row in sharded_rows) == list(range(n_rows))
    assert sorted((row.slot, row.shard) for row in sharded_rows) == [
        divmod(index, 7) for index in range(n_rows)
    ]


def test_shuffle_is_uncorrelated_with_input_order_and_deterministic_per_seed(spark):
    df = spark.range(20_000, numPartitions=4)
    sharded_df = shuffle_into_shards(df, 4, piece_rows=1000)
    assert get_executed_plan(sharded_df).count("Exchange") == 1
    correlations = sharded_df.agg(
        corr("id", "shard"), corr("id", "slot"), corr(col("id") % 5000, "shard")
    ).first()
    assert max(map(abs, correlations)) < 0.03
    assert collect_sorted(sharded_df) == collect_sorted(
        shuffle_into_shards(df, 4, piece_rows=1000)
    )
    assert collect_sorted(sharded_df) != collect_sorted(
        shuffle_into_shards(df, 4, seed=1, piece_rows=1000)
    )


def test_permutations_are_uniformly_distributed(spark):
    def sample_permutation(seed):
        sharded_rows = shuffle_into_shards(
            spark.range(3, numPartitions=2), 2, seed
        ).collect()
        return tuple(
            row.id
            for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
        )

    with ThreadPoolExecutor(8) as pool:
        counts = Counter(pool.map(sample_permutation, range(90)))
    # 20.5 is the chi-squared critical value for five degrees of freedom at a significance level of 0.001.
    assert (
        sum(
            (counts[permutation] - 15) ** 2 / 15
            for permutation in permutations(range(3))
        )
        < 20.5
    )


def test_parquet_round_trip_preserves_edge_case_rows(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 2 + ["long " * 200_000]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None, 1] * len(EDGE_CASE_TEXTS) + [2])
    )
    write_shards(
        shuffle_into_shards(docs_df.withColumn("shard", lit("old")), 3),
        str(tmp_path / "shards"),
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(stored_df.select(*docs_df.columns)) == collect_sorted(docs_df)
    assert collect_sorted(stored_df.groupBy("shard").count()) == [
        (0, 6),
        (1, 6),
        (2, 5),
    ]


def test_allocation_matrix_has_exact_marginals_above_one_billion_rows():
    sizes = np.array([5 * 10**10, 1, 0, 3 * 10**9 - 1, 7 * 10**9])
    capacity = np.array([2, 0, 3, 1]) * 10**10
    matrix = np.array(
        [sample_allocation_row(sizes, capacity, source, seed=3) for source in range(5)]
    )
    assert matrix.min() >= 0
    assert np.array_equal(matrix.sum(axis=1), sizes) and np.array_equal(
        matrix.sum(axis=0), capacity
    )


def test_samples_follow_hypergeometric_distribution():
    rng, n_trials = np.random.default_rng(0), 10_000
    counts = Counter(
        tuple(draw_hypergeometric(rng, np.array([5, 3, 2]), 4)) for _ in range(n_trials)
    )
    for (a, b, c), count in counts.items():
        assert count / n_trials == pytest.approx(
            comb(5, a) * comb(3, b) * comb(2, c) / comb(10, 4), abs=0.015
        )
