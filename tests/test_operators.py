"""Tests comparing the distributed operators with brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations
from statistics import median

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc_nulls_first, lit

from deedhouse.operators import components
from deedhouse.operators.components import connected_components
from deedhouse.operators.edit_distance import find_near_pairs
from deedhouse.operators.medians import summarize
from deedhouse.operators.numbering import with_surrogate_keys, with_position
from tests.building import row_multiset
from tests.plans import count_shuffled_rows


def make_df(spark, column_names, rows):
    return spark.createDataFrame(pa.table(dict(zip(column_names.split(), zip(*rows)))))


@pytest.mark.parametrize("periods", [1, 3])
@pytest.mark.parametrize("number", [int, float])
def test_medians_are_exact(spark, number, periods):
    rng = random.Random(4)
    values = [
        None,
        0,
        0,
        1,
        -1,
        1000,
        1001,
        1002,
        -(10**12),
        10**15,
        *[rng.uniform(-50, 5000) for _ in range(30)],
    ]
    values = [value if value is None else number(value) for value in values]
    keys = [None, *"abcdef"]
    rows = [
        (rng.choice(keys), rng.randrange(9), rng.choice(values), rng.randint(1, 3))
        for _ in range(400)
    ]
    rows.append(("no values", 0, None, 2))

    groups = defaultdict(list)
    for key, period, value, weight in rows:
        for offset in range(periods):
            groups[key, period + offset] += [value] * weight
    expected = {}
    for key, members in groups.items():
        non_null = [value for value in members if value is not None]
        expected[key] = (
            len(members),
            len(non_null),
            *[f(non_null) if non_null else None for f in (min, max, median)],
        )

    df = make_df(spark, "key period x weight", rows)
    summary = summarize(
        df, ["key", "period"], col("x"), {"n_rows": lit(1)}, "weight", periods
    ).collect()
    assert {
        (r.key, r.period): (r.n_rows, r.n_values, r.minimum, r.maximum, r.median)
        for r in summary
    } == expected


def test_positions_are_contiguous_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [str(n) for n in range(3000)] + ["", "é", "\uffff", "𝔁"]
    numbered_df = with_position(
        make_df(spark, "text", zip([*texts, None])),
        "position",
        [desc_nulls_first("text")],
    )
    expected = dict(enumerate([None, *sorted(texts, reverse=True)], start=1))
    assert dict(numbered_df.select("position", "text").collect()) == expected


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    names_df = spark.range(50_000).selectExpr("CAST(id AS STRING) AS name")
    keys = [
        dict(
            with_surrogate_keys(names_df.repartition(n), "key", "name", 2**53).collect()
        )
        for n in (1, 7)
    ]
    assert keys[0] == keys[1]
    assert len(set(keys[0].values())) == 50_000
    assert min(keys[0].values()) > 2**53


@pytest.mark.parametrize("one_task_rows", [0, 100])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, one_task_rows
):
    monkeypatch.setattr(components, "ONE_TASK_ROWS", one_task_rows)
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(600)] + [(1000, 1000 + n) for n in range(300)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ] + [(1, 0), (9000, 9000)]
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    expected = {}
    for start in sorted(neighbours):
        if start not in expected:
            members = frontier = {start}
            while frontier := set().union(*map(neighbours.get, frontier)) - members:
                members = members | frontier
            expected.update(
                {node: (len(neighbours[node]), start, len(members)) for node in members}
            )

    components_df = connected_components(make_df(spark, "x y", [*edges, (5000, None)]))
    assert row_multiset(components_df) == {
        (node, *stats): 1 for node, stats in expected.items()
    }


def distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize("anchors_per_bucket", [3, 64])
def test_near_pairs_match_brute_force_regardless_of_bucket_splits(
    spark, anchors_per_bucket
):
    rng = random.Random(6)
    texts = {"".join(rng.choices("ab𝔁", k=rng.randint(1, 6))) for _ in range(120)}
    for original in ["OAK PARTNERS LP", "ELM PARTNERS LP", "A" * 12]:
        for _ in range(40):
            chars = list(original)
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(chars) + 1)
                chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "A", "É"])
            texts.add("".join(chars))
    expected = {
        (a, b, d): 1
        for a, b in combinations(sorted(texts), 2)
        if (d := distance(a, b)) <= 2
    }
    df = make_df(spark, "name", zip([*texts, *texts, "", None]))
    assert (
        row_multiset(find_near_pairs(df, "name", anchors_per_bucket=anchors_per_bucket))
        == expected
    )


@pytest.mark.parametrize("anchors_per_bucket", [2, 64])
def test_near_pairs_match_only_within_blocking_key(spark, anchors_per_bucket):
    rows = [
        (1, "LEE KIM"),
        (1, "LEE KIN"),
        (2, "LEE KIT"),
        (3, "LEE KIM"),
        (3, "LEE KIN"),
        (3, "L"),
        (3, "LEE"),
    ]
    pairs_df = find_near_pairs(
        make_df(spark, "deed name", rows), "name", ["deed"], anchors_per_bucket
    )
    assert row_multiset(pairs_df) == {("LEE KIM", "LEE KIN", 1): 1, ("L", "LEE", 2): 1}


def test_skewed_buckets_add_no_shuffled_or_written_rows(spark, written_plans):
    names_df = spark.range(3000).selectExpr(
        "concat(left(md5(CAST(id AS STRING)), 7), ' PROPERTY PARTNERS LP') AS name"
    )
    assert (
        count_shuffled_rows(find_near_pairs(names_df, "name", anchors_per_bucket=3))
        < 12 * 3000
    )
    assert len(written_plans) == 2


def test_near_pairs_match_brute_force_when_buckets_exceed_task_or_batch_size(
    spark, settings, written_plans
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = random.Random(7)
    texts = {
        "".join(rng.choices("ab𝔁\0", k=rng.randint(1, 5))) + rng.choice(["", " LP"])
        for _ in range(300)
    }
    expected = {
        (a, b, d): 1
        for a, b in combinations(sorted(texts), 2)
        if (d := distance(a, b)) <= 2
    }
    pairs_df = find_near_pairs(
        make_df(spark, "name", zip(texts)),
        "name",
        anchors_per_bucket=4,
        rows_per_bucket=60,
    )
    assert row_multiset(pairs_df) == expected and len(written_plans) > 2
