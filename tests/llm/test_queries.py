"""End-to-end tests of the corpus queries and pipeline on complete datasets."""

import random
import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from deedhouse.llm import plain_sql, queries
from deedhouse.llm.language_model import SMOOTHING
from deedhouse.sources.folders import materialize
from tests.comparing import assert_equals_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ReferenceNgramModel,
    sort_rows,
    reference_duplicate_groups,
    reference_repeats,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
    word,
)
from tests.plans import get_executed_plan

TABLES = ["documents", "labels", "benchmark", "embeddings", "conversations"]


def stored(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def write_modified_tables(output_dir, data_dir, transform):
    for name in TABLES:
        pq.write_table(
            transform(name, stored(data_dir, name)), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.fixture(scope="module")
def texts(small_dir):
    documents = stored(small_dir, "documents").sort_by("doc_id")
    assert documents["doc_id"].to_pylist() == list(range(documents.num_rows))
    return documents["text"].to_pylist()


@pytest.mark.parametrize("name", ["benchmark_contamination", "nearest_vectors"])
def test_queries_match_reference_sql(spark, medium_dir, name):
    assert assert_equals_sql(
        getattr(queries, name)(spark, medium_dir),
        getattr(plain_sql, name.upper()),
        medium_dir,
    )


def test_source_mixture_matches_temperature_scaled_topic_language_and_source_shares(
    spark, tmp_path
):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        subject = rng.choices(range(3), [6, 3, 1])[0]
        source = rng.choices("abc", [7, 2, 1 + subject])[0]
        lang = rng.choices(["en", "de"], [5, 1 + subject])[0]
        text = f"{word(subject)} " * rng.randint(1, 9)
        rows.append(
            {
                "doc_id": doc_id,
                "text": text,
                "lang": lang,
                "source": source,
                "subject": subject,
            }
        )
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    sampled_rows = queries.source_mixture(spark, str(tmp_path)).collect()
    assert all(row.topic == rows[row.doc_id]["subject"] for row in sampled_rows)

    for column in ("subject", "lang", "source"):
        available, sampled = Counter(), Counter()
        for row in rows:
            available[row[column]] += len(row["text"].split())
        for row in sampled_rows:
            sampled[rows[row.doc_id][column]] += row.n_tokens
        scale = (
            available.total() / 2 / sum(n_words**0.7 for n_words in available.values())
        )
        assert sampled == pytest.approx(
            {value: scale * n_words**0.7 for value, n_words in available.items()},
            rel=0.05,
        )


def test_chat_texts(spark, small_dir):
    texts = {}
    for turn in stored(small_dir, "conversations").sort_by("turn").to_pylist():
        rendered = f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>\n"
        texts[turn["conv_id"]] = texts.get(turn["conv_id"], "") + rendered
    expected = [
        item
        for item in texts.items()
        if sum(other.startswith(item[1]) for other in texts.values()) == 1
    ]
    assert collect_sorted(
        queries.chat_texts(spark, small_dir).select("conv_id", "text")
    ) == sort_rows(expected)


def test_repeated_passages(spark, small_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, (size, spans, deduplicated) in enumerate(
            reference_repeats(texts, 200)
        )
    ]
    assert collect_sorted(queries.repeated_passages(spark, small_dir)) == sort_rows(
        expected
    )


def test_near_duplicates(spark, small_dir, texts):
    assert collect_sorted(queries.near_duplicates(spark, small_dir)) == sort_rows(
        reference_duplicate_groups(texts)
    )


def test_language_model_scores(spark, small_dir, texts):
    train_texts = [
        text for doc_id, text in enumerate(texts) if assign_fold(doc_id) != 1
    ]
    model = ReferenceNgramModel(train_texts, 3, *SMOOTHING)
    scores = queries.language_model_scores(spark, small_dir).collect()
    assert len(scores) == len(texts)
    for doc_id, held_out, *metrics in scores:
        assert held_out == (assign_fold(doc_id) == 1) and metrics == pytest.approx(
            model.report(texts[doc_id]), rel=1e-5
        )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_shard_assignment(spark, small_dir, texts):
    rows = queries.shard_assignment(spark, small_dir).collect()
    expected = [
        (n, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for n, text in enumerate(texts)
    ]
    assert sorted(row[:4] for row in rows) == expected
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(index, 40) for index in range(len(texts))
    ]


def test_archived_pages(spark, small_dir):
    first_id_by_payload, expected = {}, []
    for page in stored(small_dir, "pages").sort_by("page_id").to_pylist():
        payload = page["html"].encode()
        first_id = first_id_by_payload.setdefault(payload, page["page_id"])
        type_and_ref = (
            ("response", None) if first_id == page["page_id"] else ("revisit", first_id)
        )
        expected.append(
            (
                page["page_id"],
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert collect_sorted(queries.archived_pages(spark, small_dir)) == sort_rows(
        expected
    )


def test_whitening_is_fitted_on_deduplicated_embeddings(spark, small_dir, tmp_path):
    embeddings = (
        stored(small_dir, "embeddings").sort_by("vec_id")["embedding"].to_pylist()
    )
    valid_vectors = embeddings + embeddings[:1] * 100
    vectors = pa.array(
        [*valid_vectors, None, [None] * 64, [float("inf")] * 64], pa.list_(pa.float32())
    )
    pq.write_table(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors}),
        tmp_path / "embeddings.parquet",
    )
    actual = (
        queries.whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: actual[name].to_numpy().reshape(len(valid_vectors), 4)
        for name in actual.column_names
    }

    x = np.floor(256 * np.array(valid_vectors)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    variances, components = (
        values[..., :-5:-1] for values in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    whitened = (x - distinct.mean(0)) @ components / np.sqrt(variances)
    assert (actual["component"] == [1, 2, 3, 4]).all() and (
        actual["n"] == len(distinct)
    ).all()
    assert (
        actual["deviation"].T == ((len(distinct) * x - distinct.sum(0)) ** 2).sum(1)
    ).all()
    assert np.allclose(
        actual["whitened"],
        whitened * np.sign(whitened[0] * actual["whitened"][0]),
        rtol=0,
        atol=1e-10,
    )
    assert (
        np.allclose(actual["explained"], variances / distinct.var(0).sum())
        and actual["identity_error"].max() < 1e-12
    )


def test_shard_sizes_and_checksums_are_computed_after_shuffle(spark, small_dir):
    after_exchange, before_exchange = get_executed_plan(
        queries.shard_assignment(spark, small_dir)
    ).split("Exchange", 1)
    assert "crc32(" in after_exchange and "octet_length(" in after_exchange
    assert "text#" in before_exchange and "crc32" not in before_exchange


@pytest.mark.parametrize(
    ("name", "label"), [("toxicity_scores", "toxic"), ("quality_scores", "quality")]
)
def test_classifiers_are_accurate_on_holdout_without_label_leakage(
    spark, medium_dir, tmp_path, name, label
):
    def drop_held_out_labels(table_name, table):
        return (
            table.filter([assign_fold(n) != 0 for n in table["doc_id"].to_pylist()])
            if table_name == "labels"
            else table
        )

    scored = getattr(queries, name)(spark, medium_dir).toArrow().sort_by("doc_id")
    holdout = scored.filter(scored["held_out"]).join(
        stored(medium_dir, "labels"), "doc_id", join_type="inner"
    )
    assert np.mean(holdout["predicted"].to_numpy() == holdout[label].to_numpy()) >= 0.95
    rescored_df = getattr(queries, name)(
        spark, write_modified_tables(tmp_path, medium_dir, drop_held_out_labels)
    )
    assert np.allclose(
        rescored_df.toArrow().sort_by("doc_id")["score"], scored["score"]
    )


@pytest.mark.parametrize(
    "name", ["source_mixture", "benchmark_contamination", "chat_texts"]
)
def test_queries_avoid_python_udfs_and_cross_joins(spark, small_dir, monkeypatch, name):
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_executed_plan(writer._df))
        or original_write(writer, path),
    )
    assert materialize(getattr(queries, name)(spark, small_dir)).count()
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if node in "".join(plans)
    ]


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, small_dir, texts):
    documents = stored(small_dir, "documents")
    edge_cases = pa.Table.from_pylist(
        [{"text": text} for text in EDGE_CASE_TEXTS], documents.schema
    )
    docs_df = with_conflicting_columns(
        spark.createDataFrame(
            pa.concat_tables([documents, documents.slice(0, 20), edge_cases])
        )
    )
    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        input_rows, docs_df = Counter(collect_sorted(docs_df)), materialize(
            stage(spark, docs_df, small_dir)
        )
        assert docs_df.columns == columns + ["shard", "slot"] * (name == "sharding")
        assert (
            Counter() < Counter(collect_sorted(docs_df.select(columns))) <= input_rows
        )
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs_df.where("doc_id IS NOT NULL").collect()
        )

    labels = stored(small_dir, "labels").to_pylist()
    assert (
        np.mean(
            [
                (label["doc_id"] in ids_by_stage["quality"]) == label["quality"]
                for label in labels
            ]
        )
        >= 0.95
    )
    groups = reference_duplicate_groups(
        [texts[doc_id] for doc_id in ids_by_stage["quality"]]
    )
    assert ids_by_stage["near_duplicates"] == sorted(
        {ids_by_stage["quality"][first] for _, _, first in groups}
    )
    contaminated_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, small_dir)
        .where("contaminated")
        .collect()
    }
    assert ids_by_stage["decontamination"] == sorted(
        set(ids_by_stage["near_duplicates"]) - contaminated_ids
    )
    assert (
        0.3 < len(ids_by_stage["mixing"]) / len(ids_by_stage["decontamination"]) < 0.7
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stages_handle_large_and_blank_texts_and_preserve_existing_shard_column(
    spark, small_dir, name, stage
):
    documents = stored(small_dir, "documents")
    long_text = generate_text(0, 150_000)
    edge_cases = pa.Table.from_pylist(
        [{"doc_id": -1, "text": text} for text in (long_text, None, "", " \n")],
        documents.schema,
    )
    docs_df = spark.createDataFrame(
        pa.concat_tables([documents, edge_cases])
    ).selectExpr("*", "'own' AS shard", "0 AS topic")
    result = stage(spark, docs_df, small_dir).toArrow()
    assert len(long_text) > 1_000_000 and set(
        result["shard_" if name == "sharding" else "shard"].to_pylist()
    ) == {"own"}

    retained = {row["text"] for row in result.to_pylist() if row["doc_id"] == -1}
    input_texts = set(edge_cases["text"].to_pylist())
    assert {"quality": retained <= {long_text}, "mixing": retained <= input_texts}.get(
        name, retained == input_texts
    )


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    shards_df = corpus_pipeline.run(
        spark,
        write_modified_tables(tmp_path, small_dir, lambda _, table: table.slice(0, 0)),
    )
    assert (
        shards_df.columns
        == [*stored(small_dir, "documents").column_names, "shard", "slot"]
        and shards_df.isEmpty()
    )
