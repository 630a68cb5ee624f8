"""Test the built-in queries and the corpus pipeline on the sample tables."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from starfit.llm import queries, queries_sql
from starfit.llm.vocabulary import load_tokenizer
from starfit.sources.scratch import materialize
from tests.llm.corpus import DOCS_SCHEMA, TOXIC_WORDS, documents, make_edge_case_rows
from tests.llm.test_toxicity import generate_labelled_texts
from tests.support import assert_same_rows, get_data_folder, create_df

DOCUMENTS_SCHEMA = f"{DOCS_SCHEMA}, lang STRING, source STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def sample(table_name):
    return pd.read_parquet(f"{get_data_folder('sf0.01')}/{table_name}.parquet")


def get_executed_plans(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    executions = store.executionsList(max(store.executionsCount() - 100, 0), 100)
    executions = [executions.apply(n) for n in range(executions.size())]
    return {
        execution.executionId(): execution.physicalPlanDescription()
        for execution in executions
    }


@pytest.mark.parametrize("name", ["exact_dedup", "line_dedup"])
def test_query_matches_reference_sql(spark, name):
    connection = duckdb.connect()
    connection.register("documents", sample("documents"))
    expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, get_data_folder("sf0.01")).toArrow()
    assert (
        actual.sort_by("doc_id").to_pylist() == expected.sort_by("doc_id").to_pylist()
    )


def test_search_matches_reference_sql(spark):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.register(table, sample(table))
    expected = connection.sql(queries_sql.BENCHMARK_SEARCH).to_arrow_table()
    assert_same_rows(
        queries.benchmark_search(spark, get_data_folder("sf0.01")).toArrow(), expected
    )


@pytest.mark.parametrize(
    "query", [queries.exact_dedup, queries.line_dedup, queries.source_mix]
)
def test_native_queries_avoid_python_udfs_and_cross_joins(spark, query):
    prior_plans = get_executed_plans(spark)
    query(spark, get_data_folder("sf0.001")).collect()
    plans = "".join(
        plan
        for exec_id, plan in get_executed_plans(spark).items()
        if exec_id not in prior_plans
    )
    assert "documents.parquet" in plans
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize(
    "query, table, truth, prediction, folds, fold, accuracy",
    [
        (queries.language_id, "documents", "lang", "lang_pred", 4, 2, 0.98),
        (queries.quality_scores, "labels", "quality", "predicted", 5, 0, 0.97),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 4, 2, 0.92),
    ],
)
def test_held_out_accuracy(
    spark, query, table, truth, prediction, folds, fold, accuracy
):
    rows = query(spark, get_data_folder("sf0.01")).toPandas()
    assert sorted(rows.doc_id) == sorted(sample("documents").doc_id)
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % n) % folds == fold for n in rows.doc_id
    ]
    held_out = rows[rows.held_out].merge(sample(table), on="doc_id")
    assert (held_out[prediction] == held_out[truth]).mean() >= accuracy
    if table == "labels":
        false_positive_rate, recall = held_out.groupby(truth).predicted.mean()
        assert recall >= 0.85 and false_positive_rate <= 0.05


@pytest.mark.parametrize(
    "query, table, truth, false_label, folds, fold",
    [
        (queries.language_id, "documents", "lang", "x", 4, 2),
        (queries.quality_scores, "labels", "quality", 0, 5, 0),
        (queries.toxicity_scores, "labels", "toxic", 1, 4, 2),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, tmp_path, query, table, truth, false_label, folds, fold
):
    tables = {
        "labels": sample("labels"),
        "documents": sample("documents").assign(source="y"),
    }
    if truth != "lang":
        tables["documents"]["lang"] = "x"
    rows = tables[table]
    rows.loc[[zlib.crc32(b"%d" % n) % folds == fold for n in rows.doc_id], truth] = (
        false_label
    )
    for name, rows in tables.items():
        rows.to_parquet(tmp_path / f"{name}.parquet")
    folders = get_data_folder("sf0.01"), str(tmp_path)
    assert_same_rows(
        *[query(spark, folder).drop("spans").toArrow() for folder in folders]
    )


def test_token_digests(spark):
    tokenizer = load_tokenizer(queries.TOKENIZER)
    texts = sample("documents").sort_values("doc_id").text
    token_ids = [
        np.array([*encoding.ids, 1], "<u4")
        for encoding in tokenizer.encode_batch(list(texts))
    ]
    shard_docs = (
        queries.token_shards(spark, get_data_folder("sf0.01"))
        .toPandas()
        .sort_values("start")
    )
    assert list(shard_docs.ids_crc32) == [zlib.crc32(ids) for ids in token_ids]
    round_trip = (
        queries.bpe_round_trip(spark, get_data_folder("sf0.01"))
        .toPandas()
        .sort_values("doc_id")
    )
    assert list(round_trip.n_tokens) == [len(ids) - 1 for ids in token_ids]
    assert list(round_trip.ids_sha256) == [
        sha256(ids[:-1]).hexdigest() for ids in token_ids
    ]
    decoded = tokenizer.decode_batch(
        [ids[:-1].tolist() for ids in token_ids], skip_special_tokens=False
    )
    assert list(round_trip.decoded_sha256) == [
        sha256(text.encode()).hexdigest() for text in decoded
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.simhash_dedup,
        queries.token_shards,
        queries.embedding_dedup,
    ],
)
def test_results_are_unchanged_after_losing_all_shuffle_output(
    spark, monkeypatch, query
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    df_class = type(spark.range(0))

    def checkpoint_and_drop_shuffle_output(df, checkpoint=df_class.checkpoint):
        checkpointed_df = checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return checkpointed_df

    expected = query(spark, get_data_folder("sf0.001")).toArrow()
    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_drop_shuffle_output)
    assert_same_rows(query(spark, get_data_folder("sf0.001")).toArrow(), expected)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts, labels = zip(*generate_labelled_texts(0, 200))
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts, 100),
        (50, texts[1].upper()),
        (51, " ".join(TOXIC_WORDS)),
    ]
    rows_with_source = [
        (n, t, None, None if n == 4 else f"s{len(t or '') % 2}") for n, t in rows
    ]
    docs = documents(spark, rows_with_source, DOCUMENTS_SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = create_df(
        spark, [(n, None, label) for n, label in enumerate(labels, 100)], LABELS_SCHEMA
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    stage_df, id_counts = docs, {"input": Counter(n for n, _ in rows)}
    for name, stage in corpus_pipeline.STAGES:
        assert stage_df.dtypes == docs.dtypes
        stage_df = materialize(stage(spark, stage_df, str(tmp_path)))
        id_counts[name] = Counter(
            row.doc_id for row in stage_df.select("doc_id").collect()
        )
    toxic_ids = {51, *[n for n, label in enumerate(labels, 100) if label]}
    assert set(id_counts["input"] - id_counts["toxicity"]) == toxic_ids
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == {
        1: 1,
        5: 1,
        11: 2,
        None: 1,
        50: 1,
    }
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == {3: 1, 14: 1}
    assert set(id_counts["mix_sources"]) <= set(id_counts["near_dedup"])
    assert (
        id_counts["near_dedup"].total()
        < id_counts["mix_sources"].total()
        <= 2 * id_counts["near_dedup"].total()
    )
    assert id_counts["tokenize"] == id_counts["mix_sources"]


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("labels", LABELS_SCHEMA)):
        create_df(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
