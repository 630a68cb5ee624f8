import pytest

from starfit.llm.stages import (
    summarize_stage_counts,
    run_stages,
    fingerprint_input_files,
)
from tests.llm.corpus import DOCS_SCHEMA, documents
from tests.support import (
    SimulatedCrash,
    create_df,
    stop_before_publishing,
    collect_sorted,
)


def test_run_resumes_after_crash_and_restarts_when_input_fingerprint_changes(
    spark, tmp_path
):
    docs = documents(spark, [(1, "a"), (2, None), (3, "c")])
    calls = []

    def make_stage(name, transform):
        return name, lambda df: calls.append(name) or transform(df)

    stages = [
        make_stage("texts", lambda df: df.filter("text IS NOT NULL")),
        make_stage("twice", lambda df: df.union(df)),
    ]
    with pytest.raises(SimulatedCrash), stop_before_publishing(survived=1):
        run_stages(docs, stages, str(tmp_path), "first")
    run_stages(docs, stages, str(tmp_path), "first")
    results = run_stages(docs, stages, str(tmp_path), "first")
    assert calls == ["texts", "twice", "twice"]
    assert results["twice"].dtypes == docs.dtypes
    assert collect_sorted(summarize_stage_counts(results)) == [
        (0, "texts", 2, 2),
        (1, "twice", 4, 2),
    ]

    results = run_stages(docs.limit(0), stages, str(tmp_path), "second")
    assert calls[3:] == ["texts", "twice"]
    assert results["twice"].count() == 0


def test_input_fingerprint_changes_only_when_files_change(spark, tmp_path):
    df = create_df(spark, [(1, "a", "extra")], f"{DOCS_SCHEMA}, _metadata STRING")
    fingerprints = []
    for _ in range(2):
        df.write.parquet(str(tmp_path), "append")
        fingerprints.append(fingerprint_input_files(spark.read.parquet(str(tmp_path))))
    assert (
        fingerprints[0]
        != fingerprints[1]
        == fingerprint_input_files(spark.read.parquet(str(tmp_path)))
    )
