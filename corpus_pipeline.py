"""Build training tokens from raw documents: filter toxicity, deduplicate, mix and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``. ``docs`` is the output of the previous
stage, and ``sf_dir`` is the directory of the input tables. All stages but the last return rows of
``docs`` unchanged. See the operators' docstrings for how nulls, empty texts and duplicate rows are
handled.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starfit.llm import queries
from starfit.llm.exact import drop_exact_duplicates
from starfit.llm.mixing import apply_mix, plan_mix
from starfit.llm.simhash import drop_simhash_duplicates
from starfit.llm.stages import (
    summarize_stage_counts,
    run_stages,
    fingerprint_input_files,
)
from starfit.llm.toxicity import drop_toxic
from starfit.session import build_session
from starfit.sources.scratch import new_folder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the labelled documents. Keep null and empty texts."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir), queries.THRESHOLD)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping the row with the smallest id in each group."""
    return drop_simhash_duplicates(docs, **queries.SIMHASH)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target word shares. Rows keep their ids and appear at most twice."""
    return apply_mix(docs, plan_mix(docs, **queries.MIX))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids with digests of the ids and the decoded text. Null is treated as empty."""
    return queries.tokenize_with_digests(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, writing each result as Parquet to shared scratch storage."""
    return run_or_resume_pipeline(spark, sf_dir, new_folder(spark, "pipeline"))[
        "tokenize"
    ]


def run_or_resume_pipeline(
    spark: SparkSession, sf_dir: str, work: str
) -> dict[str, DataFrame]:
    """Return the input documents and each stage's output, reusing any checkpoints in ``work``.

    All stages are recomputed if an input file or one of the settings in ``queries`` has changed.
    """
    docs, labels = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    settings = queries.THRESHOLD, queries.SIMHASH, queries.MIX, queries.TOKENIZER
    fingerprint = repr(
        [fingerprint_input_files(docs), fingerprint_input_files(labels), *settings]
    )
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return {"documents": docs, **run_stages(docs, stages, work, fingerprint)}


def main() -> None:
    """Run the pipeline from the command line and show the row count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    parser.add_argument(
        "--work", help="folder that keeps each stage, so a stopped run can go on"
    )
    args, spark = parser.parse_args(), build_session()
    results = run_or_resume_pipeline(
        spark, args.tables, args.work or new_folder(spark, "pipeline")
    )
    results["tokenize"].write.parquet(args.output)
    summarize_stage_counts(results).show()


if __name__ == "__main__":
    main()
