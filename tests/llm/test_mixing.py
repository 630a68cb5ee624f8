import random
import re
from collections import Counter

import pytest

from starfit.llm.mixing import apply_mix, plan_mix
from starfit.llm.text import WORD_PATTERN
from tests.llm.corpus import DOCS_SCHEMA, documents, make_edge_case_rows
from tests.support import sort_rows, collect_sorted

SOURCED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source STRING"


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Sources B, a, é and null get weights 5, 2, 1 and 5 and share a 300-word budget. B is capped at
    # 20 and null at 40. Source a would then get 160 but is capped at 140, leaving 100 for é.
    source_sizes = {"a": 70, "é": 100, None: 20, "B": 10}
    rows = [
        (n, "w " * 5, source)
        for source, size in source_sizes.items()
        for n in range(size // 5)
    ]
    plan_df = plan_mix(
        documents(spark, rows, SOURCED_DOCS_SCHEMA), (5, 2, 1), total_share=1.5
    )
    assert collect_sorted(
        plan_df.groupBy("source", "source_size", "target").sum("taken")
    ) == [
        (None, 20, 40.0, 40),
        ("B", 10, 20.0, 20),
        ("a", 70, 140.0, 140),
        ("é", 100, 100.0, 100),
    ]


def test_deep_tree_meets_targets_and_is_independent_of_partitioning(
    spark, no_broadcast
):
    rng = random.Random(0)
    rows = [(n, "w " * rng.randint(1, 40), rng.choice("aaabcd")) for n in range(900)]
    options = {"weights": {"a": 3, "b": 2, "c": 0.5}, "total_share": 0.8, "fan_in": 8}
    plan_df = plan_mix(documents(spark, rows, SOURCED_DOCS_SCHEMA), **options)
    reordered_df = documents(no_broadcast, rows[::-1], SOURCED_DOCS_SCHEMA)
    assert collect_sorted(plan_df) == collect_sorted(plan_mix(reordered_df, **options))
    for source, group in plan_df.toPandas().groupby("source"):
        target = group.target.max()
        rate = group.target.max() / group["size"].sum()
        assert abs(group.taken.sum() - target) <= group["size"].max() / 2
        assert set(group.copies) <= {int(rate), int(rate) + 1}
        assert (target == 0) == (source == "d")


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [(n, "w " * (1, 7, 40)[n % 3], "only") for n in range(9000)]
    plan_df = plan_mix(
        documents(spark, rows, SOURCED_DOCS_SCHEMA), [1], total_share=0.3
    )
    sampling_rates = [
        rate for _, rate in plan_df.groupBy("size").avg("copies").collect()
    ]
    assert sampling_rates == pytest.approx([0.3] * 3, abs=0.025)


def test_plans_and_applies_mix_for_edge_case_rows(spark):
    rows = [
        (n, text, None if n in (1, 4, 11) else "web")
        for n, text in make_edge_case_rows()
    ]
    rows.append((20, " ", "no words at all"))
    docs_df = documents(spark, rows, SOURCED_DOCS_SCHEMA)
    plan_df = plan_mix(docs_df, (5, 2, 1), total_share=1.5)
    word_counts = [
        (n, len(re.findall(WORD_PATTERN, text or ""))) for n, text, _ in rows
    ]
    assert collect_sorted(plan_df.select("doc_id", "size")) == sort_rows(word_counts)
    planned_copies = Counter()
    for row in plan_df.collect():
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2 * (
            row.size > 0
        )
        planned_copies[row.doc_id] += row.copies
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
    assert planned_copies[11] == 6


def test_handles_empty_input(spark):
    docs_df = documents(spark, [], SOURCED_DOCS_SCHEMA)
    assert apply_mix(docs_df, plan_mix(docs_df, [1])).count() == 0
