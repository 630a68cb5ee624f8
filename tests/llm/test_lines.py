import random

import pytest

from starfit.llm.lines import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import sort_rows, collect_sorted


def brute_force_clean_lines(rows, window):
    seen, cleaned_rows = set(), []
    for doc_id, text in sorted(rows):
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines) - window + 1):
            passage = "\n".join(lines[start : start + window])
            if passage.strip() and passage in seen:
                duplicate_indices.update(range(start, start + window))
            seen.add(passage)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in duplicate_indices
        ]
        cleaned_rows.append(
            (doc_id, "\n".join(remaining_lines), len(lines), len(duplicate_indices))
        )
    return cleaned_rows


def test_keeps_first_occurrence_and_merges_removed_spans(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\nc\nd\ny\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
        (4, "a\nb\nc"),
        (5, "p\nq\nr\np\nq\nr"),
    ]
    assert collect_sorted(remove_repeated_lines(documents(spark, rows))) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "x\ny", 9, 7, [(1, 5), (6, 9)]),
        (3, "a\nb\nz\nc\nd", 5, 0, []),
        (4, "", 3, 3, [(0, 3)]),
        (5, "p\nq\nr", 6, 3, [(3, 6)]),
    ]


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force_with_frequent_boilerplate(no_broadcast, window):
    rng = random.Random(window)
    lines = [*"abcdefg", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(300)]
    rows = [
        (n, text + "\nall\nrights\nreserved" * (n % 3 == 0))
        for n, text in enumerate(texts)
    ]
    cleaned_df = remove_repeated_lines(documents(no_broadcast, rows), window)
    assert collect_sorted(cleaned_df.drop("removed")) == brute_force_clean_lines(
        rows, window
    )


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    cleaned_df = remove_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert collect_sorted(cleaned_df) == sort_rows(
        (n, t.split("\n")[-1] if n == 14 else t) for n, t in rows
    )


def test_drop_repeated_lines_modifies_only_text_column(spark):
    docs_df = documents(spark, make_edge_case_rows())
    cleaned_df = drop_repeated_lines(docs_df)
    expected = [
        (n, t.split("\n")[-1] if n == 14 else t, *rest)
        for n, t, *rest in docs_df.collect()
    ]
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_sorted(cleaned_df) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
