import re

import pytest
from pyspark.errors import PySparkException

from starfit import schemas
from starfit.operators import titles
from tests.support import create_df, collect_sorted

PER_MOVIE_SCHEMA = "movie_id BIGINT, title STRING, n BIGINT"
# Synthetic movie titles.
MOVIES = [
    (1, "Mr. Ox (1950)", 3),
    (2, "Mrs Ox (1960)", 4),
    (3, "Mr. Ox (1950)", 5),
    (4, "Écluse 2: Return (2001)", 12),
    (5, None, 100),
    (6, "x" * 3000 + " Ox", 1),
]


def counts(spark, patterns, movies=MOVIES):
    candidate_rows = [(i, f"title {i}", pattern) for i, pattern in enumerate(patterns)]
    candidates_df = create_df(spark, candidate_rows, schemas.TITLE_CANDIDATES_SCHEMA)
    counts_df = titles.count_candidate_ratings(
        create_df(spark, movies, PER_MOVIE_SCHEMA), candidates_df, regex=True
    )
    return [row[2:] for row in collect_sorted(counts_df)]


def test_batched_pattern_counts_match_python_regex_search(spark, monkeypatch):
    monkeypatch.setattr(titles, "PATTERNS_PER_PASS", 3)
    patterns = [
        r"Mr\. Ox \(1950\)",
        "Mr.",
        "Ox$",
        r"^É.*\d:",
        "nothing",
        None,
        "",
        "Mr.",
        "Ox|Re",
    ]
    expected = [
        sum(
            n
            for _, title, n in MOVIES
            if None not in (title, pattern) and re.search(pattern, title)
        )
        for pattern in patterns
    ]
    top_index = expected.index(max(expected))
    assert counts(spark, patterns) == [
        (n, i == top_index) for i, n in enumerate(expected)
    ]


def test_handles_empty_patterns_or_titles(spark):
    assert counts(spark, []) == []
    assert counts(spark, ["Ox"], movies=[]) == [(0, True)]


def test_invalid_regex_error_includes_pattern(spark):
    with pytest.raises(PySparkException, match=r"\(19"):
        counts(spark, ["Ox", "(19"])
