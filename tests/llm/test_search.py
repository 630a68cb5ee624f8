import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from starfit.llm import search
from starfit.llm.documents import ARROW_BATCH_BYTES_CONF
from starfit.llm.kernels import maxscore
from starfit.llm.kernels.postings import BM25Scorer, Segment, invert
from starfit.llm.search import SearchIndex
from tests.llm.corpus import documents, lower_ascii, make_edge_case_rows, generate_prose
from tests.support import settings, collect_sorted

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_search(docs, items, k):
    term_counts = [
        (n, Counter(terms(text))) for n, text in docs if n is not None and terms(text)
    ]
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    n_docs = len(term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)

    def score_document(counts, query_terms):
        norm = 10 + 90 * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 8 * norm))
            for term in query_terms & counts.keys()
        )

    for query_id in sorted({item_id for item_id, _ in items} - {None}):
        query_terms = {
            term
            for item_id, text in items
            if item_id == query_id
            for term in terms(text)
        }
        top_k = sorted(
            (-score_document(counts, query_terms), doc_id)
            for doc_id, counts in term_counts
        )[:k]
        yield from (
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_k, 1)
            if neg_score
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    texts = [
        generate_prose(rng, rng.randint(1, 150), rng.choice(["ka", "sch"]))
        for _ in range(400)
    ]
    return [
        *make_edge_case_rows(),
        *zip(rng.sample(range(100, 9000), 600), texts + [texts[0]] * 200),
    ]


def test_results_are_exact_with_all_some_or_no_pair_lists(
    spark, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(search, "TERMS_PER_BLOCK", 3000)
    rng = random.Random(1)
    items = [
        *make_edge_case_rows(),
        (50, corpus[-1][1]),
        (51, "unheard"),
        (52, "unheard KAMI"),
    ]
    for n in range(60, 100):
        items.append(
            (n, generate_prose(rng, rng.randint(1, 30), rng.choice(["ka", "sch"])))
        )
    with settings(spark, {ARROW_BATCH_BYTES_CONF: 10_000}):
        SearchIndex.write(documents(spark, corpus), str(tmp_path), segment_bytes=15_000)
    index = SearchIndex.open(spark, str(tmp_path))
    query_df = documents(spark, items, ITEMS_SCHEMA)
    expected = list(brute_force_search(corpus, items, 5))
    assert (
        index.n_segments > 8 and collect_sorted(index.search(query_df, 5)) == expected
    )
    index.prepare_pairs(query_df.filter("item_id % 2 = 0"))
    assert index.pair_lists.read().filter("joint > 0").count() > 100
    assert collect_sorted(index.search(query_df, 5)) == expected


def test_zero_weight_term_matches_nothing_with_broadcast_disabled(
    no_broadcast, tmp_path
):
    docs = [(n, "all" + " few" * (n < 3)) for n in range(600)]
    items = [(1, "all"), (2, "all few")]
    index = SearchIndex.write(documents(no_broadcast, docs), str(tmp_path))
    query_df = documents(no_broadcast, items, ITEMS_SCHEMA)
    actual = collect_sorted(index.prepare_pairs(query_df).search(query_df, 10))
    assert actual == list(brute_force_search(docs, items, 10)) and len(actual) == 3


def test_pair_bounds_hold_for_all_documents_and_are_tighter_than_single_term_bounds(
    corpus,
):
    ids, texts = zip(*corpus[-600:])
    batch = pa.record_batch({"doc_id": ids, "text": texts, "part": [0] * 600})
    postings = pa.concat_batches(list(invert([batch], 2**30)))
    query_terms = sorted(set(terms(generate_prose(random.Random(2), 40))), key=len)
    scorer = BM25Scorer(600, sum(len(terms(text)) for text in texts))
    term_ids = np.arange(len(query_terms))
    segment = Segment.of(postings, pa.array(query_terms), 1000 + 100 * term_ids, scorer)
    impacts = np.array(
        [segment.look_up(term_id, np.arange(600)) for term_id in term_ids]
    )
    pair_maxima = [((a + b) * (a > 0) * (b > 0)).max() for a, b in pairwise(impacts)]
    pair_bounds = maxscore.prefix_upper_bounds(segment.maxima, pair_maxima)
    term_bounds = maxscore.prefix_upper_bounds(
        segment.maxima, [maxscore.UNKNOWN] * len(pair_maxima)
    )
    assert (
        term_bounds[1:] == segment.maxima.cumsum().tolist()
        and pair_bounds[-1] < 0.8 * term_bounds[-1]
    )
    assert (impacts.cumsum(axis=0).max(axis=1) <= pair_bounds[1:]).all()
    scores = impacts.sum(axis=0)
    for threshold in np.sort(scores)[[-1, -10, -100]]:
        doc_indices, actual_scores = maxscore.find_docs_above_threshold(
            segment, term_ids, pair_bounds, threshold
        )
        assert doc_indices.tolist() == np.flatnonzero(scores >= threshold).tolist()
        assert actual_scores.tolist() == scores[doc_indices].tolist()


def test_segment_splits_when_document_limit_is_exceeded():
    batch = pa.record_batch(
        {"doc_id": range(70_000), "text": ["a"] * 70_000, "part": [3] * 70_000}
    )
    rows = (
        pa.Table.from_batches(invert([batch], 2**30))
        .select(["term", "n_docs"])
        .to_pylist()
    )
    assert [row["n_docs"] for row in rows if row["term"] == "a"] == [65_536, 4464]


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a"), (2, None)], [])])
def test_empty_input(spark, tmp_path, docs, items):
    index = SearchIndex.write(documents(spark, docs), str(tmp_path))
    query_df = documents(spark, items, ITEMS_SCHEMA)
    assert index.prepare_pairs(query_df).search(query_df, 3).isEmpty()
