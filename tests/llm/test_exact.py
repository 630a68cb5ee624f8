import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from starfit.llm import exact
from starfit.llm.exact import (
    ENTRY_BYTES,
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import documents, lower_ascii, make_edge_case_rows, generate_prose
from tests.support import sort_rows, collect_sorted


def brute_force_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lower_ascii(text)].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        keep_id = max((n for n in ids if n is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(n, keep_id, len(ids), n == keep_id, digest) for n in ids]
    return sort_rows(expected)


def make_duplicate_rows():
    rng = random.Random(0)
    texts = [generate_prose(rng, 12) for _ in range(300)]
    texts += [text.upper() for text in texts[:40]] + ["a third of all rows"] * 170
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_handles_edge_case_rows(spark):
    result_df = find_exact_duplicates(documents(spark, make_edge_case_rows()))
    assert collect_sorted(result_df.drop("text_hash")) == brute_force_duplicates(
        make_edge_case_rows()
    )


def test_resolves_hash_collisions_by_chaining_and_byte_comparison(
    no_broadcast, tmp_path
):
    rows = make_duplicate_rows() + [(None, None), (1000, "")]
    result_df = find_exact_duplicates(
        documents(no_broadcast, rows), str(tmp_path), 8192, key_bits=7
    )
    assert collect_sorted(result_df.drop("text_hash")) == brute_force_duplicates(rows)
    entries_df = HashIndex.open(no_broadcast, str(tmp_path)).entries
    assert entries_df.agg(F.max("chain_length")).first()[0] > 3


def test_saved_index_splits_only_oversized_buckets_and_supports_lookups(
    spark, tmp_path
):
    rows = make_duplicate_rows()
    max_bucket_bytes = 5200
    result_df = find_exact_duplicates(
        documents(spark, rows), str(tmp_path), max_bucket_bytes
    )
    assert collect_sorted(result_df.drop("text_hash")) == brute_force_duplicates(rows)
    index = HashIndex.open(spark, str(tmp_path))
    slots = {row.slot: row for row in index.directory.collect()}
    assert sorted(slots) == list(range(2**index.depth))
    assert len({row.local_depth for row in slots.values()}) > 1
    for bucket, n_slots in Counter(row.bucket for row in slots.values()).items():
        assert n_slots == 2 ** (index.depth - slots[bucket].local_depth)

    bucket_sizes, bucket_files = Counter(), set()
    for entry in index.entries.withColumn("file", input_file_name()).collect():
        assert entry.bucket == slots[entry.key >> (index.key_bits - index.depth)].bucket
        bucket_sizes[entry.bucket] += len(entry.text.encode()) + ENTRY_BYTES
        bucket_files.add((entry.bucket, entry.file))
    assert max(bucket_sizes.values()) <= max_bucket_bytes
    assert (
        len(bucket_files)
        == len({file for _, file in bucket_files})
        == len(bucket_sizes)
    )

    keep_id = max(n for n, text in rows if text == "a third of all rows")
    queries_df = documents(spark, [(1, "A Third of all rows"), (2, "something new")])
    assert collect_sorted(index.find(queries_df)) == [
        (1, keep_id, 170),
        (2, None, None),
    ]


@pytest.mark.parametrize(
    "bitmap_words, key_bits", [(exact.BITMAP_WORDS, 63), (1, 63), (2, 9)]
)
def test_scratch_index_stores_all_keys_but_omits_unique_texts(
    spark, monkeypatch, tmp_path, bitmap_words, key_bits
):
    monkeypatch.setattr(exact, "BITMAP_WORDS", bitmap_words)
    monkeypatch.setattr(exact, "new_folder", lambda *_: str(tmp_path))
    rows = make_duplicate_rows()
    result_df = find_exact_duplicates(
        documents(spark, rows), bucket_bytes=8192, key_bits=key_bits
    )
    assert collect_sorted(result_df.drop("text_hash")) == brute_force_duplicates(rows)
    entries = HashIndex.open(spark, str(tmp_path)).entries.collect()
    entries_without_text = [entry for entry in entries if entry.text is None]
    assert len(entries) == 301
    assert {
        (entry.group_size, entry.chain_length) for entry in entries_without_text
    } == {(1, 1)}
    assert (len(entries_without_text) == 260) == (bitmap_words > 2)


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    input_rows = make_edge_case_rows()
    docs_df = documents(spark, input_rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    rows = collect_sorted(deduped_df.select("doc_id", "text"))
    assert sorted(lower_ascii(t) for _, t in rows) == sorted(
        {lower_ascii(t) for _, t in input_rows}
    )
    assert {(2, ""), (6, "two words"), (4, "one")} < set(rows) < set(input_rows)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
