"""Test the prefix trie against a tuple-based reference. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import accumulate, pairwise

import duckdb
import pyarrow as pa
import pytest

from starfit.llm import trie
from starfit.llm.kernels.lists import contract
from starfit.llm.lists import exclusive_prefix_sums
from starfit.llm.trie import PrefixTrie
from starfit.llm.trie_sql import build_trie_nodes_sql
from starfit.operators.ranking import with_place
from tests.llm.corpus import documents
from tests.support import (
    create_arrow_table,
    create_df,
    sort_rows,
    largest_partition_share,
    collect_sorted,
)

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
COUNT_COLUMNS = "n_convs", "n_children", "n_leaves", "saved_tokens"
TRIE_COLUMNS = "conv_id", "depth", "parent_conv_id", *COUNT_COLUMNS, "ends_sha256"


def group_turns_by_conversation(rows):
    conversations = defaultdict(tuple)
    filled_rows = [
        (conv, turn, role or "", text or "") for conv, turn, role, text in rows
    ]
    for conv_id, _, role, text in sort_rows(filled_rows):
        conversations[conv_id] += ((role, text),)
    conversations.pop(None, None)
    return dict(conversations)


def brute_force_trie(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        token_counts = {
            p: len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in subtree if p
        }
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if conversations[conv_id] == prefix
        )
        yield (
            *(
                conv_ids[0],
                len(prefix),
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                len(conv_ids),
            ),
            *(parents.count(prefix), len(set(subtree) - set(parents))),
            sum(
                (len(ids_by_prefix[other]) - 1) * n for other, n in token_counts.items()
            ),
            sha256(terminal_ids.encode()).hexdigest(),
        )


def make_edge_case_turns():
    rng = random.Random(0)
    texts = ["hi", "hi ", "a\tb\nc", "", None, "é ü 😀", "word " * 30_000]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, 1, None]),
            rng.choice(["user", "user", "", None]),
            text,
        )
        for conv_id in rng.sample(range(-50, 500), 150)
        for turn, text in enumerate(
            rng.choices(texts, [40, 9, 9, 3, 3, 3, 1], k=rng.randint(1, 4))
        )
    ]
    rows += [
        (900 + n % 2, n // 2 * 10, "bot", f"no {n // 2 if n < 60 else n}")
        for n in range(90)
    ]
    rows += [
        (2**63 - 1, 0, "ab", "c"),
        (-(2**63), 0, "a", "bc"),
        (None, 0, "user", "no id"),
    ]
    return rows + rows[:9]


def test_trie_matches_brute_force_on_edge_cases(no_broadcast, monkeypatch):
    monkeypatch.setattr(trie, "STRETCH", 16)
    conversations = group_turns_by_conversation(make_edge_case_turns()) | {
        7000: (),
        10_000: (),
    }
    empty_convs_df = create_df(
        no_broadcast, [(7000,), (10_000,), (10_000,), (None,)], "conv_id BIGINT"
    )
    prefix_trie = PrefixTrie.of(
        documents(no_broadcast, make_edge_case_turns(), TURNS_SCHEMA), empty_convs_df
    )
    nodes = prefix_trie.with_end_digests().collect()
    rows = [[node[name] for name in TRIE_COLUMNS] for node in nodes]
    assert sort_rows(rows) == sort_rows(brute_force_trie(conversations))

    nodes_by_id = {node.node: node for node in nodes}
    assert sorted(n for node in nodes for n in (node.enter, node.exit)) == [
        *range(2 * len(nodes))
    ]
    for node in prefix_trie.with_texts().collect():
        assert (node.role, node.text) == ((None, None), *conversations[node.conv_id])[
            node.depth
        ]
        if parent := nodes_by_id.get(node.parent):
            assert parent.enter < node.enter < node.exit < parent.exit


def test_trie_sql_matches_brute_force():
    rows = [row for row in make_edge_case_turns() if row[0] is not None]
    with duckdb.connect() as connection:
        connection.register("turns", create_arrow_table(rows, TURNS_SCHEMA))
        actual = connection.sql(build_trie_nodes_sql("turns", "turns")).fetchall()
    assert sort_rows(actual) == sort_rows(
        brute_force_trie(group_turns_by_conversation(rows))
    )


def test_duplicate_turns_are_sorted_without_partition_skew(spark, monkeypatch):
    def rank_with_skew_check(df, order, **options):
        assert largest_partition_share(df.repartitionByRange(8, *order)) < 0.3
        return with_place(df, order, **options)

    monkeypatch.setattr(trie, "with_place", rank_with_skew_check)
    nodes_df = PrefixTrie.of(
        create_df(spark, [(1, None, "user", "hi")] * 2000, TURNS_SCHEMA)
    ).nodes
    assert collect_sorted(nodes_df.select("depth", "n_leaves")) == [
        (depth, 1) for depth in range(2001)
    ]


def test_empty_input_produces_no_nodes(spark):
    assert (
        PrefixTrie.of(documents(spark, [], TURNS_SCHEMA)).with_end_digests().isEmpty()
    )


def test_ranks_shuffled_linked_lists_over_multiple_contraction_levels(spark):
    rng = random.Random(1)
    items = rng.sample(range(-(10**12), 10**12), 601)
    chains = [items[:400], items[400:600], items[600:]]
    weights = {n: n % 7 - 2 for n in items}
    rows = [
        (item, next_item, weights[item])
        for chain in chains
        for item, next_item in pairwise([*chain, None])
    ]
    links_df = create_df(spark, rows, "item BIGINT, next BIGINT, weight BIGINT")
    expected = zip(
        items,
        (x for chain in chains for x in accumulate([0, *map(weights.get, chain[:-1])])),
    )
    assert collect_sorted(
        exclusive_prefix_sums(links_df, ["weight"], last_items=200)
    ) == sorted(expected)


@pytest.mark.parametrize("length", [1, 4, 5])
def test_contract_rejects_cycles(length):
    cyclic_list = {
        "item": range(length),
        "next": [*range(1, length), 0],
        "weight": [1] * length,
    }
    with pytest.raises(ValueError, match="cycle"):
        list(contract([pa.record_batch(cyclic_list)], ["weight"]))
