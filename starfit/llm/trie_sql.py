"""DuckDB reference implementation of the prefix trie, used to cross-check results in tests."""


def build_trie_nodes_sql(turns_table: str, conversations_table: str) -> str:
    """Build the query for the trie's nodes. ``conversations_table`` must contain every ``conv_id``.

    Each prefix is an explicit list of turn ids, and subtrees are aggregated bottom-up.
    """
    return rf"""
WITH steps AS (
    SELECT *, dense_rank() OVER (ORDER BY role, text) AS said
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM {turns_table})
), sizes AS (
    SELECT DISTINCT said, len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS n_words FROM steps
), paths AS (
    SELECT conv_id,
        coalesce(list(said ORDER BY turn NULLS FIRST, said) FILTER (said IS NOT NULL), []) AS path
    FROM (SELECT DISTINCT conv_id FROM {conversations_table}) LEFT JOIN steps USING (conv_id)
    GROUP BY conv_id
), nodes AS (
    SELECT path[:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        string_agg(conv_id, ',' ORDER BY conv_id) FILTER (depth = len(path)) AS ends
    FROM (SELECT *, unnest(range(len(path) + 1)) AS depth FROM paths) GROUP BY prefix, depth
), families AS (
    SELECT prefix[:depth - 1] AS prefix, count(*) AS n FROM nodes WHERE depth > 0 GROUP BY 1
), subtrees AS (
    SELECT prefix[:above] AS prefix, count(*) FILTER (n IS NULL) AS n_leaves,
        coalesce(sum((n_convs - 1) * n_words), 0)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS above
          FROM nodes LEFT JOIN families USING (prefix) LEFT JOIN sizes ON said = prefix[-1])
    GROUP BY 1
)
SELECT own.conv_id, own.depth, parent.conv_id AS parent_conv_id, own.n_convs,
    coalesce(n, 0) AS n_children, n_leaves, saved_tokens,
    sha256(coalesce(own.ends, '')) AS ends_sha256
FROM nodes own JOIN subtrees USING (prefix) LEFT JOIN families USING (prefix)
LEFT JOIN nodes parent
    ON parent.depth = own.depth - 1 AND parent.prefix = own.prefix[:own.depth - 1]
"""
