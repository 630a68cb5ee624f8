"""DuckDB reference implementations of the SQL-expressible corpus queries, used as test oracles."""

EXACT_DEDUP = """
WITH normalised AS (
    SELECT doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""

LINE_DEDUP = r"""
WITH split AS (
    SELECT DISTINCT doc_id, string_split(text, chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS number FROM split
), windows AS (
    SELECT doc_id, number,
        line || chr(10) || lead(line) OVER own || chr(10) || lead(line, 2) OVER own AS passage
    FROM numbered
    WINDOW own AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT doc_id, number FROM windows
    WHERE regexp_matches(passage, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, number) > 1
), covered AS (
    SELECT DISTINCT doc_id, number + unnest([0, 1, 2]) AS number FROM later
), spans AS (
    SELECT doc_id, {'start': min(number), 'end': max(number) + 1} AS span
    FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run
          FROM covered)
    GROUP BY doc_id, run
), remaining AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest, count(*) AS n_left
    FROM numbered ANTI JOIN covered USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, CASE WHEN documents.text IS NOT NULL THEN coalesce(rest, '') END AS text,
    coalesce(len(string_split(documents.text, chr(10))), 0)::INTEGER AS n_lines,
    (n_lines - coalesce(n_left, 0))::INTEGER AS n_removed,
    ARRAY(SELECT span FROM spans WHERE doc_id = documents.doc_id ORDER BY span) AS removed
FROM documents LEFT JOIN remaining USING (doc_id)
"""

EACH_TERM = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

BENCHMARK_SEARCH = f"""
WITH occurrences AS (
    SELECT doc_id, {EACH_TERM} AS term FROM documents
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS n_terms FROM occurrences
), norms AS (
    SELECT doc_id, 10 + 90 * count(*) * n_docs // n_terms AS norm
    FROM occurrences, corpus GROUP BY doc_id, n_docs, n_terms
), postings AS (
    SELECT doc_id, term, count(*) AS n, count(*) OVER (PARTITION BY term) AS n_holders
    FROM occurrences GROUP BY doc_id, term
), scores AS (
    SELECT item_id, doc_id, sum(floor(1000 * ln((2 * n_docs + 2) / (2 * n_holders + 1)))::BIGINT
        * (1000000000 * n // (1000 * n + 8 * norm)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {EACH_TERM} AS term FROM benchmark)
    JOIN postings USING (term) JOIN norms USING (doc_id), corpus
    GROUP BY item_id, doc_id HAVING score > 0
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 10
"""
