"""Small test corpora. All texts, including the toxic words, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
SYLLABLES = {
    "ka": ("ka", "mi", "to", "ru", "na", "se", "ho", "yu"),
    "sch": ("sch", "ung", "keit", "ber", "ä", "pf", "ein", "lich"),
    "ру": ("ру", "ска", "ов", "ни", "че", "ло", "да", "ж"),
}
TOXIC_WORDS = ("grubnose", "dimwoggle", "fopdoodle", "zounderkite")
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "original",
        "text_hash",
        "key",
        "n",
        "count",
        "score",
        "kept",
        "size",
        "copies",
    ),
    *(
        "lines",
        "start",
        "words",
        "fingerprint",
        "node",
        "part",
        "origin",
        "_salt",
        "odd.name",
    ),
)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def generate_words(rng: random.Random, n_words: int, language: str = "ka") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_prose(
    rng: random.Random, n_words: int, language: str = "ka", extra: Sequence[str] = ()
) -> str:
    """Generate lines of text in a synthetic language, inserting ``extra`` words at random."""
    words = generate_words(rng, n_words, language)
    for word in extra:
        words.insert(rng.randint(0, len(words)), word)
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, blank and long texts, duplicate rows and IDs, and special characters."""
    long_text = generate_prose(random.Random(1), 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Two Words"),
        (6, "two words"),
        (7, "ÉCOLE İstanbul ΟΔΟΣ straße e\u0301 ﬁn 😀 漢字 かな"),
        (8, "école İstanbul ΟΔΟΣ straße e\u0301 ﬁn 😀 漢字 かな"),
        (9, "a\u00a0 b\u2003\nc\x00d \x1c e\x85 f \u0301g"),
        (10, "It's 12,345.6!! don't<|endoftext|>x <|ENDOFTEXT|> <|startoftext|>."),
        (11, "the same row\nthree times\nover"),
        (11, "the same row\nthree times\nover"),
        (11, "the same row\nthree times\nover"),
        (12, "one id with"),
        (12, "two different texts"),
        (None, "a text without an id"),
        (None, "one"),
        (13, long_text),
        (14, long_text + " tail"),
        (15, "x" * 3000),
        (16, "12 34 ?!"),
        (-(2**63), "the lowest id"),
        (2**63 - 1, "the highest id"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    df = create_df(spark, rows, schema).repartition(3)
    return df.select(
        "*",
        *[
            lit("extra").alias(c)
            for c in CONFLICTING_COLUMN_NAMES
            if c not in df.columns
        ],
    )


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
