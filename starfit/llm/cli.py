"""Commands that each apply one operator to Parquet documents. They can be chained together."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starfit.llm import queries
from starfit.llm.exact import drop_exact_duplicates
from starfit.llm.language import fit_language_model, identify_languages
from starfit.llm.lines import drop_repeated_lines
from starfit.llm.mixing import Weights, apply_mix, plan_mix
from starfit.llm.neighbours import PrefixForest
from starfit.llm.quality import fit_quality, score_quality
from starfit.llm.search import SearchIndex
from starfit.llm.shards import TokenShards
from starfit.llm.simhash import drop_simhash_duplicates
from starfit.llm.store import MODEL_KINDS, load_model, save_model
from starfit.llm.toxicity import fit_toxicity, score_toxicity
from starfit.llm.trie import PrefixTrie
from starfit.llm.vocabulary import load_tokenizer
from starfit.session import build_session
from starfit.sources.versions import VersionedFolder

SCORERS = {
    "language": identify_languages,
    "quality": score_quality,
    "toxicity": score_toxicity,
}
DEDUPLICATORS = {
    "exact": drop_exact_duplicates,
    "near": drop_simhash_duplicates,
    "lines": drop_repeated_lines,
}
ARGUMENTS = {
    "kind": {"help": "what the model tells", "choices": SCORERS},
    "method": {"help": "what counts as a repeat", "choices": DEDUPLICATORS},
    "tables": {
        "help": "folder with documents.parquet and, but for language, labels.parquet"
    },
    "documents": {"help": "Parquet file or folder with doc_id and text"},
    "model": {"help": "folder of a saved model"},
    "output": {"help": "new folder for the result"},
    "keep": {"help": "SQL condition on the scored rows, such as 'score < 0.3'"},
    "weights": {
        "help": 'weights by source, such as {"web": 3, "books": 1}',
        "type": json.loads,
    },
    "share": {"help": "the words of the mix over those of the input", "type": float},
    "copies": {"help": "the most times that a document is taken", "type": int},
    "tokenizer": {"help": "a tokenizer file in the folder TOKENIZER_DIR"},
    "saved": {"help": "folder of a search index"},
    "items": {"help": "Parquet file or folder with item_id and text"},
    "log": {
        "help": "typical items, whose pairs of terms get lists that speed up searches"
    },
    "vectors": {"help": "Parquet file or folder with vec_id and embedding"},
    "asked": {"help": "like vectors; the rows whose neighbours are sought"},
    "top": {"help": "the results per query", "type": int},
    "recall": {"help": "the share of the true neighbours to find", "type": float},
    "turns": {"help": "Parquet file or folder with conv_id, turn, role and text"},
    "end": {"help": "the id that ends each document", "type": int},
}


def train(spark: SparkSession, kind: str, tables: str, model: str) -> None:
    """Train a model on all the data, with no holdout fold, and save it."""
    docs = queries.read_table(spark, tables, "documents")
    if kind == "language":
        fitted_model = fit_language_model(docs)
    else:
        fit = fit_quality if kind == "quality" else fit_toxicity
        fitted_model = fit(docs, queries.read_table(spark, tables, "labels"))
    save_model(spark, fitted_model, model)


def score(
    spark: SparkSession, model: str, documents: str, output: str, keep: str = "true"
) -> None:
    """Score documents with a saved model and write them, optionally filtered by a SQL condition."""
    loaded_model = load_model(spark, model)
    scorer = SCORERS[MODEL_KINDS[type(loaded_model)]]
    scorer(spark.read.parquet(documents), loaded_model).filter(keep).write.parquet(
        output
    )


def dedup(spark: SparkSession, method: str, documents: str, output: str) -> None:
    """Remove exact duplicates, near-duplicates or repeated runs of lines, and write the result."""
    DEDUPLICATORS[method](spark.read.parquet(documents)).write.parquet(output)


def mix(
    spark: SparkSession,
    weights: Weights,
    documents: str,
    output: str,
    share: float = 1.0,
    copies: int = 2,
) -> None:
    """Upsample and downsample documents so that each source's word count matches its weight."""
    docs = spark.read.parquet(documents)
    apply_mix(docs, plan_mix(docs, weights, share, copies)).write.parquet(output)


def shards(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str = queries.TOKENIZER,
    end: int = queries.END_ID,
) -> None:
    """Tokenize documents into shards, ordered by document id."""
    TokenShards.write(
        spark.read.parquet(documents), output, load_tokenizer(tokenizer), end
    )


def index(
    spark: SparkSession, documents: str, saved: str, log: str | None = None
) -> None:
    """Index documents for ranked search."""
    search_index = SearchIndex.write(spark.read.parquet(documents), saved)
    if log:
        search_index.prepare_pairs(spark.read.parquet(log))


def search(
    spark: SparkSession, saved: str, items: str, output: str, top: int = 10
) -> None:
    """Search the index and write the top-ranked documents for each query item."""
    SearchIndex.open(spark, saved).search(spark.read.parquet(items), top).write.parquet(
        output
    )


def forest(spark: SparkSession, vectors: str, saved: str) -> None:
    """Build and save a reusable LSH forest index for nearest-neighbour search."""
    PrefixForest.of(spark.read.parquet(vectors)).save(saved)


def neighbours(
    spark: SparkSession,
    vectors: str,
    asked: str,
    output: str,
    top: int = 10,
    recall: float = 0.95,
) -> None:
    """Write each query's top neighbours by inner product, from raw vectors or a saved LSH forest."""
    if VersionedFolder(spark, vectors).is_used():
        lsh_forest = PrefixForest.open(spark, vectors)
    else:
        lsh_forest = PrefixForest.of(spark.read.parquet(vectors))
    lsh_forest.nearest(spark.read.parquet(asked), top, recall).write.parquet(output)


def trie(spark: SparkSession, turns: str, output: str) -> None:
    """Write the common prefixes of conversations, with their texts and the savings from reuse."""
    PrefixTrie.of(spark.read.parquet(turns)).with_texts().write.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Each one is a function whose signature defines its CLI arguments."""
    parser = argparse.ArgumentParser(prog="starfit.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for function in (
        train,
        score,
        dedup,
        mix,
        shards,
        index,
        search,
        forest,
        neighbours,
        trie,
    ):
        subparser = subparsers.add_parser(function.__name__, help=function.__doc__)
        subparser.set_defaults(function=function)
        for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name, **ARGUMENTS[name])
            else:
                subparser.add_argument(
                    f"--{name}", default=parameter.default, **ARGUMENTS[name]
                )
    arguments = vars(parser.parse_args(argv))
    arguments.pop("function")(build_session(), **arguments)
