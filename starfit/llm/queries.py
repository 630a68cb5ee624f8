"""Predefined corpus queries over a folder of tables such as ``documents`` and ``embeddings``.

Each query takes ``(spark, folder)`` and applies one operator to a full table. Queries that train a
model exclude one fold of the documents from training and flag it as ``held_out``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, lpad, sha2

from starfit.llm.bpe import BytePairCodec
from starfit.llm.embeddings import find_embedding_duplicates
from starfit.llm.exact import find_exact_duplicates
from starfit.llm.language import fit_language_model, identify_languages
from starfit.llm.lines import remove_repeated_lines
from starfit.llm.mixing import plan_mix
from starfit.llm.neighbours import nearest_neighbours
from starfit.llm.quality import fit_quality, score_quality
from starfit.llm.search import SearchIndex
from starfit.llm.shards import TokenShards
from starfit.llm.simhash import find_simhash_duplicates
from starfit.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from starfit.llm.training import in_fold
from starfit.llm.vocabulary import load_tokenizer
from starfit.sources.scratch import new_folder

# Decision threshold: classifiers predict label 1 at or above this score.
THRESHOLD = 0.3
MIX = {"weights": (5, 2, 1), "total_share": 1.5, "max_copies": 2}
SIMHASH = {"shingle_words": 3, "max_distance": 2}
TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language, with a confidence score and per-language spans."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    model = fit_language_model(docs.filter(~held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of three or more lines that already appeared earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(5, 0)
    model = fit_quality(docs, read_table(spark, folder, "labels").filter(~held_out))
    return _select_predictions(score_quality(docs, model), held_out)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return sampled words per document, with cyclic source weights 5, 2, 1 and a 150% budget."""
    plan = plan_mix(read_table(spark, folder, "documents"), **MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit the model used by ``toxicity_scores``."""
    labels = read_table(spark, folder, "labels").filter(~in_fold(4, 2))
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability and the offsets of its most toxic passage."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, folder))
    return _select_predictions(scored, in_fold(4, 2), "worst_start", "worst_end")


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Find each vector's links and duplicate group within its label, at cosine similarity 0.98."""
    return find_embedding_duplicates(
        read_table(spark, folder, "embeddings"), threshold=0.98
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text and flag the one to keep in each group."""
    return find_exact_duplicates(read_table(spark, folder, "documents")).drop(
        "text_hash"
    )


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_simhash_duplicates(read_table(spark, folder, "documents"), **SIMHASH)
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def tokenize_with_digests(docs: DataFrame) -> DataFrame:
    """Return each row's packed ``token_ids``, token count, and SHA-256 of ids and decoded text."""
    codec = BytePairCodec.compile(load_tokenizer(TOKENIZER))
    return docs.select(
        "doc_id", codec.round_trip("text", packed=True).alias("trip")
    ).select(
        "doc_id",
        expr("octet_length(trip.ids) div 4").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        col("trip.ids").alias("token_ids"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenize_with_digests(read_table(spark, folder, "documents")).drop(
        "token_ids"
    )


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token shards and read back each document's position and checksum."""
    docs = read_table(spark, folder, "documents")
    output_path = new_folder(spark, "token-shards")
    shards = TokenShards.write(docs, output_path, load_tokenizer(TOKENIZER), END_ID)
    stored_docs = shards.documents(packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    index = SearchIndex.write(docs, new_folder(spark, "search-index"))
    return index.prepare_pairs(items).search(items, k=10)


def _select_predictions(scored: DataFrame, held_out: Column, *others: str) -> DataFrame:
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *others
    )
