"""Language identification for whole texts and for spans within mixed-language texts.

A word's script narrows down its candidate languages, and its character n-grams score them. Viterbi
decoding with a language-switch penalty then smooths the noisy per-word scores into spans. In
scripts written without spaces, every three letters are treated as one word.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starfit.llm.documents import annotate_documents, set_default_arrow_batch_size
from starfit.llm.kernels.language import (
    DENSE_LANGUAGES,
    N_BUCKETS,
    N_SCRIPTS,
    UNDETERMINED,
)
from starfit.llm.kernels.language import LanguageModel, count_features
from starfit.llm.text import text_or_empty

# Minimum fraction of a language's letters that must be in a script for it to count as used.
MIN_SCRIPT_SHARE = 0.01
# Probability mass distributed uniformly over all n-grams, including unseen ones.
SMOOTHING = 0.01
RESULT = "lang_pred STRING, score DOUBLE, spans ARRAY<STRUCT<start: INT, end: INT, lang: STRING>>"


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from script and n-gram counts over the full text of rows with a non-null ``lang``.

    Tasks pre-aggregate counts by language and feature. Duplicate rows are counted. Any number of
    languages is supported, because rare ones store only their observed n-grams. If no labelled
    text contains a letter, the model has only ``und`` and scores every text 0.
    """
    labelled_df = docs.filter(col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    set_default_arrow_batch_size(docs.sparkSession)
    partial_counts_df = labelled_df.mapInArrow(
        count_features, "lang STRING, feature BIGINT, n DOUBLE"
    )
    totals = (
        partial_counts_df.groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    if len(totals) == 0:
        empty_params = np.zeros((N_BUCKETS, 1), np.float32), np.zeros(
            (1, N_SCRIPTS), bool
        )
        return LanguageModel((UNDETERMINED,), *empty_params)
    doc_counts = labelled_df.groupBy("lang").count().toArrow()
    langs = doc_counts.sort_by([("count", "descending"), ("lang", "ascending")])["lang"]
    return _build_model(
        langs.filter(pc.is_in(langs, totals["lang"].unique())).combine_chunks(), totals
    )


def _build_model(langs: pa.Array, totals: pa.Table) -> LanguageModel:
    totals = totals.sort_by("feature")
    lang_ids = pc.index_in(totals["lang"], langs).to_numpy()
    features = totals["feature"].to_numpy()
    counts = totals["n"].to_numpy()
    n_ngrams = features.searchsorted(N_BUCKETS)
    script_counts = np.zeros((len(langs), N_SCRIPTS))
    script_counts[lang_ids[n_ngrams:], features[n_ngrams:] - N_BUCKETS] = counts[
        n_ngrams:
    ]
    uses_script = (
        script_counts / script_counts.sum(axis=1, keepdims=True) >= MIN_SCRIPT_SHARE
    )

    lang_ids = lang_ids[:n_ngrams]
    buckets = features[:n_ngrams]
    counts = counts[:n_ngrams]
    frequencies = counts / np.bincount(lang_ids, counts)[lang_ids]
    unseen_log_prob = np.log(SMOOTHING / N_BUCKETS)
    log_probs = np.log((1 - SMOOTHING) * frequencies + SMOOTHING / N_BUCKETS)
    is_rare = lang_ids >= DENSE_LANGUAGES
    languages = tuple(langs.to_pylist())
    dense = np.full(
        (N_BUCKETS, min(len(langs), DENSE_LANGUAGES)), unseen_log_prob, np.float32
    )
    dense[0], dense[buckets[~is_rare], lang_ids[~is_rare]] = 0, log_probs[~is_rare]
    entries = {
        "bucket": buckets,
        "language": lang_ids,
        "gain": (log_probs - unseen_log_prob).astype(np.float32),
    }
    sparse = {name: values[is_rare] for name, values in entries.items()} | {
        "unseen": unseen_log_prob
    }
    return LanguageModel(languages, dense, uses_script, sparse if is_rare.any() else {})


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 10.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, based only on each row's full text.

    ``spans`` are zero-based, half-open character ranges that cover the text. Each language switch
    costs ``penalty`` nats. ``lang_pred`` is the language with the most words, with ties going to
    the more common language. ``score`` is its fraction of the words, weighted by the confidence in
    its spans. A null text or one without letters gets ``und`` and 0; a text in an unknown script
    gets the most common language with uniform probability. Duplicate rows get identical results,
    existing columns with these names are overwritten, and empty input gives empty output. No
    shuffle is required.
    """
    return annotate_documents(docs, partial(model.label, penalty=penalty), RESULT)
