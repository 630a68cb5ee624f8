"""Toxicity scoring with a bidirectional GRU over overlapping sliding windows of a text.

Each word is represented by the sum of its own embedding and those of its character n-grams, so
that inflected and misspelt forms are recognised. A text's score is the maximum over its windows.

Labels apply to whole texts rather than spans, so training alternates between two steps: Spark
selects each labelled text's highest-scoring window under the current weights, and NumPy trains on
those windows. Training starts with the most discriminative features and adds all remaining
features for the last alternation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit, log, struct, when

from starfit.llm.documents import annotate_documents
from starfit.llm.kernels import gru
from starfit.llm.kernels.arrays import group_sums, lengths_to_offsets, ranges
from starfit.llm.kernels.toxicity import ToxicityModel, count_uses, split_words
from starfit.llm.training import get_labelled_texts
from starfit.operators.reshape import union_tables
from starfit.sources.scratch import checkpoint, materialize

RESULT_SCHEMA = "score DOUBLE, worst_start INT, worst_end INT"
FEATURE_USES_SCHEMA = (
    "feature BIGINT, uses BIGINT, toxic_uses BIGINT, lowest BIGINT, highest BIGINT"
)
# Minimum G statistic and log-ratio for a feature of several toxic texts to count as discriminative.
MIN_SIGNIFICANCE = 20.0
MIN_LOG_RATIO = 2.0
# Fraction of embeddings dropped in each training step.
DROPOUT = 0.2
WEIGHT_DECAY = 0.05
# A word sums many embeddings, so each needs a lower rate; the bias starts far from its optimum.
LEARNING_RATE_FACTORS = {"embedding": 0.025, "bias": 5.0}
# Shared embeddings need an even lower rate, or the network memorizes mislabelled texts.
SHARED_LEARNING_RATE_FACTOR = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters.

    Training uses at most ``max_texts_per_label`` distinct texts per label, sampled by hash. Up to
    ``telling_features`` features that are indicative of toxicity get a dedicated embedding, as do
    the ``common_features`` most frequent ones, which provide context; too many of the latter make
    the network memorize mislabelled texts. Up to ``telling_features`` more are selected from the
    false negatives, and all other features are hashed into ``shared_embeddings`` buckets.
    ``window`` and ``stride`` are in words. The ``learning_rate`` decays to zero over the ``steps``
    of each alternation.
    """

    max_texts_per_label: int = 3000
    telling_features: int = 8192
    common_features: int = 16
    embedding: int = 8
    hidden: int = 8
    window: int = 256
    stride: int = 192
    alternations: int = 2
    steps: int = 80
    batch: int = 64
    learning_rate: float = 0.02
    seed: int = 0
    shared_embeddings: int = 2**16


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    settings: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on a bounded sample of the documents labelled 0 or 1 in ``column`` of ``labels``.

    See ``get_labelled_texts`` for missing and duplicate labels. Scores are calibrated to the class
    prior of all labelled texts, not that of the sample. If only one class occurs, every non-empty
    text scores that label; with no labels, it scores 0. The model does not depend on row order.
    """
    texts = get_labelled_texts(docs, labels, column).drop("doc_id")
    distinct_keys = checkpoint(texts.select("text_hash", "label").distinct())
    label_counts = dict(distinct_keys.groupBy("label").count().collect())
    rng = np.random.default_rng(settings.seed)
    if len(label_counts) < 2:
        empty_model = _init_model(np.zeros(0, np.int64), np.zeros(0), settings, rng)
        return _shift_bias(empty_model, math.inf if 1 in label_counts else -math.inf)

    keys_by_label = [
        distinct_keys.filter(col("label") == label).orderBy("text_hash")
        for label in label_counts
    ]
    sampled_keys = union_tables(
        df.limit(settings.max_texts_per_label) for df in keys_by_label
    )
    sample = texts.join(
        broadcast(sampled_keys), ["text_hash", "label"], "left_semi"
    ).distinct()
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    sample = checkpoint(sample.repartition(n_partitions))
    model = _init_model(*_select_vocabulary(sample, settings), settings, rng)
    for alternation in range(1, settings.alternations + 1):
        if alternation == settings.alternations:
            model = _expand_vocabulary(model, sample, settings)
        model = _train_on_windows(
            model, _select_most_toxic_windows(sample, model), settings, rng
        )
    return _shift_bias(model, math.log(label_counts[1] / label_counts[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, ``worst_start`` and ``worst_end`` to each row.

    The score depends only on the text, and every window is scored regardless of text length. The
    span gives the zero-based character offsets of the highest-scoring window, or the first one in
    a tie. Null and empty texts score 0. Duplicate rows get the same score, existing columns with
    these names are overwritten, and empty input gives empty output. No shuffle is required.
    """
    return annotate_documents(docs, model.score, RESULT_SCHEMA)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving the input schema.

    Null and empty texts are kept. A text of any length is scored by its most toxic window,
    duplicate rows are kept or dropped together, and empty input gives empty output.
    """
    scored = score_toxicity(docs.select("text", struct("*").alias("original")), model)
    return scored.filter(col("score") < threshold).select("original.*")


def _select_vocabulary(
    sample: DataFrame, settings: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that get a dedicated embedding and their toxicity log-ratios.

    Features selected only for their frequency get a log-ratio of 0.
    """
    partial_counts = sample.mapInArrow(count_uses, FEATURE_USES_SCHEMA)
    sums = [F.sum(name).alias(name) for name in ("uses", "toxic_uses")]
    in_multiple_texts = (F.min("lowest") < F.max("highest")).alias("in_several")
    counts = materialize(
        partial_counts.groupBy("feature").agg(*sums, in_multiple_texts)
    )
    n = col("uses")
    n_toxic = col("toxic_uses")
    n_clean = col("uses") - col("toxic_uses")
    prior = counts.agg((F.sum(n_toxic) + 1) / (F.sum(n) + 2)).first()[0] or 0.5

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return 2 * observed * log(greatest(observed, lit(1)) / (n * expected_rate))

    g_statistic = g_test_term(n_toxic, prior) + g_test_term(n_clean, 1 - prior)
    log_ratio = log((n_toxic / prior + 1) / (n_clean / (1 - prior) + 1))
    is_discriminative = (g_statistic >= MIN_SIGNIFICANCE) & (log_ratio >= MIN_LOG_RATIO)
    is_discriminative &= col("in_several")
    discriminative = counts.filter(is_discriminative).orderBy(
        g_statistic.desc(), "feature"
    )
    common = counts.filter(~is_discriminative).orderBy(n.desc(), "feature")
    selected = union_tables(
        [
            discriminative.limit(settings.telling_features),
            common.limit(settings.common_features),
        ]
    )
    feature_score = when(is_discriminative, log_ratio).otherwise(0.0).alias("evidence")
    selected = selected.select("feature", feature_score).toArrow().sort_by("feature")
    return selected["feature"].to_numpy(), selected["evidence"].to_numpy()


def _init_model(
    vocabulary: np.ndarray,
    log_ratios: np.ndarray,
    settings: TrainingConfig,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Initialize a model from feature log-ratios, so the first window selection is meaningful."""
    embedding = rng.normal(0, 0.02, (len(vocabulary), settings.embedding)).astype(
        np.float32
    )
    embedding[:, 0] = log_ratios / 10
    gru_params = gru.init_parameters(settings.embedding, settings.hidden, rng)
    weights = {**gru_params, "embedding": embedding}
    return ToxicityModel(vocabulary, weights, settings.window, settings.stride)


def _expand_vocabulary(
    model: ToxicityModel, sample: DataFrame, settings: TrainingConfig
) -> ToxicityModel:
    """Add dedicated embeddings for features indicative of false negatives, shared ones for the rest.

    A rare insult is not significant across all toxic texts, but is among the false negatives.
    """
    false_negatives = drop_toxic(sample.filter("label = 1"), model, 0.5)
    hard_sample = union_tables([sample.filter("label = 0"), false_negatives])
    features, log_ratios = _select_vocabulary(
        hard_sample, replace(settings, common_features=0)
    )
    is_new = ~np.isin(features, model.vocabulary)
    new_embeddings = np.zeros(
        (is_new.sum() + settings.shared_embeddings, settings.embedding), np.float32
    )
    new_embeddings[: is_new.sum(), 0] = log_ratios[is_new] / 10
    weights = {
        **model.weights,
        "embedding": np.concatenate([model.weights["embedding"], new_embeddings]),
    }
    return replace(
        model, vocabulary=np.append(model.vocabulary, features[is_new]), weights=weights
    )


def _shift_bias(model: ToxicityModel, log_odds: float) -> ToxicityModel:
    return replace(
        model, weights={**model.weights, "bias": model.weights["bias"] + log_odds}
    )


def _select_most_toxic_windows(sample: DataFrame, model: ToxicityModel) -> pa.Table:
    window_text = expr("substr(text, worst_start + 1, worst_end - worst_start)").alias(
        "text"
    )
    windows = (
        score_toxicity(sample, model)
        .select("text_hash", "label", window_text)
        .toArrow()
    )
    return windows.sort_by([("text_hash", "ascending"), ("label", "ascending")])


def _train_on_windows(
    model: ToxicityModel,
    windows: pa.Table,
    settings: TrainingConfig,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Minimize cross-entropy with Adam on class-balanced mini-batches of windows."""
    words = split_words(windows["text"].combine_chunks())
    labels = windows["label"].to_numpy()
    feature_ids, offsets = model.known_features(words.distinct)
    all_word_ids = model.lay_out(words, words.offsets[:-1], words.offsets[1:])
    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    weights = {name: values.copy() for name, values in model.weights.items()}
    moments = {
        name: np.zeros((2, *values.shape), np.float32)
        for name, values in weights.items()
    }
    for step in range(1, settings.steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, settings.batch // 2) for indices in indices_by_label]
        )
        word_ids = all_word_ids[:, batch]
        unique_ids, inverse = np.unique(word_ids.ravel(), return_inverse=True)
        lengths = offsets[unique_ids + 1] - offsets[unique_ids]
        batch_features = feature_ids[ranges(offsets[unique_ids], lengths)]
        dropout_mask = (
            rng.random((len(batch_features), 1), np.float32) >= DROPOUT
        ) / np.float32(1 - DROPOUT)
        word_vectors = group_sums(
            weights["embedding"][batch_features] * dropout_mask,
            lengths_to_offsets(lengths),
        )
        inputs = word_vectors[inverse].reshape(*word_ids.shape, -1).mT.copy()
        tape = []
        logits = gru.forward(weights, inputs, word_ids < len(words.distinct), tape)
        logit_grads = (gru.sigmoid(logits) - labels[batch]).astype(np.float32) / len(
            batch
        )
        gradients, input_grads = gru.backward(weights, inputs, tape, logit_grads)
        word_grads = np.zeros_like(word_vectors)
        np.add.at(word_grads, inverse, input_grads.mT.reshape(len(inverse), -1))
        feature_grads = np.repeat(word_grads, lengths, axis=0)
        gradients["embedding"] = np.zeros_like(weights["embedding"])
        np.add.at(gradients["embedding"], batch_features, feature_grads * dropout_mask)
        lr_decay = 1 - (step - 1) / settings.steps
        for name, gradient in gradients.items():
            lr = (
                settings.learning_rate * lr_decay * LEARNING_RATE_FACTORS.get(name, 1.0)
            )
            weights[name] *= 1 - lr * WEIGHT_DECAY
            update = _adam_step(moments[name], gradient, step)
            if name == "embedding":
                update[len(model.vocabulary) :] *= SHARED_LEARNING_RATE_FACTOR
            weights[name] -= lr * update
    return replace(model, weights=weights)


def _adam_step(moments: np.ndarray, gradient: np.ndarray, step: int) -> np.ndarray:
    """Update the first and second moment estimates in place and return the bias-corrected update."""
    moments[0] += 0.1 * (gradient - moments[0])
    moments[1] += 0.01 * (gradient * gradient - moments[1])
    return (
        moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-6)
    )
