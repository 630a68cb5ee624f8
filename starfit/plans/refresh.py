"""Update a saved model with batches of ratings, keeping it equivalent to a full refit."""

from __future__ import annotations

from dataclasses import replace
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starfit.models.additive import AdditiveModel, fit_additional_effects
from starfit.models.effects import movie_and_user_effects
from starfit.models.store import load_model, save_model
from starfit.operators.enrich import (
    build_category_lookup,
    aggregate_rating_totals,
    roll_up_totals,
)
from starfit.operators.reshape import union_tables, union_entities
from starfit.schemas import RATING_COLUMNS
from starfit.sources.scratch import checkpoint
from starfit.sources.tables import Tables
from starfit.sources.versions import VersionedFolder


def apply_batch(
    spark: SparkSession,
    folder: str,
    batch_name: str,
    batch: DataFrame,
    penalty: float | None = None,
    tables: Tables | None = None,
) -> AdditiveModel:
    """Apply a batch of ratings without nulls to the model in ``folder`` and return the model.

    An empty folder is initialised with movie and user effects. An existing model keeps its effects
    and, unless overridden, its penalty. Reapplying a ``batch_name`` is a no-op. A model trained on
    ``tables`` requires them for its movie catalogue and, on the first batch, for its ratings.

    Movie totals are updated incrementally. All subsequent effects depend on the movie effect, so
    each version also stores its batch, and those effects are refitted on all stored batches.
    """
    store = VersionedFolder(spark, folder)
    versions = list(
        takewhile(lambda version: "batch" in version.notes, store.versions())
    )
    if batch_name in [version.notes["batch"] for version in versions]:
        return load_model(spark, folder)
    effects = (
        list(load_model(spark, folder).tables)
        if store.exists()
        else movie_and_user_effects()
    )
    first, *remaining = [
        e if penalty is None else replace(e, penalty=penalty) for e in effects
    ]
    needs_initial_ratings = store.exists() and not versions
    has_categories = any(effect.key == "genres" for effect in effects)
    if tables is None and (needs_initial_ratings or has_categories):
        raise ValueError(
            f"the model in {folder} needs the tables that it was trained on"
        )

    history = batch = union_tables(
        [batch, tables.ratings] if needs_initial_ratings else [batch]
    )
    totals = aggregate_rating_totals(batch, first.key)
    if versions:
        totals = roll_up_totals(
            union_tables([versions[0].read("movie_totals"), totals]), first.key
        )
        history = union_tables([versions[0].read("batch", *versions[1:]), batch])
    totals = checkpoint(totals)

    genres = build_category_lookup(tables.movies) if has_categories else None
    history = history.select(*RATING_COLUMNS)
    model = fit_additional_effects(
        AdditiveModel.from_totals(totals, first), history, remaining, genres
    )
    state_tables = {"movie_totals": totals, "batch": batch.select(*RATING_COLUMNS)}
    save_model(spark, model, folder, state_tables, {"batch": batch_name})
    return load_model(spark, folder)


def compare_effects(old: AdditiveModel, new: AdditiveModel) -> DataFrame:
    """Return each movie's and user's new ``effect`` and its ``old_effect`` (null for new IDs)."""

    def join_effects(kind: str) -> DataFrame:
        key = f"{kind}_id"
        old_effects = old.table(kind).select(key, col("effect").alias("old_effect"))
        return (
            new.table(kind)
            .join(old_effects, key, "left")
            .select(key, "n", "old_effect", "effect")
        )

    return union_entities(join_effects("movie"), join_effects("user"))
