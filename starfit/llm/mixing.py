"""Resample sources to target mixture weights using pivotal dependent rounding.

All documents in a source share one sampling rate, which is rarely an integer. The fractional parts
are rounded by pivotal sampling (Deville and Tillé, "Unequal probability sampling without
replacement through a splitting method", 1998): each step randomly redistributes the residual word
counts of two documents so that one is fully selected or rejected, and the other carries over to
the next step. Every step preserves the total, so a source's only rounding error comes from its
last undecided document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starfit.llm.documents import DOC_KEY_COLUMNS, select_with_doc_key, row_struct
from starfit.llm.text import text_or_empty, words
from starfit.operators.lookup import Lookup
from starfit.operators.ranking import with_place
from starfit.operators.reshape import union_tables
from starfit.sources.scratch import checkpoint, materialize

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute each document's copy count so that per-source word counts follow ``weights``.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    that is cycled over the sources in code point order, nulls last. The total word budget is
    ``total_share`` times the corpus word count. Each source is capped at ``max_copies`` times its
    own word count, and any excess is redistributed by weight.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``source``, ``size`` in words,
    ``source_size``, the source's ``target``, ``copies`` and ``taken`` (the sampled word count).
    Each source's sampled word count is within half a document of its target. Sampling depends on
    ``seed`` and the data, not on row order or partitioning.

    A null source is treated as its own source. Null and blank texts have size 0 and are never
    sampled. Rows with the same id, text and source are all counted and are sampled together as one
    larger document. Texts are never truncated or split. Other columns are ignored, and empty input
    returns an empty result.
    """
    word_count = array_size(words(text_or_empty())).cast("bigint")
    doc_sizes = materialize(
        select_with_doc_key(docs, "source", word_count.alias("size"))
    )
    source_aggs = F.sum("size").alias("source_size"), count("*").alias("n_docs")
    sources = _weighted(doc_sizes.groupBy("source").agg(*source_aggs), weights)
    targets = Lookup.of(
        _with_targets(sources, total_share, max_copies), "source", null_safe=True
    )

    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    sample_key = xxhash64(lit(seed), *DOC_KEY_COLUMNS)
    doc_rates = targets.attach(doc_sizes).withColumns(
        {"rate": rate, "ticket": sample_key}
    )
    max_source_docs = targets.rows.agg(F.max("n_docs")).first()[0] or 0
    rounded_up = _round_fractions(doc_rates, max_source_docs, fan_in).withColumn(
        "extra", lit(1)
    )
    sampled = Lookup.of(rounded_up, "source", "ticket", null_safe=True).attach(
        doc_rates
    )

    copies = floor("rate") + coalesce("extra", lit(0))
    plan_cols = copies.cast("int").alias("copies"), (copies * col("size")).alias(
        "taken"
    )
    return sampled.select(
        *DOC_KEY_COLUMNS, "source", "size", "source_size", "target", *plan_cols
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from ``plan_mix``, keeping all columns.

    Rows with null or blank text are dropped. Duplicate rows are each replicated by that count, and
    empty input returns an empty result.
    """
    join_keys = (*DOC_KEY_COLUMNS, "source")
    overrides = plan.filter("copies != 1").select(*join_keys, "copies").distinct()
    joined = Lookup.of(overrides, *join_keys, null_safe=True).attach(
        select_with_doc_key(docs, "source", row_struct())
    )
    repeats = array_repeat(lit(0), coalesce("copies", lit(1)))
    return joined.select("row", explode(repeats)).select("row.*")


def _weighted(sources: DataFrame, weights: Weights) -> DataFrame:
    source = col("source")
    if isinstance(weights, Mapping):
        cases = [when(source.eqNullSafe(name), float(w)) for name, w in weights.items()]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_place(sources, [source.asc_nulls_last()], dtype="bigint")
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", get(lit([float(w) for w in weights]), weight_index)
    )


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    sources = checkpoint(sources)
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        budget = F.sum("source_size") * total_share - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            target = least(cap, weight * level).alias("target")
            return sources.select("source", "source_size", "n_docs", target)
        level = next_level


def _round_fractions(
    doc_rates: DataFrame, max_source_docs: int, fan_in: int
) -> DataFrame:
    """Return the ``source`` and ``ticket`` (sample key) of documents whose rate is rounded up.

    Pivotal sampling runs as a tree aggregation. Each source is hash-bucketed into leaves of about
    ``fan_in`` documents, and each node passes one undecided document to its parent, so a source of
    any size is distributed across the cluster.
    """
    leaf_id = pmod("ticket", ceil(col("n_docs") / fan_in))
    candidates = (
        doc_rates.withColumns({"node": leaf_id, "part": col("rate") % 1})
        .filter("part > 0")
        .groupBy("source", "node", "ticket", "part")
        .agg(F.sum("size").alias("size"))
        .withColumn("owed", col("size") * col("part"))
        .select("source", "node", struct("ticket", "size", "owed").alias("open"))
    )
    selected_by_level = []
    while not selected_by_level or fan_in ** len(selected_by_level) < max_source_docs:
        node_candidates = sort_array(collect_list("open")).alias("field")
        nodes = candidates.groupBy("source", "node").agg(node_candidates)
        outcome = _pivotal_sample(col("field"), level=len(selected_by_level)).alias(
            "outcome"
        )
        parent_id = expr(f"node div {fan_in}").alias("node")
        sampled = checkpoint(nodes.select("source", parent_id, outcome))
        selected_by_level.append(
            sampled.select("source", explode("outcome.taken").alias("ticket"))
        )
        candidates = sampled.select("source", "node", "outcome.open")
    selected_roots = candidates.filter("2 * open.owed >= open.size").select(
        "source", "open.ticket"
    )
    return union_tables([*selected_by_level, selected_roots])


def _pivotal_sample(candidates: Column, level: int) -> Column:
    """Run sequential pivotal sampling over an array of candidate documents.

    Returns a struct of the selected sample keys (``taken``) and the undecided document (``open``).
    """

    def make_state(document: Column, residual: Column, selected: Column) -> Column:
        return struct(
            document.withField("owed", residual).alias("open"), selected.alias("taken")
        )

    def pivot_step(state: Column, candidate: Column) -> Column:
        pivot = state["open"]
        total = pivot["owed"] + candidate["owed"]

        def allocate(first: Column, second: Column) -> Column:
            selected = array_append(state["taken"], first["ticket"])
            if_selected = when(
                total >= first["size"],
                make_state(second, total - first["size"], selected),
            )
            return if_selected.otherwise(make_state(first, total, state["taken"]))

        # Move the pivot's residual to its upper or lower bound, preserving its expected value.
        upper = least(total, pivot["size"])
        lower = greatest(total - candidate["size"], lit(0.0))
        uniform = xxhash64(lit(level), candidate["ticket"]) / 2.0**64 + 0.5
        use_upper = lower + uniform * (upper - lower) < pivot["owed"]
        upper_state = allocate(pivot, candidate)
        lower_state = allocate(candidate, pivot)
        return when(use_upper, upper_state).otherwise(lower_state)

    initial_state = make_state(
        candidates[0], candidates[0]["owed"], array().cast("ARRAY<BIGINT>")
    )
    return aggregate(
        F.slice(candidates, 2, array_size(candidates)), initial_state, pivot_step
    )
