"""Exact self-join of 64-bit fingerprints within a Hamming distance.

Correlated bits are grouped into the same part, so a cluster of similar fingerprints skews only a
few parts, which can then be skipped. Each fingerprint gets its own per-part thresholds based on
estimated candidate counts, and probes the cells (hash buckets) within those thresholds. See
``kernels.hamming``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    when,
    xxhash64,
)

from starfit.llm.documents import apply_arrow_kernel
from starfit.llm.graph import LINKS_SCHEMA
from starfit.llm.kernels import hamming as kernel
from starfit.llm.kernels.hamming import (
    FINGERPRINT_BITS,
    PIECE_BITS,
    PROBE_COST,
    ProbePlanner,
)
from starfit.operators.lookup import Lookup
from starfit.operators.reshape import union_tables
from starfit.sources.scratch import materialize

ENTRIES_SCHEMA = (
    "part BIGINT, key BIGINT, fingerprint BIGINT, is_member BOOLEAN, is_probe BOOLEAN"
)


def find_hamming_links(
    fingerprints: DataFrame,
    distance: int,
    n_parts: int | None = None,
    cell_limit: int = 2048,
) -> DataFrame:
    """Return (``node``, ``other``) links with the same connected components as all close pairs.

    ``fingerprints`` must be a materialized table with distinct values in ``fingerprint``. By
    default, ``n_parts`` is chosen from the row count. Neither ``n_parts`` nor ``cell_limit``
    affects the resulting components.
    """
    planner = plan_probes(fingerprints, distance, n_parts)
    entries = fingerprints.select("fingerprint").mapInArrow(
        planner.entries, ENTRIES_SCHEMA
    )
    entries = entries.withColumn("cell", xxhash64("part", "key")).drop("part", "key")
    role_aggs = [
        collect_list(when(col(f"is_{role}"), col("fingerprint"))).alias(f"{role}s")
        for role in ("probe", "member")
    ]
    entries = _split_oversized_cells(entries, distance, cell_limit)
    cells = entries.groupBy("cell").agg(*role_aggs, count("*").alias("n"))
    candidate_cells = cells.filter("n > 1 AND size(probes) > 0 AND size(members) > 0")
    return candidate_cells.mapInArrow(
        partial(kernel.verify, distance=distance), LINKS_SCHEMA
    )


def plan_probes(
    fingerprints: DataFrame, distance: int, n_parts: int | None = None
) -> ProbePlanner:
    """Group the bits into parts and build their histograms, in two passes over the fingerprints."""
    values = fingerprints.select("fingerprint")
    n = max(values.count(), 1)

    def compute_frequencies(count_kernel: Callable, *shape: int) -> np.ndarray:
        counts = values.mapInArrow(count_kernel, "cell BIGINT, n BIGINT")
        totals = counts.groupBy("cell").sum("n").toArrow()
        frequencies = np.zeros(shape)
        frequencies.flat[totals[0].to_numpy()] = totals[1].to_numpy() / n
        return frequencies

    cooccurrence = compute_frequencies(
        kernel.count_bit_pairs, FINGERPRINT_BITS, FINGERPRINT_BITS
    )
    parts = group_correlated_bits(
        cooccurrence, n_parts or _choose_part_count(n, distance)
    )
    pieces = [piece for part in parts for piece in kernel.split_into_pieces(part)]
    histograms = compute_frequencies(
        partial(kernel.count_pieces, pieces=pieces), len(pieces), 2**PIECE_BITS
    )
    return ProbePlanner(parts, dict(zip(pieces, histograms, strict=True)), n, distance)


def group_correlated_bits(cooccurrence: np.ndarray, n_parts: int) -> list[list[int]]:
    """Split the bits evenly into parts, greedily adding the bit most correlated with each part.

    ``cooccurrence[i, j]`` is the fraction of fingerprints with both bits ``i`` and ``j`` set.
    """
    means = np.diag(cooccurrence)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for size in map(len, np.array_split(unassigned, n_parts)):
        part = []
        for _ in range(size):
            part.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, part or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        parts.append(part)
    return parts


def _choose_part_count(n: int, distance: int) -> int:
    """Return the part count with the lowest estimated cost, assuming uniformly distributed bits.

    Wider parts need more probes but have fewer candidates per cell.
    """

    def estimate_cost(n_parts: int) -> float:
        width = FINGERPRINT_BITS // n_parts
        budgets = [len(split) for split in np.array_split(range(distance + 1), n_parts)]
        n_probes = sum(
            comb(width, n_flips) for budget in budgets for n_flips in range(budget)
        )
        return n_probes * (PROBE_COST + n / 2**width)

    return min(range(1, min(distance + 1, FINGERPRINT_BITS) + 1), key=estimate_cost)


def _split_oversized_cells(entries: DataFrame, distance: int, limit: int) -> DataFrame:
    """Split cells with more than ``limit`` entries by reapplying the pigeonhole principle.

    The bits that still vary within a cell are assigned round-robin to ``distance + 1`` masks. Two
    close entries match under at least one mask, so they still share a smaller cell. A cell with at
    most ``distance`` varying bits has too few entries to need splitting.
    """
    completed = []
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    masks = apply_arrow_kernel(
        partial(kernel.deal_bits, hands=distance + 1), "ARRAY<BIGINT>", "varying"
    )
    while True:
        entries = materialize(entries)
        cell_stats = entries.groupBy("cell").agg(count("*").alias("n"), varying_bits)
        oversized = Lookup.of(
            cell_stats.filter(f"n > {limit} AND bit_count(varying) > {distance}"),
            "cell",
        )
        if oversized.size == 0:
            return union_tables([*completed, entries])
        completed.append(oversized.attach(entries, "left_anti"))
        mask_lookup = Lookup.of(
            oversized.rows.select("cell", masks.alias("masks")), "cell"
        )
        subcell_key = xxhash64(
            "cell", "mask", col("fingerprint").bitwiseAND(col("mask"))
        )
        exploded = mask_lookup.attach(entries, "inner").withColumn(
            "mask", explode("masks")
        )
        entries = exploded.withColumn("cell", subcell_key).select(*entries.columns)
