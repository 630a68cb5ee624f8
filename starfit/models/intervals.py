"""Split-conformal prediction intervals.

Given a model's sorted errors on m held-out ratings, the error on a new rating from the same
distribution is at most the k-th smallest with probability at least k / (m + 1), whatever that
distribution is (Vovk, Gammerman and Shafer, "Algorithmic learning in a random world", 2005). Rarely
rated movies have larger errors, so each popularity band (a power of ten of the movie's training
rating count) is calibrated separately.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    when,
)

from starfit.functions.numeric import double, power_of_ten_floor
from starfit.operators.ranking import compute_order_statistics
from starfit.sources.scratch import materialize
from starfit.sources.versions import VersionedFolder

COVERAGE = Fraction(9, 10)
ALL_BANDS = 0
# Errors are first bucketed into a histogram whose last bin is the overflow bin.
BINS_PER_STAR = 1024
LAST_BIN = 5 * BINS_PER_STAR


@dataclass(frozen=True)
class Calibration:
    """Interval half-widths by popularity band, with the fallback stored under ``ALL_BANDS``."""

    half_widths: Mapping[int, float]

    @classmethod
    def of(cls, scored: DataFrame, coverage: Fraction = COVERAGE) -> Calibration:
        """Calibrate on predictions for held-out ratings.

        Each half-width is an exact order statistic of the errors. Unseen movies and bands with too
        few errors for the coverage (fewer than nine at 90%) fall back to the pooled half-width.
        """
        if not 0 < coverage < 1:
            raise ValueError(f"the coverage must lie between 0 and 1, not {coverage}")
        error = F.abs(col("rating") - col("prediction")).alias("error")
        errors = materialize(
            scored.select(_popularity_band().alias("band"), error).filter(
                "error IS NOT NULL"
            )
        )
        bands = array_compact(array("band", lit(ALL_BANDS)))
        errors = errors.withColumn("band", explode(bands))
        bins = floor(least(col("error") * BINS_PER_STAR, lit(LAST_BIN)))

        def conformal_rank(n_errors: int) -> int:
            return math.ceil(coverage * (n_errors + 1))

        return cls(
            compute_order_statistics(errors, "band", "error", bins, conformal_rank)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_folder: str) -> Calibration | None:
        """Load the calibration of the latest model version, or return None if it has none."""
        folder = _intervals_folder(spark, model_folder)
        return (
            cls(dict(folder.latest().notes["half_widths"])) if folder.exists() else None
        )

    def save(self, spark: SparkSession, model_folder: str) -> None:
        """Save the calibration with the latest model version. Later versions do not inherit it."""
        _intervals_folder(spark, model_folder).publish(
            {}, {"half_widths": list(self.half_widths.items())}
        )

    def around(self, scored: DataFrame) -> DataFrame:
        """Add ``band``, ``half_width``, ``low`` and ``high`` to scored rows.

        The bounds are not clamped to the rating scale. They are null if the prediction is null, or
        if there were too few calibration errors even after pooling all bands.
        """
        band_widths = [
            when(_popularity_band() == band, width)
            for band, width in self.half_widths.items()
        ]
        half_width = coalesce(*band_widths, double(self.half_widths.get(ALL_BANDS)))
        df = scored.withColumns({"band": _popularity_band(), "half_width": half_width})
        prediction = col("prediction")
        return df.withColumns(
            {"low": prediction - df.half_width, "high": prediction + df.half_width}
        )


def coverage_by_band(intervals: DataFrame) -> DataFrame:
    """Return the count and empirical coverage of rated rows with an interval, per band.

    The rollup total has a null ``band``.
    """
    is_covered = col("rating").between(col("low"), col("high"))
    return (
        intervals.filter(is_covered.isNotNull())
        .rollup("band")
        .agg(
            count("*").alias("n"),
            avg("half_width").alias("mean_half_width"),
            avg(is_covered.cast("int")).alias("coverage"),
        )
    )


def _popularity_band() -> Column:
    return power_of_ten_floor(col("movie_n"))


def _intervals_folder(spark: SparkSession, model_folder: str) -> VersionedFolder:
    return VersionedFolder(
        spark, f"{VersionedFolder(spark, model_folder).latest().path}/intervals"
    )
