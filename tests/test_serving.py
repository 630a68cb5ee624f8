"""The serving model is replaced only by one that is no worse and stays available after a crash."""

import pytest

from starfit import schemas
from starfit.plans.serving import ModelRegistry
from starfit.sources.tables import Tables
from tests import odd_tables
from tests.support import (
    SimulatedCrash,
    create_df,
    stop_before_publishing,
    collect_sorted,
)

# All initial ratings are 3.0, but the two unseen holdout pairs for these users are rated 4.0.
PAIRS = [(1, 1), (2, 2)]
TABLES = {
    "ratings": [(*pair, 3.0, 0) for pair in PAIRS * 2],
    "probe_ratings": [
        (1, 1, 2, 4.0, 0),
        (2, 2, 1, 4.0, 0),
        (3, 1, 1, 1.0, 0),
        (4, 3, 1, 1.0, 0),
    ],
    "movies": [(1, "One", "Drama"), (2, "Two", "Drama")],
}


def test_serving_model_survives_crashes_and_is_replaced_only_without_regression(
    spark, tmp_path
):
    tables = Tables(spark, odd_tables.write(tmp_path, TABLES))

    def open_registry():
        return ModelRegistry(spark, str(tmp_path / "registry"))

    def retrain(rating, time):
        rating_lines = odd_tables.format_rating_lines(
            [(*pair, rating, time) for pair in [*PAIRS, (3, 2)]]
        )
        raw_batches = rating_lines, ["2::Two::War"]
        row_batches = (
            [(n, "file", line) for n, line in enumerate(batch)] for batch in raw_batches
        )
        batch_dfs = [
            create_df(spark, rows, schemas.LINES_SCHEMA) for rows in row_batches
        ]
        return collect_sorted(open_registry().retrain(tables, *batch_dfs, tables.probe))

    def get_predictions():
        return [row[-1] for row in collect_sorted(open_registry().score(tables.probe))]

    # The first crash occurs during table initialization, the second after the new model is saved.
    for allowed_publishes in (3, 4):
        with stop_before_publishing(allowed_publishes), pytest.raises(SimulatedCrash):
            retrain(3.5, time=1)
        assert get_predictions() == [3, 3, 3, None]
    assert len(list(open_registry().models.versions())) == 2

    (tmp_path / "ratings.parquet").write_bytes(b"ruined on purpose")
    expected_promotion = [("new", 3, 3, 2, 0.5, True), ("old", 4, 2, 2, 1.0, False)]
    assert retrain(3.5, time=1) == expected_promotion == retrain(3.5, time=1)
    expected_rejection = [
        ("new", 3, 3, 3, pytest.approx(3**0.5), False),
        ("old", 3, 3, 3, 1.5, True),
    ]
    assert retrain(2, time=2) == expected_rejection
    assert get_predictions() == [3.5] * 4
