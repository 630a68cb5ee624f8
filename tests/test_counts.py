"""Test that incremental counts match a full recount regardless of IDs, file order or crashes."""

import pytest

from starfit import schemas
from starfit.plans import counts as summaries
from starfit.plans.counts import RatingCounts
from starfit.sources.lines import read_lines
from tests.odd_tables import format_rating_lines
from tests.support import (
    SimulatedCrash,
    create_df,
    sort_rows,
    stop_before_publishing,
    collect_sorted,
)

EDGE_IDS = (-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1)
STORED_RATINGS = [
    (user, movie, 2.5, 0) for user in EDGE_IDS for movie in (1, 1, user % 3)
]
RATINGS_BY_FILE = {
    "a.dat": [(63, 1, 4.0, 5), (63, 1, 4.0, 5), (62, 1, 1.0, 5), (62, 9, 10.0, 5)],
    "b.dat": [(62, 1, 3.0, 1), (10**18 - 1, 2, 0.5, 1)],
    "c.dat": [(0, 9, 5.0, 2), (127, 0, 5.0, 2)],
}


def create_delivery_df(spark, rows_by_file):
    lines = [
        (name, line)
        for name, rows in rows_by_file.items()
        for line in (*format_rating_lines(rows), "x", None)
    ]
    return create_df(spark, lines, "file_name STRING, raw_line STRING")


def brute_force_counts(existing_rows, new_rows):
    def compute_counts(rows):
        return len(rows), len({row[0] for row in rows}), len({row[1] for row in rows})

    for movie in {None, *[row[1] for row in existing_rows + new_rows]}:
        before, added = (
            [r for r in rows if movie in (None, r[1])]
            for rows in (existing_rows, new_rows)
        )
        after = before + added
        yield movie, *compute_counts(before), *compute_counts(after), sum(
            row[2] for row in after
        ) / len(after)


def test_overlapping_retried_or_duplicate_deliveries_are_counted_once(
    no_broadcast, tmp_path, monkeypatch
):
    monkeypatch.setattr(summaries, "DELIVERIES_PER_COMPACTION", 2)
    spark = no_broadcast
    folder = str(tmp_path / "counts")
    create_df(spark, STORED_RATINGS).write.parquet(str(tmp_path / "ratings"))
    RatingCounts(spark, folder).start(spark.read.parquet(str(tmp_path / "ratings")))
    for file in tmp_path.glob("ratings/*.parquet"):
        file.write_bytes(b"ruined on purpose")

    def ingest_files(*file_names):
        return RatingCounts(spark, folder).add(
            create_delivery_df(
                spark, {name: RATINGS_BY_FILE[name] for name in file_names}
            )
        )

    with stop_before_publishing(), pytest.raises(SimulatedCrash):
        ingest_files("c.dat")
    assert collect_sorted(RatingCounts(spark, folder).report()) == sort_rows(
        brute_force_counts(STORED_RATINGS, [])
    )
    ingest_files("c.dat", "a.dat")
    ingest_files("a.dat", "b.dat")
    summary = ingest_files(*RATINGS_BY_FILE)
    assert collect_sorted(summary.report()) == sort_rows(
        brute_force_counts(STORED_RATINGS, sum(RATINGS_BY_FILE.values(), []))
    )
    assert summary.folder.latest().notes == {"first": None}


def test_same_named_files_are_deduplicated_by_content(spark, tmp_path):
    summary = RatingCounts(spark, str(tmp_path / "counts"))
    inbox = tmp_path / "inbox"
    summary.start(create_df(spark, STORED_RATINGS))
    for new_files in (
        {"monday": "a.dat"},
        {"tuesday": "b.dat", "tuesday-again": "b.dat"},
    ):
        for day, name in new_files.items():
            (inbox / day).mkdir(parents=True)
            (inbox / day / "ratings.dat").write_text(
                "\n".join(format_rating_lines(RATINGS_BY_FILE[name]))
            )
        summary.add(read_lines(spark, str(inbox), with_path=True))
    assert collect_sorted(summary.report()) == sort_rows(
        brute_force_counts(
            STORED_RATINGS, RATINGS_BY_FILE["a.dat"] + RATINGS_BY_FILE["b.dat"]
        )
    )


def test_file_name_can_be_reused_and_distinct_user_counts_are_exact(spark, tmp_path):
    summary = RatingCounts(spark, str(tmp_path)).start(
        create_df(spark, [], schemas.RATINGS_SCHEMA)
    )
    for rows in (RATINGS_BY_FILE["a.dat"], RATINGS_BY_FILE["b.dat"]):
        summary.add(create_delivery_df(spark, {"today.dat": rows}))
    assert collect_sorted(summary.report()) == sort_rows(
        brute_force_counts([], RATINGS_BY_FILE["a.dat"] + RATINGS_BY_FILE["b.dat"])
    )
    movie_lists_df = create_df(
        spark, zip((1, 9, 9, 2, 5), "xxyyz"), "movie_id BIGINT, list STRING"
    )
    assert collect_sorted(summary.audiences(movie_lists_df, "list")) == [
        ("x", 2),
        ("y", 2),
    ]
