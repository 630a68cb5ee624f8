import pyarrow.parquet as pq
import pytest

from starfit.cli import COMMANDS, main
from starfit.models.intervals import Calibration
from starfit.plans import merge
from starfit.queries import loading, profiles_sql, scoring_sql
from starfit.sources.saved import SavedTable
from tests import odd_tables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    connect_duckdb,
    stop_before_publishing,
    collect_sorted,
)


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture
def inbox(tmp_path):
    """Create a folder with two synthetic input files that parse as either ratings or movies."""
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "a.dat").write_text("70000::1::3::10\nbroken\n")
    (folder / "b.dat").write_text("70000::1::4.5::5\r\n")
    return folder


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(name, "--help")
    assert f"starfit {name}" in capsys.readouterr().out


def test_query_prints_or_saves_result(spark, odd_folder, tmp_path, capsys):
    run("query", "genre_counts", odd_folder)
    assert "Dark Comedy" in capsys.readouterr().out
    run("--save", tmp_path / "out", "query", "genre_counts", odd_folder)
    expected = (
        connect_duckdb(odd_folder).sql(profiles_sql.GENRE_COUNTS).to_arrow_table()
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out").toArrow(), expected)


def test_score_uses_model_saved_by_train(spark, odd_folder, tmp_path):
    run("train", odd_folder, tmp_path / "model", "--penalty", 4)
    probe_path = f"{odd_folder}/probe_ratings.parquet"
    run("--save", tmp_path / "out", "score", odd_folder, tmp_path / "model", probe_path)
    scored_df = spark.read.parquet(f"{tmp_path}/out").select("probe_id", "prediction")
    expected = (
        connect_duckdb(odd_folder)
        .sql(scoring_sql.SCORE_WITH_SAVED_MODEL)
        .to_arrow_table()
    )
    assert_same_rows(scored_df.toArrow(), expected)


def test_scan_ratings_saves_valid_rows_and_quarantines_malformed_lines(
    spark, inbox, tmp_path
):
    run("scan-ratings", inbox, tmp_path)
    assert collect_sorted(SavedTable(spark, f"{tmp_path}/ratings").read()) == [
        (1, "a.dat", 70000, 1, 3.0, 10),
        (3, "b.dat", 70000, 1, 4.5, 5),
    ]
    assert collect_sorted(SavedTable(spark, f"{tmp_path}/quarantine").read()) == [
        (2, "a.dat", "broken", "field_count")
    ]


def test_stream_ingest_loads_each_file_once(spark, odd_folder, inbox, tmp_path):
    for _ in range(2):
        run("stream-ingest", odd_folder, inbox, tmp_path / "job")
    ingested_df = (
        SavedTable(spark, f"{tmp_path}/job/table").read().select("rating", "genres")
    )
    assert collect_sorted(ingested_df) == [(3.0, "Comedy|Drama"), (4.5, "Comedy|Drama")]


def test_merge_movies_keeps_record_from_last_file(spark, odd_folder, inbox, tmp_path):
    run("merge-movies", odd_folder, inbox, tmp_path / "movies")
    table = merge.open_movies_table(spark, f"{tmp_path}/movies")
    assert collect_sorted(table.read().where("movie_id = 70000")) == [
        (70000, "1", "4.5::5")
    ]


def saved(output_path, *args):
    """Run a CLI command with ``--save`` and return its output as an Arrow table."""
    run("--save", output_path, *args)
    return pq.read_table(output_path)


def test_questions_run_on_prepared_split_without_movies_table(
    spark, odd_folder, tmp_path
):
    zips_dir = tmp_path / "zips"
    tables_dir = tmp_path / "lists"
    zips_dir.mkdir()
    for _, name, content in odd_tables.make_edge_case_tables()["rating_archives"]:
        (zips_dir / name).write_bytes(content or b"")
    candidates_df = spark.read.parquet(f"{odd_folder}/title_candidates.parquet")
    candidates_df.write.parquet(f"{tables_dir}/title_candidates.parquet")
    run("prepare-sets", zips_dir, tmp_path / "sets")
    subset_args = "--rows", tmp_path / "sets", "--subset", "working"
    actual = saved(tmp_path / "answers", "questions", tables_dir, *subset_args)
    assert_same_rows(actual, loading.archives_to_answers(spark, odd_folder).toArrow())


def test_questions_accept_regular_expressions(spark, tmp_path):
    rows_by_table = {
        "ratings": [(1, 1, 4.0, 0), (2, 1, 3.0, 0), (1, 2, 5.0, 0)],
        "movies": [(1, "Mr. Ox (1950)", "Drama"), (2, "Mrs Ox (1960)", "Drama")],
        "title_candidates": [(1, "one", "Mrs"), (2, "both", r"Ox \(19[56]0\)")],
    }
    tables_dir = odd_tables.write(tmp_path, rows_by_table)
    answers = saved(
        tmp_path / "answers", "questions", tables_dir, "--regex"
    ).to_pylist()
    most_rated = [
        (row["item"], row["answer"])
        for row in answers
        if row["question"] == "most_rated"
    ]
    assert most_rated == [("both", 3)]


def test_queries_read_merged_ratings(spark, inbox, tmp_path):
    tables_dir = odd_tables.write(
        tmp_path, {"ratings": [(70000, 1, 1.0, 2), (2, 1, 5.0, 2)]}
    )
    run("merge-ratings", tables_dir, inbox, tmp_path / "ratings")
    counts = saved(tmp_path / "out", "query", "rating_distribution", tables_dir)
    assert sorted(counts["rating"].to_pylist()) == [3.0, 5.0]


def test_merge_deliveries_is_idempotent_after_crash(spark, inbox, tmp_path):
    rows_by_table = {
        "ratings": [(70000, 1, 1.0, 2), (2, 70000, 5.0, 2)],
        "movies": [(1, "", "War|War")],
    }
    command = (
        "merge-deliveries",
        odd_tables.write(tmp_path, rows_by_table),
        inbox,
        inbox,
        tmp_path / "out",
    )
    with stop_before_publishing(survived=4), pytest.raises(SimulatedCrash):
        run(*command)
    for _ in range(2):
        run(*command)
        assert collect_sorted(
            SavedTable(spark, f"{tmp_path}/out/genre_report").read()
        ) == [
            (None, 1, 5.0, 0, None),
            ("4.5::5", 0, None, 1, 5.0),
            ("War", 2, 1.0, 2, 3.0),
        ]


def test_calibration_adds_prediction_intervals_until_model_is_retrained(
    spark, odd_folder, tmp_path
):
    model_path = tmp_path / "model"
    probe_path = f"{odd_folder}/probe_ratings.parquet"
    run("train-self-tuned", odd_folder, model_path)
    run("calibrate", odd_folder, model_path, probe_path, "--coverage", "0.8")
    run("--save", tmp_path / "out", "score", odd_folder, model_path, probe_path)
    scored_pdf = pq.read_table(tmp_path / "out").to_pandas().dropna()
    assert scored_pdf.rating.between(
        scored_pdf.low, scored_pdf.high
    ).mean() == pytest.approx(0.8, abs=0.02)
    run("train", odd_folder, model_path)
    assert Calibration.load(spark, str(model_path)) is None


def test_deliveries_update_counts_and_retrain_serving_model(spark, inbox, tmp_path):
    tables_dir = odd_tables.write(tmp_path, odd_tables.make_sparse_tables())
    for attempt in ("first", "again"):
        run(
            "--save",
            tmp_path / attempt,
            "count-deliveries",
            tables_dir,
            inbox,
            tmp_path / "counts",
        )
        totals = (
            spark.read.parquet(f"{tmp_path}/{attempt}")
            .where("movie_id IS NULL")
            .first()
        )
        assert (totals.n_after, totals.users_after) == (52, totals.users_before + 1)
    run("retrain", tables_dir, inbox, inbox, tmp_path / "registry")
    probe_path = f"{tables_dir}/probe_ratings.parquet"
    run(
        "--save",
        tmp_path / "scored",
        "score-serving",
        tmp_path / "registry",
        probe_path,
    )
    assert 0 < pq.read_table(tmp_path / "scored")["prediction"].null_count < 25
