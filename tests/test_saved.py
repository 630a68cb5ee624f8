from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from starfit import schemas
from starfit.models.additive import fit
from starfit.models.effects import movie_and_user_effects, regularized
from starfit.plans import merge
from starfit.plans.prepare import SavedSets
from starfit.plans.refresh import apply_batch
from starfit.sources import scratch
from starfit.sources.saved import KeyedTable, SavedTable
from starfit.sources.tables import read_table
from starfit.sources.versions import VersionedFolder
from tests.odd_tables import generate_rating_rows
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    get_final_plan,
    create_df,
    settings,
    stop_before_publishing,
    traffic,
    collect_sorted,
)

ENTRY_SCHEMA = "key BIGINT, value STRING"


def test_replace_does_not_affect_readers_of_previous_version(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path))
    table.replace(create_df(spark, [(1, None), (1, "")], ENTRY_SCHEMA))
    previous_df = table.read()
    table.replace(create_df(spark, [(2, " é ")], ENTRY_SCHEMA))
    assert collect_sorted(table.read()) == [(2, " é ")]
    assert collect_sorted(previous_df) == [(1, None), (1, "")]
    assert table.superseded() == [f"{tmp_path}/v0000000001"]


def test_failed_write_is_not_visible(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        table.replace(spark.range(8).select((1 / (col("id") - 7)).alias("id")))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_batch_append_is_idempotent_even_after_compaction(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 2):
        table.append(create_df(spark, [(batch_id, "a")], ENTRY_SCHEMA), batch_id)
    assert collect_sorted(table.read()) == [(0, "a"), (1, "a"), (2, "a")]
    table.compact()
    table.append(create_df(spark, [(2, "a")], ENTRY_SCHEMA), 2)
    assert collect_sorted(table.read()) == [(0, "a"), (1, "a"), (2, "a")]


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for rows in (
        [(1, "a"), (2, "a"), (3, "a")],
        [(2, "z"), (3, "z")],
        [(3, None), (4, "c")],
    ):
        table.upsert(create_df(spark, rows, ENTRY_SCHEMA))
    expected = [(1, "a"), (2, "z"), (3, None), (4, "c")]
    assert collect_sorted(table.read()) == expected
    table.compact()
    assert collect_sorted(table.read()) == expected
    assert "Join" not in get_final_plan(table.read())


def test_reading_one_split_skips_other_partitions(spark, tmp_path):
    df = create_df(
        spark, [(1, "working"), (2, "validation")], "key BIGINT, split STRING"
    )
    splits = SavedSets(spark, str(tmp_path)).save(df)
    for file in tmp_path.glob("**/split=working/*.parquet"):
        file.write_bytes(b"ruined on purpose")
    assert collect_sorted(splits.read_set("validation")) == [(2,)]


def test_merge_is_retryable_after_crash_and_idempotent(spark, tmp_path):
    table = merge.create_ratings_table(
        create_df(spark, [(1, 1, 2.0, 5), (1, 2, 2.0, 5)]), str(tmp_path)
    )
    raw_lines = ["1::1::5::4", "1::2::2.5::5", "2::1::1::1"]
    batch_df = create_df(
        spark,
        [(i, "a", line) for i, line in enumerate(raw_lines)],
        schemas.LINES_SCHEMA,
    )
    with stop_before_publishing(), pytest.raises(SimulatedCrash):
        merge.merge_rating_lines(table, batch_df)
    assert collect_sorted(table.read()) == [(1, 1, 2.0, 5), (1, 2, 2.0, 5)]

    for expected_changes in (
        [(1, 2, 2.5, 5, "updated"), (2, 1, 1.0, 1, "inserted")],
        [],
    ):
        assert (
            collect_sorted(merge.merge_rating_lines(table, batch_df))
            == expected_changes
        )
        assert collect_sorted(table.read()) == [
            (1, 1, 2.0, 5),
            (1, 2, 2.5, 5),
            (2, 1, 1.0, 1),
        ]


def test_incremental_refresh_matches_full_fit_after_crashes_and_replays(
    spark, tmp_path
):
    first_batch = generate_rating_rows(300, seed=1)
    second_batch = generate_rating_rows(200, seed=2)
    model_dir = str(tmp_path)
    apply_batch(spark, model_dir, "first", create_df(spark, first_batch))
    with stop_before_publishing(), pytest.raises(SimulatedCrash):
        apply_batch(spark, model_dir, "second", create_df(spark, second_batch))
    for name, rows in [
        ("second", second_batch),
        ("second", second_batch),
        ("third", first_batch),
        ("first", first_batch),
    ]:
        model = apply_batch(spark, model_dir, name, create_df(spark, rows))
    expected_model = fit(
        create_df(spark, first_batch + second_batch + first_batch),
        movie_and_user_effects(),
    )
    for kind in ("movie", "user"):
        assert_same_rows(
            model.table(kind).toArrow(), expected_model.table(kind).toArrow()
        )


def test_incremental_refresh_preserves_penalty(spark, tmp_path):
    first_batch = generate_rating_rows(300, seed=1)
    second_batch = generate_rating_rows(200, seed=2)
    apply_batch(spark, str(tmp_path), "first", create_df(spark, first_batch), penalty=9)
    model = apply_batch(spark, str(tmp_path), "second", create_df(spark, second_batch))
    expected_model = fit(
        create_df(spark, first_batch + second_batch), movie_and_user_effects(9)
    )
    assert_same_rows(
        model.table("user").toArrow(), expected_model.table("user").toArrow()
    )


def test_saved_table_is_never_silently_read_as_empty(spark, tmp_path):
    path = f"{tmp_path}/job/table"
    table = KeyedTable(spark, path, ["key"])
    with stop_before_publishing(), pytest.raises(SimulatedCrash):
        table.upsert(create_df(spark, [(9, "lost")], ENTRY_SCHEMA))
    with pytest.raises(FileNotFoundError):
        read_table(spark, path, ENTRY_SCHEMA)
    for rows in ([(1, "a"), (2, "a")], [(2, "b")]):
        table.upsert(create_df(spark, rows, ENTRY_SCHEMA))
    assert collect_sorted(read_table(spark, path, ENTRY_SCHEMA)) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError, match="subfolders"):
        read_table(spark, f"{tmp_path}/job", ENTRY_SCHEMA)


@pytest.mark.parametrize("rule, n", [({}, 5), ({"order": ["value"], "sums": ["n"]}, 6)])
def test_read_after_small_upsert_does_not_shuffle_table(spark, tmp_path, rule, n):
    table = KeyedTable(spark, str(tmp_path), ["id"], **rule)
    table.upsert(spark.range(20_000).selectExpr("id", "1 AS value", "1L AS n"))
    table.upsert(spark.range(3).selectExpr("id", "2 AS value", "5L AS n"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), traffic(
        spark
    ) as metrics:
        rows = collect_sorted(table.read())
    assert rows[2:4] == [(2, 2, n), (3, 1, 1)] and len(rows) == 20_000
    assert metrics["shuffleWriteRecords"] < 50


def test_merge_too_large_to_broadcast_is_compacted(no_broadcast, tmp_path):
    table = merge.create_ratings_table(
        create_df(no_broadcast, [(1, 1, 2.0, 5)]), str(tmp_path)
    )
    merge.merge_rating_lines(
        table, create_df(no_broadcast, [(1, "a", "2::1::1::1")], schemas.LINES_SCHEMA)
    )
    assert table.read().count() == 2 and "Join" not in get_final_plan(table.read())


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_column_names_with_dots_and_backticks_round_trip(spark, tmp_path):
    df = spark.range(1).select(col("id").alias("a.b"), lit(2).alias("c`d"))
    reloaded_df = (
        VersionedFolder(spark, str(tmp_path)).publish({"rows": df}).read("rows")
    )
    assert reloaded_df.first().asDict() == {"a.b": 0, "c`d": 2}
