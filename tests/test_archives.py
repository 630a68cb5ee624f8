import random
import zipfile
from collections import Counter
from fractions import Fraction
from unittest.mock import Mock

import duckdb
import pyarrow as pa
import pytest
from py4j.protocol import Py4JError

from starfit import schemas
from starfit.kernels import unzip
from starfit.kernels.unzip import BLOCK_BYTES
from starfit.plans.prepare import SavedSets, run_archive_folder_study, run_archive_study
from starfit.queries import loading
from starfit.queries.shared_sql import CALENDAR_COLUMNS
from starfit.queries.tuning_sql import STUDY
from starfit.sources import archives, files
from starfit.sources.tables import Tables
from tests import brute_force
from tests.odd_tables import build_zip_archive
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    get_data_folder,
    create_df,
    sort_rows,
    settings,
    collect_sorted,
)

RATINGS, MOVIES = archives.EXPORT_MEMBERS


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else get_data_folder("sf0.01")


def read_archive_rows(spark, folder):
    return collect_sorted(Tables(spark, folder).read("rating_archives"))


def test_member_lines_match_brute_force(spark, folder):
    expected = [
        (archive_id, member, line_no, line)
        for archive_id, _, content in read_archive_rows(spark, folder)
        for member, lines in (brute_force.members(content) or {}).items()
        if member in archives.EXPORT_MEMBERS
        for line_no, line in enumerate(lines, start=1)
    ]
    assert collect_sorted(loading.scan_zip_member(spark, folder)) == sorted(expected)


def test_audit_matches_brute_force(spark, folder):
    expected, first_id_by_content = [], {}
    for archive_id, name, content in read_archive_rows(spark, folder):
        members = brute_force.members(content)
        if members is None or RATINGS not in members:
            audit_fields = "unreadable" if members is None else "no_ratings", None, None
        else:
            n_valid = len(brute_force.parse_ratings(members[RATINGS]))
            audit_fields = (
                "ok" if MOVIES in members else "no_movies",
                len(members[RATINGS]),
                n_valid,
            )
        expected.append(
            (archive_id, name, *audit_fields, first_id_by_content.get(content))
        )
        if content is not None:
            first_id_by_content.setdefault(content, archive_id)
    assert collect_sorted(loading.archive_audit(spark, folder)) == expected


def test_prepared_splits_match_brute_force(spark, folder):
    rows = brute_force.parse_archived_ratings(read_archive_rows(spark, folder))
    splits = zip(
        ("working", "validation"),
        brute_force.split_holdout(rows, Fraction(1, 10), "1:outer"),
    )
    expected = [
        (row[4], *row[:4], *row[5:], name)
        for name, split_rows in splits
        for row in split_rows
    ]
    assert collect_sorted(loading.prepare_datasets(spark, folder)) == sort_rows(
        expected
    )


def test_large_member_is_split_on_line_boundaries_with_consecutive_line_numbers(spark):
    lines = [f"é{i}" * (i % 40) for i in range(9000)] + [
        "x" * 2 * BLOCK_BYTES,
        "",
        "last",
    ]
    archives_df = create_df(
        spark,
        [(1, "big.zip", build_zip_archive({RATINGS: "\r\n".join(lines)}))],
        schemas.ARCHIVES_SCHEMA,
    )
    lines_df = archives.member_lines(archives_df).select("line_no", "raw_line")
    assert collect_sorted(lines_df) == list(enumerate(lines, start=1))


def test_member_with_checksum_mismatch_yields_no_rows(spark):
    # Build an uncompressed archive, then deliberately corrupt its last line.
    valid_zip = build_zip_archive(
        {RATINGS: "1::2::3::4\n" * BLOCK_BYTES + "5::6::1::8"}, compression=0
    )
    archives_df = create_df(
        spark,
        [(1, "a.zip", valid_zip.replace(b"5::6", b"5::7"))],
        schemas.ARCHIVES_SCHEMA,
    )
    assert archives.member_lines(archives_df).count() == 0
    assert archives.audit_archives(archives_df).first().status == "unreadable"


@pytest.mark.parametrize("held_bytes", [0, unzip.HELD_BYTES])
def test_member_checksums_are_verified_regardless_of_buffer_size(
    monkeypatch, held_bytes
):
    monkeypatch.setattr(unzip, "HELD_BYTES", held_bytes)
    valid_zip = build_zip_archive(
        {RATINGS: "1::2::3::4", MOVIES: "2::A::B"}, compression=0
    )
    # Deliberately corrupt each member in turn.
    contents = [
        valid_zip,
        valid_zip.replace(b"3::4", b"3::5"),
        valid_zip.replace(b"A::B", b"A::C"),
    ]
    batch = pa.record_batch({"archive_id": [1, 2, 3], "zip_bytes": contents})
    [blocks] = unzip.inflate([batch], [RATINGS], checked=[MOVIES])
    assert blocks["archive_id"].to_pylist() == [1, 1, 1]
    assert blocks["text"].to_pylist() == [None, None, "1::2::3::4"]


def test_storage_error_is_not_treated_as_corrupt_archive():
    stream = Mock(readNBytes=Mock(side_effect=Py4JError("connection reset")))
    with pytest.raises(Py4JError):
        unzip.locate_members(files.HadoopFile(stream, 1000), [RATINGS])


def test_audits_files_regardless_of_name_size_or_depth(spark, tmp_path, address):
    inbox = tmp_path / "in é+1"
    (inbox / "_later").mkdir(parents=True)
    assert archives.read_archive_folder(spark, address(inbox)).isEmpty()
    valid_zip = build_zip_archive(
        {RATINGS: "1::2::3::4\n" * 5000, MOVIES: ""}, compression=0
    )
    contents = {
        "a b+é#1%20.zip": valid_zip,
        "_b.zip": valid_zip,
        "_later/.c.zip": build_zip_archive({}),
    }
    contents |= {
        "empty.zip": b"",
        "huge.bin": b"",
        "_SUCCESS": b"",
        ".empty.zip.crc": b"crc",
    }
    for name, content in contents.items():
        (inbox / name).write_bytes(content)
    with open(inbox / "huge.bin", "wb") as sparse_file:
        sparse_file.truncate(2**31 + 1)
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": 100}):
        archives_df = archives.read_archive_folder(spark, address(inbox))
        assert collect_sorted(archives.audit_archives(archives_df)) == [
            (1, "_b.zip", "ok", 5000, 5000, None),
            (2, ".c.zip", "no_ratings", None, None, None),
            (3, "a b+é#1%20.zip", "ok", 5000, 5000, 1),
            (4, "empty.zip", "unreadable", None, None, None),
            (5, "huge.bin", "unreadable", None, None, None),
        ]
        assert archives.member_lines(archives_df).count() == 10_000
    single_file_df = archives.read_archive_folder(spark, address(inbox / "_b.zip"))
    assert archives.archived_ratings(single_file_df).count() == 5000
    glob_df = archives.read_archive_folder(spark, address(inbox / "*.zip"))
    counts_df = archives.archived_ratings(glob_df).groupBy("archive_id").count()
    assert collect_sorted(counts_df) == [(1, 5000), (2, 5000)]


def test_chunked_reads_match_whole_file_reads(spark, tmp_path, address):
    rng = random.Random(0)
    text = (
        "".join(f"{rng.getrandbits(50)}::{n}::3.5::7\r\n" for n in range(12_000))
        + "5::6::1::8"
    )
    members = {"other.txt": text[:9000], RATINGS: text, MOVIES: "2::A::B"}
    methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    contents = [build_zip_archive(members, compression=method) for method in methods]
    # Add a truncated copy and copies with a deliberately corrupted ratings or movies member.
    stored_zip = contents[0]
    contents += [
        stored_zip[:-30],
        stored_zip.replace(b"6::1::8", b"6::1::9"),
        stored_zip.replace(b":B", b":C"),
    ]
    contents += [
        stored_zip,
        build_zip_archive({**members, MOVIES: ""}, compression=0),
        build_zip_archive({MOVIES: text}),
    ]
    rows = [
        (archive_id, f"{archive_id:02}:00.zip", content)
        for archive_id, content in enumerate(contents, 1)
    ]
    for _, name, content in rows:
        (tmp_path / name).write_bytes(content)

    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": 50_000}):
        chunked_df = archives.read_archive_folder(spark, address(tmp_path))
        assert chunked_df.filter("zip_bytes IS NOT NULL").isEmpty()
        for transform in (
            archives.audit_archives,
            archives.member_lines,
            archives.archived_ratings,
        ):
            expected_df = transform(create_df(spark, rows, schemas.ARCHIVES_SCHEMA))
            assert_same_rows(transform(chunked_df).toArrow(), expected_df.toArrow())


def test_reads_only_requested_byte_ranges(spark, tmp_path, address):
    (tmp_path / "digits").write_bytes(b"0123456789")
    [file] = files.list_files(spark, address(tmp_path))
    ranges = [files.ByteRange(file.path, *span) for span in [(1, 5), (4, 0), (9, 1)]]
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": 3}):
        chunks = collect_sorted(files.read_byte_ranges(spark, ranges))
    assert chunks == [(0, 0, b"123"), (0, 3, b"45"), (2, 0, b"9")]


def test_answers_use_working_split_and_per_archive_movie_catalog(spark, odd_folder):
    rows = brute_force.parse_archived_ratings(read_archive_rows(spark, odd_folder))
    working, _ = brute_force.split_holdout(rows, Fraction(1, 10), "1:outer")
    actual = loading.archives_to_answers(spark, odd_folder).collect()

    def get_answers(question, key="item"):
        return {row[key]: row.answer for row in actual if row.question == question}

    users, movies, ratings, *_, genres = zip(*working)
    assert get_answers("shape") == {"rows": len(working), "columns": 6}
    assert get_answers("distinct") == {
        "users": len(set(users)),
        "movies": len(set(movies)),
    }
    assert get_answers("rating", "rating") == Counter(ratings)
    assert get_answers("genre") == Counter(genres) and {
        "Drama",
        "Noir",
        "",
        None,
    } <= set(genres)


def run_sql_on_archive_splits(archive_rows, query):
    """Run a DuckDB query on train, test and validation splits computed by brute force."""
    working, validation = brute_force.split_holdout(
        brute_force.parse_archived_ratings(archive_rows), Fraction(1, 10), "1:outer"
    )
    train, test = brute_force.split_holdout(working, Fraction(1, 5), "1:inner")
    schema = f"{schemas.RATINGS_SCHEMA}, archive_id BIGINT, title STRING, genres STRING"
    with duckdb.connect() as connection:
        for name, split_rows in {
            "train": train,
            "test": test,
            "validation": validation,
        }.items():
            connection.from_arrow(create_arrow_table(split_rows, schema)).project(
                f"*, {CALENDAR_COLUMNS}"
            ).create(name)
        return connection.sql(query).to_arrow_table()


def test_folder_study_ignores_partial_write_and_resumes_from_committed_splits(
    spark, odd_folder, tmp_path
):
    rows = read_archive_rows(spark, odd_folder)
    (tmp_path / "zips").mkdir()
    for _, name, content in rows:
        (tmp_path / "zips" / name).write_bytes(content or b"")
    output = tmp_path / "study"
    create_df(spark, [(1, 1, 5.0, 0)]).write.parquet(
        f"{output}/sets/v0000000001/rows/split=working"
    )
    assert not SavedSets(spark, f"{output}/sets").exists()

    expected = run_sql_on_archive_splits(rows, f"WITH {STUDY} FROM results")
    first_run_df = run_archive_folder_study(spark, str(tmp_path / "zips"), str(output))
    assert_same_rows(first_run_df.toArrow(), expected)
    resumed_df = run_archive_study(
        spark, lambda: pytest.fail("archives were read again"), str(output)
    )
    assert_same_rows(resumed_df.toArrow(), expected)
