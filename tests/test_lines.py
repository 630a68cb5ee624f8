import gzip

import pytest

from starfit.sources import lines
from starfit.streaming.sources import warn_about_pending_files
from tests.odd_tables import BROKEN_RATING_LINES
from tests.support import create_df, sort_rows, settings, collect_sorted


def create_raw_lines_df(spark, raw_lines):
    return create_df(spark, [(line,) for line in raw_lines], "raw_line STRING")


def test_each_line_is_parsed_or_rejected_with_first_error(spark):
    valid_lines = [" 007 :: 2::3.50 ::0 ", f"{10**18 - 1}::2::10::9999999999"]
    raw_df = create_raw_lines_df(
        spark, valid_lines + [line for line, _ in BROKEN_RATING_LINES]
    )
    assert collect_sorted(lines.parse_rating_lines(raw_df)) == [
        (7, 2, 3.5, 0),
        (10**18 - 1, 2, 10.0, 9_999_999_999),
    ]
    assert collect_sorted(lines.get_rejected_rating_lines(raw_df)) == sort_rows(
        BROKEN_RATING_LINES
    )


def test_movie_parser_treats_quotes_and_backslashes_as_literals(spark, tmp_path):
    # Synthetic movie lines, some intentionally malformed.
    (tmp_path / "movies.dat").write_bytes(
        '1::"Été\\::Drama\r\n\nx::y::z\n 2 ::A\rB'.encode()
    )
    assert collect_sorted(
        lines.parse_movie_lines(lines.read_lines(spark, str(tmp_path)))
    ) == [
        ("movies.dat", 1, '"Été\\', "Drama"),
        ("movies.dat", 2, "A\rB", ""),
    ]


def test_line_ids_follow_file_and_line_order_across_input_splits(spark, tmp_path):
    line_counts = {"a.dat": 3, "b.dat": 900, "c.dat": 0, "d.dat": 40}
    for name, count in line_counts.items():
        (tmp_path / name).write_text("".join(f"line {i}\n" for i in range(count)))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 1000,
        "spark.sql.files.openCostInBytes": 10,
    }
    with settings(spark, small_split_conf):
        numbered_lines = collect_sorted(lines.read_numbered_lines(spark, str(tmp_path)))
    expected = [
        (name, f"line {i}") for name, count in line_counts.items() for i in range(count)
    ]
    assert numbered_lines == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]


def test_reads_hidden_files_and_subdirectories_in_path_order(spark, tmp_path, address):
    names = [
        ".a.dat",
        "B.dat",
        "_b.dat",
        "_c/d.dat",
        "_k=v/e.dat",
        "f/_g.dat",
        "f/h é+.dat",
    ]
    input_dir = tmp_path / "in é+1"
    for name in names:
        (input_dir / name).parent.mkdir(exist_ok=True)
        (input_dir / name).write_text(f"{name}\r\n\nlast")
    expected = [
        (name.split("/")[-1], line) for name in names for line in (name, "", "last")
    ]
    assert collect_sorted(lines.read_lines(spark, address(input_dir))) == sorted(
        expected
    )
    numbered_lines = collect_sorted(
        lines.read_numbered_lines(spark, address(input_dir))
    )
    assert numbered_lines == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]
    with pytest.warns(UserWarning, match="4 files .* like .a.dat"):
        warn_about_pending_files(spark, address(input_dir))


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ("*.dat", ["_b.dat", "a.dat"]),
        ("day=*/*.dat", ["day=1/d.dat", "day=2/.e.dat"]),
        ("{a.dat,day=1}", ["a.dat", "day=1/d.dat"]),
        ("_*", ["_b.dat"]),
        ("[old]", ["[old]/f.dat"]),
    ],
)
def test_glob_reads_matching_paths_recursively(
    spark, tmp_path, address, pattern, expected
):
    names = [
        "a.dat",
        "_b.dat",
        "c.txt",
        "_SUCCESS",
        "day=1/d.dat",
        "day=2/.e.dat",
        "[old]/f.dat",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    lines_df = lines.read_lines(spark, address(tmp_path / pattern))
    assert sorted(row.raw_line for row in lines_df.collect()) == expected


def test_empty_directory_returns_no_lines_and_missing_path_raises(
    spark, tmp_path, address
):
    assert lines.read_lines(spark, address(tmp_path)).isEmpty()
    for missing_path in ("elsewhere", "*.dat"):
        with pytest.raises(FileNotFoundError):
            lines.read_lines(spark, address(tmp_path / missing_path))


def test_files_with_special_names_are_split_and_decompressed(spark, tmp_path, address):
    data = "".join(f"line {i}\n" for i in range(400)).encode()
    contents = {"10:30 {e\u0301}*.dat": data, "_packed.dat.gz": gzip.compress(data)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        assert lines.read_lines(spark, address(tmp_path)).rdd.getNumPartitions() > 3
        numbered_lines = collect_sorted(
            lines.read_numbered_lines(spark, address(tmp_path))
        )
    expected = [(name, f"line {i}") for name in contents for i in range(400)]
    assert numbered_lines == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]


def test_read_lines_uses_session_scoped_filesystem_config(spark, tmp_path):
    (tmp_path / "a.dat").write_text("1")
    (tmp_path / "_b.dat").write_text("2")
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.private.link./inbox", tmp_path.as_uri())
    lines_df = lines.read_lines(session, "viewfs://private/inbox")
    assert collect_sorted(lines_df) == [("_b.dat", "2"), ("a.dat", "1")]


def test_tab_separated_lines_round_trip_through_text_files(spark, tmp_path):
    converted_df = lines.to_tab_separated(
        create_raw_lines_df(spark, ['1:::"é" ::', "", None])
    )
    lines.write_lines(converted_df, "tab_line", str(tmp_path / "out"))
    reloaded_df = lines.read_lines(spark, str(tmp_path / "out")).select("raw_line")
    assert collect_sorted(reloaded_df) == [("",), ('1\t:"é" \t',)]
