"""Small test tables covering edge cases. All titles, IDs and malformed lines are synthetic.

One hot user and one hot movie each have over a third of the ratings; one row is repeated 600 times.
"""

from __future__ import annotations

import io
import random
import zipfile
from pathlib import Path

import pyarrow.parquet as pq

from starfit import schemas
from tests.support import create_arrow_table

BIG_ID = 2**53 + 1
HOT_USER, HOT_MOVIE = 7, 7
GENRES = [
    "Drama",
    "Comedy|Drama",
    "Drama|Comedy",
    None,
    "",
    "Dark Comedy|Thriller|",
    "Romance|Romance| Drama",
    "Melodrama|drama",
    "\U0001f3ac|Ａ",
]
TITLES = [
    "Lanterns of Quorvale (1987)",
    "Quorvale Again (1999) ",
    '"Quiet" Hour, The (2003)',
    "Été (1995) Redux",
    "Mr. Ox (1950) (2010)",
    "Mrs Ox Ox (１999)",
    "",
    None,
]
BROKEN_RATING_LINES = [
    (None, "blank"),
    ("", "blank"),
    ("   ", "blank"),
    ("\t", "field_count"),
    ("1::2::3", "field_count"),
    ("1::2::3::4::", "field_count"),
    ("1,2,3,4", "field_count"),
    ("user::movie::rating::time", "user_id"),
    ("-1::2::3::4", "user_id"),
    ('"1::2::3::4', "user_id"),
    ("1" * 19 + "::2::3::4", "user_id"),
    ("1:::2::3::4", "movie_id"),
    ("1::2.0::3::4", "movie_id"),
    ("1::2::::4", "rating"),
    ("1::2::NaN::4", "rating"),
    ("1::2::3.::4", "rating"),
    ("1::2::100::4", "rating"),
    ("1::2::４::4", "rating"),
    ("1::2::3::12345678901", "rated_at"),
    ("1::2::3::4\t", "rated_at"),
    ("1::2::3::4\n", "rated_at"),
]


def build_zip_archive(
    members: dict[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def generate_rating_rows(
    count: int, seed: int, n_users: int = 900, n_movies: int = 260
) -> list[tuple]:
    """Generate non-null rating rows with movie and user effects and a long tail of rare IDs."""
    rng = random.Random(seed)

    def sample_id(hot_id: int, n_ids: int) -> int:
        sampled_id = hot_id if rng.random() < 0.36 else int(n_ids * rng.random() ** 2)
        return (
            rng.choice([BIG_ID, BIG_ID + 1, -sampled_id])
            if rng.random() < 0.01
            else sampled_id
        )

    def generate_row() -> tuple:
        user = sample_id(HOT_USER, n_users)
        movie = sample_id(HOT_MOVIE, n_movies)
        half_stars = min(10, max(1, round(rng.gauss(3 + movie % 5 + user % 4, 2))))
        rating = (
            rng.choice([-1.0, 0.0, 3.25, 10.0])
            if rng.random() < 0.003
            else half_stars / 2
        )
        rated_at = rng.randrange(1_420_000_000, 1_580_000_000)
        if rng.random() < 0.002:
            rated_at = rng.choice([0, 9_999_999_999])
        return user, movie, rating, rated_at

    return [generate_row() for _ in range(count)]


def _with_nulls(rows: list[tuple]) -> list[tuple]:
    return [(*row[: i % 4], None, *row[i % 4 + 1 :]) for i, row in enumerate(rows)] + [
        (None,) * 4
    ]


def format_rating_lines(rows: list[tuple]) -> list[str]:
    return ["::".join(map(str, row)) for row in rows]


def _build_archives() -> list[bytes | None]:
    def build_ratings_text(seed: int, line_ending: str) -> str:
        valid_lines = format_rating_lines(
            generate_rating_rows(700, seed, n_users=60, n_movies=30)
        )
        return line_ending.join([*valid_lines, "", "1::2::x::4", " 1 ::2::3::04"])

    movies_text = (
        "7::First::Drama\n7::Second::Comedy\n\n2::Été::A::B\nx::Bad::Drama\n3\n"
    )
    full_archive = build_zip_archive(
        {
            "export/ratings.dat": build_ratings_text(1, "\n"),
            "export/movies.dat": movies_text,
        }
    )
    crlf_members = {
        "export/ratings.dat": build_ratings_text(2, "\r\n") + "\r\n",
        "export/movies.dat": "7::Other::Noir\r\n",
    }
    return [
        full_archive,
        build_zip_archive(
            {**crlf_members, "backup/export/ratings.dat": "9::9::1::9"},
            zipfile.ZIP_STORED,
        ),
        full_archive,
        build_zip_archive({"export/ratings.dat": build_ratings_text(3, "\n")}),
        build_zip_archive({"export/movies.dat": "\n\n1::Lone\rReturn\r"}),
        build_zip_archive({"export/ratings.dat": "", "export/movies.dat": ""}),
        build_zip_archive({}),
        full_archive[: len(full_archive) // 2],
        b"not an archive",
        b"not an archive",
        None,
        None,
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    clean = generate_rating_rows(33_000, seed=1)
    conflicting = [
        (user, movie, 5.5 - rating, rated_at)
        for user, movie, rating, rated_at in clean[:200]
    ]
    disconnected = [
        (5000 + i, 5000 + (i + 1) // 2 * 2 + i // 6, 3.0, 10**9) for i in range(18)
    ]
    ratings = (
        clean
        + conflicting
        + disconnected
        + clean[:300]
        + clean[:1] * 600
        + _with_nulls(clean[:60])
    )
    probe = (
        generate_rating_rows(3000, 2, 1000, 280)
        + clean[:30] * 2
        + _with_nulls(clean[50:70])
    )
    movie_ids = [*range(240), 999, BIG_ID]
    movies = [(i, TITLES[i % len(TITLES)], GENRES[i % len(GENRES)]) for i in movie_ids]
    stale = [(*row[:3], max(0, row[3] - 1)) for row in clean[:40]]
    rating_lines = format_rating_lines(
        generate_rating_rows(400, 3) + stale + clean[40:80]
    )
    rating_lines += [" 01 :: 2::3.50 ::4 "] * 2 + [
        line for line, _ in BROKEN_RATING_LINES
    ]
    movie_lines = format_rating_lines(movies[:3]) + [
        "1::A: B::x::y",
        ' 500 ::"Open::Drama',
        "500::Late",
    ]
    movie_lines += [
        "3::",
        "6",
        "7::::Melodrama|drama",
        "4:::Colon::\tTab\\",
        "m1::A::B",
        "",
        None,
    ]
    title_fragments = [
        "Quorvale",
        "Mr. Ox",
        " Ox",
        "(19",
        "Été",
        "é",
        "",
        "High Tide",
        "Quorvale",
    ]
    return {
        "ratings": ratings,
        "probe_ratings": [(3 * i, *row) for i, row in enumerate(probe)],
        "movies": movies,
        "rating_lines": [
            (i, f"part-{i % 3}", line) for i, line in enumerate(rating_lines)
        ],
        "movie_lines": [(i, "catalogue", line) for i, line in enumerate(movie_lines)],
        "rating_archives": [
            (10 + i, f"club-{i:02d}.zip", b) for i, b in enumerate(_build_archives())
        ],
        "title_candidates": [
            (9 - i, f"title {i}", text) for i, text in enumerate(title_fragments)
        ],
    }


def make_sparse_tables() -> dict[str, list[tuple]]:
    """Build tables with few ratings, all on two weekdays, so many scored rows fall in unseen groups."""
    day = 86_400
    ratings = [
        (user, movie, rating, rated_at // (7 * day) * 7 * day + rated_at % (2 * day))
        for user, movie, rating, rated_at in generate_rating_rows(
            50, seed=4, n_users=8, n_movies=12
        )
    ]
    probe = [
        (i, *row)
        for i, row in enumerate(
            generate_rating_rows(25, seed=5, n_users=12, n_movies=16)
        )
    ]
    return {**make_edge_case_tables(), "ratings": ratings, "probe_ratings": probe}


def write(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table to Parquet; tables missing from ``rows_by_table`` are written empty."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
