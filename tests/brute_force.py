"""Plain Python reference implementations used to verify the distributed code."""

from __future__ import annotations

import hashlib
import io
import math
import re
import zipfile
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd

from starfit.schemas import RATING_COLUMNS

RATING_LINE_PATTERN = re.compile(
    r" *([0-9]{1,18}) *:: *([0-9]{1,18}) *:: *([0-9]{1,2}(?:\.[0-9]+)?) *:: *([0-9]{1,10}) *"
)


def members(content: bytes | None) -> dict[str, list[str]] | None:
    """Return the lines of each ZIP archive member, or None if the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None
    member_lines = {
        name: re.split("\r?\n", archive.read(name).decode())
        for name in archive.namelist()
    }
    return {
        name: lines[:-1] if lines[-1] == "" else lines
        for name, lines in member_lines.items()
    }


def parse_ratings(lines: list[str]) -> list[tuple]:
    matches = filter(None, map(RATING_LINE_PATTERN.fullmatch, lines))
    return [(int(m[1]), int(m[2]), float(m[3]), int(m[4])) for m in matches]


def parse_archived_ratings(archives: list[tuple]) -> list[tuple]:
    """Return each rating's four fields, followed by its archive ID, movie title and genres."""
    rows = []
    for archive_id, _, content in archives:
        member_lines = members(content) or {}
        movies_by_id = {}
        for line in member_lines.get("export/movies.dat", []):
            movie_id, title, genres = [*line.split("::", 2), "", ""][:3]
            if re.fullmatch(" *[0-9]{1,18} *", movie_id):
                movies_by_id.setdefault(int(movie_id), (title, genres))
        for rating in parse_ratings(member_lines.get("export/ratings.dat", [])):
            rows.append(
                (*rating, archive_id, *movies_by_id.get(rating[1], (None, None)))
            )
    return rows


def group_by_stratum(rows: list[tuple]) -> dict[int, list[tuple]]:
    ratings = [row[2] for row in rows]
    boundaries = {
        q for q in np.quantile(ratings, [0.25, 0.5, 0.75]).tolist() if q > min(ratings)
    }
    strata = defaultdict(list)
    for row in rows:
        strata[sum(boundary < row[2] for boundary in boundaries)].append(row)
    return strata


def draw(
    rows: list[tuple], fraction: Fraction, salt: str
) -> tuple[list[tuple], list[tuple]]:
    """Draw a deterministic stratified sample and return the (remaining, sampled) rows."""

    def sort_key(row: tuple) -> tuple:
        row_hash = hashlib.md5(
            f"{salt}:{row[0]}:{row[1]}:{row[3]}".encode()
        ).hexdigest()
        return row_hash, row[2], row[4:5]

    remaining, sampled = [], []
    for stratum in group_by_stratum(rows).values():
        stratum.sort(key=sort_key)
        sample_size = math.ceil(len(stratum) * fraction)
        sampled += stratum[:sample_size]
        remaining += stratum[sample_size:]
    return remaining, sampled


def split_holdout(
    rows: list[tuple], fraction: Fraction, salt: str
) -> tuple[list[tuple], list[tuple]]:
    """Split into (train, holdout) with ``draw``, moving cold-start users and movies to train."""
    train, sampled = draw(rows, fraction, salt)
    users = {row[0] for row in train}
    movies = {row[1] for row in train}
    holdout = []
    for row in sampled:
        (holdout if row[0] in users and row[1] in movies else train).append(row)
    return train, holdout


def residuals(rows: list[tuple], penalty: float = 4) -> pd.DataFrame:
    """Drop rows with nulls and compute residuals net of the mean and the movie and user effects."""
    ratings = pd.DataFrame(
        [row for row in rows if None not in row], columns=RATING_COLUMNS
    )
    ratings["residual"] = ratings.rating - ratings.rating.mean()
    for key in ("movie_id", "user_id"):
        groups = ratings.groupby(key).residual
        ratings["residual"] -= groups.transform("sum") / (
            groups.transform("size") + penalty
        )
    return ratings


def summarize_connected_components(rows: list[tuple]) -> list[tuple]:
    """Return each connected component's minimum user ID and its user, movie and rating counts."""
    neighbours = defaultdict(list)
    for user, movie, *_ in rows:
        neighbours["user", user].append(("movie", movie))
        neighbours["movie", movie].append(("user", user))
    summaries, unvisited = [], set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(neighbours[node])
            unvisited -= discovered
            component += discovered
        users = [node for node in component if node[0] == "user"]
        n_ratings = sum(len(neighbours[user]) for user in users)
        summaries.append(
            (min(users)[1], len(users), len(component) - len(users), n_ratings)
        )
    return sorted(summaries)
