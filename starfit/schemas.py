"""Input table schemas and the column groups shared by operators."""

USER_MOVIE_KEY = ("user_id", "movie_id")
RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")

RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT"
PROBE_RATINGS_SCHEMA = f"probe_id BIGINT, {RATINGS_SCHEMA}"
MOVIES_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
LINES_SCHEMA = "line_id BIGINT, file_name STRING, raw_line STRING"
ARCHIVES_SCHEMA = "archive_id BIGINT, file_name STRING, zip_bytes BINARY"
TITLE_CANDIDATES_SCHEMA = "candidate_id BIGINT, label STRING, fragment STRING"

TABLE_SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "probe_ratings": PROBE_RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "rating_archives": ARCHIVES_SCHEMA,
    "title_candidates": TITLE_CANDIDATES_SCHEMA,
}
