"""Synthetic ratings with a few popular movies and a long tail that makes the per-movie table large."""

from pyspark.sql import DataFrame, SparkSession

from starfit.operators.lookup import BROADCAST_BYTES_KEY

N_RATINGS = 60_000


def make_long_tail_ratings(
    spark: SparkSession, broadcast_bytes: int | None = None
) -> DataFrame:
    """Generate skewed ratings: 5% are for rare movies and about 25% come from a single user."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    if broadcast_bytes is not None:
        session.conf.set(BROADCAST_BYTES_KEY, str(broadcast_bytes))
    return session.range(N_RATINGS, numPartitions=4).selectExpr(
        "if(hash(id, 1) % 4 = 0, -1, pmod(xxhash64(id), 500)) user_id",
        "if(id % 20 = 0, 100 + id div 25, pmod(hash(id, 2), 10)) movie_id",
        "pmod(hash(id, 3), 10) / 2 rating",
        "id * 2999 + id div 7 rated_at",
    )
