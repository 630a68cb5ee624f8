"""Item-item cosine similarity between movies, computed on the residuals of the additive model.

Similarities are exact and use all users. Movies are split into blocks, and each task streams a
bounded shard of users into one fixed-size tile (a pair of blocks). Rating pairs are therefore never
shuffled, and even the most active user's products are distributed across all tiles. Blocks are
ordered by popularity, so most users appear in few tiles. Each tile's entries are counted before it
is sharded, so more ratings, or more users with fewer ratings each, increase the number of tasks
rather than their size.

For neighbour-based prediction, each query is sent with its user's ratings to a task that holds a
stripe (a range of rows) of the similarity matrix, and is evaluated entirely within that task.

Raw star ratings are shuffled because they compress far better than residuals. The tasks subtract
the effects afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    rint,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from starfit.functions.arrays import constant_array
from starfit.functions.numeric import RANKING_DECIMALS, clamp, double
from starfit.kernels.batches import Batches, groups
from starfit.kernels.neighbours import (
    COSINES,
    MOVIES,
    USERS,
    corrections,
    nearest,
    positive_cosines,
    tile_shares,
)
from starfit.models.additive import AdditiveModel
from starfit.models.matrix import cached_matrix
from starfit.operators.groups import SkewAwareGroups
from starfit.operators.lookup import Lookup
from starfit.operators.ranking import top_k_per_group, with_place
from starfit.operators.reshape import union_tables, union_with_label
from starfit.schemas import USER_MOVIE_KEY
from starfit.sources.scratch import checkpoint, materialize

MIN_RATERS = 50
ENTRIES_PER_SHARD = 10_000_000
# Each shard replicates its tile or stripe, so its capacity is at least this many entries per
# tile cell.
ENTRIES_PER_CELL = 4
# Approximate overhead of one (user, tile) row, expressed as a number of entries of the same size.
ENTRIES_PER_ROW = 16
# At this block size, a tile or a stripe takes 64 MiB.
MOVIES_PER_BLOCK = 2048
MIN_BLOCKS = 3
# Number of tasks used to aggregate the partial products of each tile task.
AGGREGATION_TASKS = 2
# Vector norms up to this value are floating-point noise and are treated as zero.
NORM_EPSILON = 1e-9
PARTIAL_PRODUCTS_SCHEMA = (
    "index BIGINT, start BIGINT, slots ARRAY<SMALLINT>, products ARRAY<DOUBLE>, "
    "counts ARRAY<BIGINT>"
)
NEAREST_NEIGHBOURS_SCHEMA = (
    "index BIGINT, other BIGINT, n_common BIGINT, similarity DOUBLE"
)
POSITIVE_COSINES_SCHEMA = "index BIGINT, others ARRAY<INT>, cosines ARRAY<DOUBLE>"
CORRECTIONS_SCHEMA = "user_id BIGINT, index INT, n_neighbours INT, correction DOUBLE"


def find_similar_movies(
    model: AdditiveModel,
    ratings: DataFrame,
    k: int,
    min_raters: int = MIN_RATERS,
    entries_per_shard: int = ENTRIES_PER_SHARD,
) -> DataFrame:
    """Return each movie's top ``k`` neighbours by positive cosine similarity of residuals.

    Only movies with at least ``min_raters`` raters are compared.
    """
    with _build_tiled_matrix(model, ratings, min_raters, entries_per_shard) as matrix:
        neighbours = matrix.by_movie(
            partial(nearest, k=k, decimals=RANKING_DECIMALS), NEAREST_NEIGHBOURS_SCHEMA
        )
        for key, id_col in (("index", "movie_id"), ("other", "other_movie_id")):
            ids = matrix.movies.rows.select("index", "movie_id").toDF(key, id_col)
            neighbours = (
                matrix.movies.derive(ids, key).without_skew().attach(neighbours)
            )
        neighbours = neighbours.withColumn("merit", _round_cosine(col("similarity")))
        top_k = top_k_per_group(
            neighbours, ["movie_id"], [desc("merit"), "other_movie_id"], k
        )
        result = top_k.select(
            "movie_id", "place", "other_movie_id", "n_common", "similarity"
        )
        return checkpoint(result)


def predict_from_neighbours(
    model: AdditiveModel,
    ratings: DataFrame,
    holdout: DataFrame,
    k: int = 20,
    damping: float = 0.1,
    min_raters: int = MIN_RATERS,
    entries_per_shard: int = ENTRIES_PER_SHARD,
) -> DataFrame:
    """Score the holdout set, adding ``n_neighbours``, ``baseline`` and ``prediction``.

    Rows with an unseen user or movie are dropped. A row's neighbours are the ``k`` movies rated by
    its user that are most similar to its movie. The similarity-weighted mean of the user's
    residuals on them corrects the additive ``baseline``; ``damping`` is added to the total weight.
    """
    kernel = partial(corrections, k=k, damping=damping, decimals=RANKING_DECIMALS)
    with _build_tiled_matrix(
        model, ratings, min_raters, entries_per_shard, holdout
    ) as matrix:
        correction_lookup = Lookup.of(
            matrix.from_stripes(kernel, CORRECTIONS_SCHEMA), "user_id", "index"
        )
    indexed = matrix.movies.select("index").attach(
        model.attach(holdout, known_only=True)
    )
    scored = correction_lookup.attach(indexed)
    return scored.fillna({"n_neighbours": 0, "correction": 0.0}).select(
        *holdout.columns,
        "n_neighbours",
        clamp(model.prediction()).alias("baseline"),
        clamp(model.prediction() + col("correction")).alias("prediction"),
    )


def _round_cosine(cosine: Column) -> Column:
    """Scale and round a cosine to remove floating-point noise, exactly as the kernels do."""
    return rint(cosine * 10.0**RANKING_DECIMALS)


def _block_id(size: int) -> Column:
    return expr(f"int(index div {size})").alias("block")


@dataclass(frozen=True)
class _TaskLayout:
    """Assignment of tasks to each ``part`` (a tile or a stripe), with one task per shard."""

    shards: Sequence[int]

    def of_user(self) -> Column:
        """Return the task id for a user's row, chosen by hash among the tasks of its ``part``."""
        first_task, n_shards = self._span()
        # The entries are partitioned by Spark's default hash, and xxhash64 is independent of it.
        return first_task + pmod(xxhash64("user_id"), n_shards).cast("int")

    def run(
        self,
        shared_by_kind: Mapping[int, DataFrame],
        users: DataFrame,
        work: Callable[[int, Batches], Batches],
        schema: str,
    ) -> DataFrame:
        """Run ``work`` in each task on its part's shared rows, ordered by kind, then its users."""

        def process_partition(batches: Batches) -> Batches:
            for part, part_batches in groups(batches, "part"):
                yield from work(part, part_batches)

        first_task, n_shards = self._span()
        task_ids = explode(sequence(first_task, first_task + n_shards - 1))
        replicated = {
            kind: df.withColumn("task", task_ids) for kind, df in shared_by_kind.items()
        }
        return (
            union_with_label("kind", replicated | {USERS: users})
            .repartitionById(sum(self.shards), "task")
            .sortWithinPartitions("part", "kind")
            .mapInArrow(process_partition, schema)
        )

    def _span(self) -> list[Column]:
        offsets = list(accumulate(self.shards, initial=0))
        return [
            get(constant_array(values, "int"), "part")
            for values in (offsets, self.shards)
        ]


@dataclass(frozen=True)
class _TiledMatrix:
    """Rating entries grouped by user, with a lookup of the movies to compare.

    Each movie has an ``index``, a ``level`` (the mean rating plus its effect) and a ``length``
    (the norm of its residual vector).
    """

    entries: SkewAwareGroups
    movies: Lookup
    block_size: int
    n_blocks: int
    entries_per_shard: int

    def by_movie(self, reducer: Callable[[Batches], Batches], schema: str) -> DataFrame:
        """Compute all tiles' partial products and pass them to ``reducer``, contiguous by movie."""
        low = least("block", "other")
        high = greatest("block", "other")
        tile_id = (high * (high + 1) / 2 + low).cast("int")
        blocks = (
            self._blocks()
            .withColumn("other", _each(self.n_blocks))
            .withColumn("part", tile_id)
        )
        users = self._crossed(self._segments()).withColumn("part", tile_id)
        loads = dict(
            users.groupBy("part").agg(F.sum(col("n") + ENTRIES_PER_ROW)).collect()
        )
        tasks = self._tasks(
            [loads.get(part, 0) for part in range(math.comb(self.n_blocks + 1, 2))]
        )
        users = users.withColumn("task", tasks.of_user()).drop(
            "user_id", "block", "other", "n"
        )
        kernel = partial(tile_shares, size=self.block_size)
        partial_products = tasks.run(
            {MOVIES: blocks.drop("other")}, users, kernel, PARTIAL_PRODUCTS_SCHEMA
        )
        repartitioned = partial_products.repartition(
            AGGREGATION_TASKS * sum(tasks.shards), "index"
        )
        return repartitioned.sortWithinPartitions("index").mapInArrow(reducer, schema)

    def from_stripes(self, answer: Callable[..., Batches], schema: str) -> DataFrame:
        """Apply ``answer`` to each stripe of the similarity matrix and the users that query it."""
        width = self.n_blocks * self.block_size
        height = max(1, 2 * self.block_size**2 // width)
        n_stripes = math.ceil(width / height)
        stripe_ids = expr(
            f"explode(array_distinct(transform(asked, x -> int(x div {height}))))"
        )
        queries = materialize(self._askers()).withColumn("part", stripe_ids)
        loads = dict(queries.groupBy("part").sum("n_rated").collect())
        tasks = self._tasks([loads.get(stripe, 0) for stripe in range(n_stripes)])

        stripe_filter = {"asked": expr(f"filter(asked, x -> x div {height} = part)")}
        queries = queries.withColumns({**stripe_filter, "task": tasks.of_user()}).drop(
            "n_rated"
        )
        reducer = partial(positive_cosines, decimals=RANKING_DECIMALS)
        shared_by_kind = {
            MOVIES: self._blocks().withColumn("part", _each(n_stripes)),
            COSINES: self.by_movie(reducer, POSITIVE_COSINES_SCHEMA).withColumn(
                "part", _block_id(height)
            ),
        }
        return tasks.run(
            shared_by_kind, queries, partial(answer, shape=(height, width)), schema
        )

    def _tasks(self, entries_by_part: Sequence[int]) -> _TaskLayout:
        capacity = max(self.entries_per_shard, ENTRIES_PER_CELL * self.block_size**2)
        return _TaskLayout([max(1, math.ceil(n / capacity)) for n in entries_by_part])

    def _segments(self) -> SkewAwareGroups:
        """Collect the ``n`` rated ``slots`` and their ``stars`` per user and ``block``."""
        slot = expr(f"smallint(index % {self.block_size})").alias("slot")
        rated = collect_list(struct(slot, "stars")).alias("rated")
        # A separate count lets Spark sum the tile loads without building the lists.
        n = count("*").alias("n")
        columns = "n", "rated.slot slots", "rated.stars stars"

        def aggregate_by_block(df: DataFrame) -> DataFrame:
            eligible = self.movies.attach(df.filter("stars IS NOT NULL"), "inner")
            by_block = eligible.groupBy(
                "user_id", "user_effect", _block_id(self.block_size)
            )
            return by_block.agg(n, rated).selectExpr(
                "user_id", "block", *columns, "user_effect"
            )

        return self.entries.transform(aggregate_by_block)

    def _crossed(self, segments: SkewAwareGroups) -> DataFrame:
        """Self-join into one row per user and tile, with the ``n`` entries of the tile's blocks.

        A block with a single entry forms no pair in its diagonal tile, so that row is dropped.
        """
        other_cols = "user_id", "other", "other_n", "other_slots", "other_stars"
        others = segments.transform(lambda df: df.drop("user_effect").toDF(*other_cols))
        has_pair = "block < other OR (block = other AND n > 1)"
        pairs = segments.join(others, "user_id").rows().filter(has_pair)
        array_cols = {c: expr(f"if(block < other, {c}, NULL)") for c in other_cols[3:]}
        n = expr("n + if(block < other, other_n, 0)")
        return pairs.withColumns({**array_cols, "n": n}).drop("other_n")

    def _askers(self) -> DataFrame:
        """Collect each querying user's ``asked`` indices and, by movie id, ``rated`` indices."""
        index = col("index").cast("int")
        user_id = col("user_id").cast("bigint")
        entry = struct("movie_id", index.alias("index"), "stars")
        aggs = (
            sort_array(collect_list(when(col("stars").isNotNull(), entry))).alias(
                "own"
            ),
            collect_list(when(col("is_asked"), index)).alias("asked"),
            count("stars").alias("n_rated"),
        )

        def aggregate_by_user(df: DataFrame) -> DataFrame:
            return (
                self.movies.attach(df, "inner")
                .groupBy("user_id", "user_effect")
                .agg(*aggs)
            )

        users = (
            self.entries.transform(aggregate_by_user)
            .rows()
            .filter("n_rated > 0 AND size(asked) > 0")
        )
        columns = {
            "user_id": user_id,
            "rated": col("own.index"),
            "stars": col("own.stars"),
        }
        return users.withColumns(columns).drop("own")

    def _blocks(self) -> DataFrame:
        """Collect the movies' ``levels`` and ``lengths`` per ``block``, in slot order."""
        movies = sort_array(collect_list(struct("index", "level", "length"))).alias(
            "movies"
        )
        blocks = self.movies.rows.groupBy(_block_id(self.block_size)).agg(movies)
        return blocks.selectExpr(
            "block", "movies.level levels", "movies.length lengths"
        )


def _each(n: int) -> Column:
    return explode(sequence(lit(0), lit(n - 1)))


@contextmanager
def _build_tiled_matrix(
    model: AdditiveModel,
    ratings: DataFrame,
    min_raters: int,
    entries_per_shard: int,
    asked: DataFrame | None = None,
) -> Iterator[_TiledMatrix]:
    """Yield the cached, tiled rating matrix.

    The ``asked`` query pairs are unioned with the ratings as unrated rows to share their shuffle.
    """
    residual = col("residual")
    n_raters = count(residual).alias("raters")
    norm = sqrt(F.sum(residual**2))
    is_eligible = (col("raters") >= min_raters) & (col("length") > NORM_EPSILON)
    baselines = model.lookup("movie").select(
        (double(model.mean) + col("effect")).alias("level")
    )
    combined = (
        ratings
        if asked is None
        else union_tables([ratings, asked.select(*USER_MOVIE_KEY)])
    )
    entry_aggs = (
        avg(residual).alias("residual"),
        avg(col("rating").cast("double")).alias("stars"),
        F.max("user_effect").alias("user_effect"),
        bool_or(residual.isNull()).alias("is_asked"),
    )
    by_user = model.with_residual_by_user(combined.select(*USER_MOVIE_KEY, "rating"))
    with cached_matrix(
        by_user.transform(lambda df: df.groupBy(*USER_MOVIE_KEY).agg(*entry_aggs))
    ) as matrix:
        movie_stats = (
            matrix.entries.rows()
            .groupBy("movie_id")
            .agg(n_raters, norm.alias("length"))
        )
        eligible = baselines.without_skew().attach(movie_stats.filter(is_eligible))
        ranked = with_place(eligible, [desc("raters"), "movie_id"], dtype="bigint")
        movies = Lookup.of(
            ranked.withColumn("index", col("place") - 1).drop("place"), "movie_id"
        )
        n_movies = movies.rows.count() or 1
        block_size = math.ceil(
            n_movies / max(MIN_BLOCKS, math.ceil(n_movies / MOVIES_PER_BLOCK))
        )
        n_blocks = math.ceil(n_movies / block_size)
        yield _TiledMatrix(
            matrix.entries, movies, block_size, n_blocks, entries_per_shard
        )
