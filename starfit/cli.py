"""Command-line interface. Each command is a function whose parameters define its CLI arguments."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starfit import schemas
from starfit.models.additive import fit
from starfit.models.effects import DEFAULT_PENALTY, regularized
from starfit.models.intervals import COVERAGE, Calibration
from starfit.models.store import load_model, save_model
from starfit.models.variances import SelfTunedModel
from starfit.operators.enrich import build_category_lookup
from starfit.plans import merge, prepare
from starfit.plans.counts import RatingCounts
from starfit.plans.deliveries import apply_deliveries
from starfit.plans.questions import answer_questions
from starfit.plans.refresh import apply_batch
from starfit.plans.report import write_report
from starfit.plans.serving import ModelRegistry
from starfit.plans.study import Study
from starfit.queries.registry import get_all_queries
from starfit.session import build_session
from starfit.sources import lines
from starfit.sources.archives import (
    EXPORT_FOLDER,
    Members,
    audit_archives,
    read_archive_folder,
)
from starfit.sources.saved import SavedTable
from starfit.sources.tables import Tables, filter_complete_ratings, read_table
from starfit.streaming.aggregates import (
    GenreCounts,
    LatestRatings,
    MovieEffects,
    WeeklyRatings,
)
from starfit.streaming.ingest import IngestRatings
from starfit.streaming.job import StreamJob
from starfit.streaming.scoring import ErrorMonitor, Predictions
from starfit.streaming.sources import read_parquet_stream, read_text_stream

MAX_DISPLAY_ROWS = 100
ARGUMENTS = {
    "tables": {
        "help": "folder with ratings.parquet, movies.parquet and the other input tables"
    },
    "source": {
        "help": "folder of input tables, or of sets saved by split or prepare-sets"
    },
    "archives": {"help": "folder or glob of ZIP files"},
    "text": {"help": "folder or glob of '::'-delimited text files"},
    "movie_text": {"help": "folder or glob of '::'-delimited catalogue files"},
    "rows": {
        "help": "Parquet file or folder of ratings, or a table that another command saved"
    },
    "regex": {
        "action": "store_true",
        "help": "take title fragments as regular expressions",
    },
    "subset": {
        "help": "which of the sets saved in --rows to use",
        "choices": ("working", "train", "test", "validation"),
    },
    "inbox": {"help": "folder in which new files arrive"},
    "output": {"help": "folder in which the job keeps its results"},
    "model": {"help": "folder of a saved model"},
    "name": {
        "help": "one of the queries below",
        "choices": get_all_queries(),
        "metavar": "name",
    },
    "batch": {"help": "a name for the batch, by which a repeat is recognised"},
    "members": {
        "help": "the folder inside each archive that holds ratings.dat and movies.dat"
    },
    "penalty": {"help": "the regularization penalty", "type": float},
    "coverage": {
        "help": "the share of ratings that intervals are to hold",
        "type": Fraction,
    },
    "registry": {"help": "folder of the serving model, its rivals and their tables"},
    "every": {
        "help": "keep running, and look for files at an interval such as '1 minute'"
    },
}
COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}


def command(
    function: Callable[..., DataFrame | None],
) -> Callable[..., DataFrame | None]:
    """Register a function as a CLI subcommand."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run one of the built-in queries."""
    return get_all_queries()[name](spark, tables)


@command
def audit(
    spark: SparkSession, archives: str, members: str = EXPORT_FOLDER
) -> DataFrame:
    """Audit a batch of ZIP archives."""
    return audit_archives(read_archive_folder(spark, archives), Members.inside(members))


@command
def prepare_sets(
    spark: SparkSession, archives: str, output: str, members: str = EXPORT_FOLDER
) -> None:
    """Split archives into working and validation sets and save them."""
    prepare.prepare_sets(
        read_archive_folder(spark, archives), output, Members.inside(members)
    )


@command
def study_archives(
    spark: SparkSession, archives: str, output: str, members: str = EXPORT_FOLDER
) -> DataFrame:
    """Run the full study on archives, or resume from the splits saved by an earlier run."""
    return prepare.run_archive_folder_study(
        spark, archives, output, Members.inside(members)
    )


@command
def report_archives(
    spark: SparkSession, archives: str, output: str, members: str = EXPORT_FOLDER
) -> None:
    """Save a three-way split of archives and its report, or resume from the saved split."""
    load_archives = partial(read_archive_folder, spark, archives)
    prepare.build_archive_report(spark, load_archives, output, Members.inside(members))


@command
def scan_ratings(spark: SparkSession, text: str, output: str) -> None:
    """Parse rating files into the 'ratings' and 'quarantine' tables."""
    lines_df = lines.read_numbered_lines(spark, text)
    SavedTable(spark, f"{output}/ratings").replace(lines.parse_rating_lines(lines_df))
    SavedTable(spark, f"{output}/quarantine").replace(
        lines.get_rejected_rating_lines(lines_df)
    )


@command
def scan_movies(spark: SparkSession, text: str, output: str) -> None:
    """Parse movie catalogue files into a table."""
    lines_df = lines.read_numbered_lines(spark, text)
    SavedTable(spark, output).replace(lines.parse_movie_lines(lines_df))


@command
def convert(spark: SparkSession, text: str, output: str) -> None:
    """Convert rating files to tab-separated text in a new directory."""
    lines.write_lines(
        lines.to_tab_separated(lines.read_lines(spark, text)), "tab_line", output
    )


@command
def merge_ratings(
    spark: SparkSession, tables: str, text: str, output: str
) -> DataFrame:
    """Upsert rating files into the current ratings, initialized from the ratings table."""
    table = merge.open_ratings_table(spark, output)
    if not table.exists():
        merge.create_ratings_table(Tables(spark, tables).ratings, output)
    return (
        merge.merge_rating_lines(table, lines.read_lines(spark, text))
        .groupBy("outcome")
        .count()
    )


@command
def merge_movies(spark: SparkSession, tables: str, text: str, output: str) -> DataFrame:
    """Upsert catalogue files into the stored catalogue, initialized from the movies table."""
    table = merge.open_movies_table(spark, output)
    if not table.exists():
        merge.create_movies_table(Tables(spark, tables).movies, output)
    changes_df = merge.merge_movie_lines(table, lines.read_numbered_lines(spark, text))
    return changes_df.groupBy("outcome").count()


@command
def merge_deliveries(
    spark: SparkSession, tables: str, text: str, movie_text: str, output: str
) -> DataFrame:
    """Upsert rating files and catalogue files, and report how each genre's ratings changed."""
    update_dfs = lines.read_lines(spark, text), lines.read_numbered_lines(
        spark, movie_text
    )
    return apply_deliveries(Tables(spark, tables), *update_dfs, output)


@command
def count_deliveries(
    spark: SparkSession, tables: str, text: str, output: str
) -> DataFrame:
    """Update exact counts from new rating files. Only the first run reads the ratings table."""
    counts = RatingCounts(spark, output)
    if not counts.exists():
        counts.start(Tables(spark, tables).ratings)
    return counts.add(lines.read_lines(spark, text, with_path=True)).report()


@command
def retrain(
    spark: SparkSession, tables: str, text: str, movie_text: str, registry: str
) -> DataFrame:
    """Upsert ratings and movies, retrain, and promote the model if no worse on the probe set."""
    catalog = Tables(spark, tables)
    update_dfs = lines.read_lines(spark, text), lines.read_numbered_lines(
        spark, movie_text
    )
    return ModelRegistry(spark, registry).retrain(
        catalog, *update_dfs, holdout=catalog.probe
    )


@command
def score_serving(spark: SparkSession, registry: str, rows: str) -> DataFrame:
    """Score rows with the serving model and its movie catalogue."""
    return ModelRegistry(spark, registry).score(read_table(spark, rows))


@command
def questions(
    spark: SparkSession,
    tables: str,
    rows: str | None = None,
    subset: str | None = None,
    regex: bool = False,
) -> DataFrame:
    """Answer the standard questions. No catalogue is needed if the rows have titles and genres."""
    catalog = Tables(spark, tables)
    rows = rows or catalog.path("ratings")
    ratings = (
        prepare.SavedSets(spark, rows).read_set(subset)
        if subset
        else read_table(spark, rows)
    )
    movies = None if {"title", "genres"} <= set(ratings.columns) else catalog.movies
    return answer_questions(
        filter_complete_ratings(ratings),
        movies,
        catalog.read("title_candidates"),
        regex=regex,
    )


@command
def question_archives(
    spark: SparkSession,
    tables: str,
    archives: str,
    output: str,
    members: str = EXPORT_FOLDER,
) -> DataFrame:
    """Split archives, save the splits, and answer the standard questions on the working set."""
    prepare_sets(spark, archives, output, members)
    return questions(spark, tables, output, "working")


@command
def split(spark: SparkSession, tables: str, output: str) -> None:
    """Split ratings into train, test and validation sets and save them."""
    catalog = Tables(spark, tables)
    prepare.save_nested_split(catalog.ratings, catalog.movies, output)


@command
def study(spark: SparkSession, source: str, model: str | None = None) -> DataFrame:
    """Compare the eight models. With --model, also save the tuned and validated model."""
    with _open_study(spark, source) as model_study:
        results_df = model_study.results()
        if model:
            model_study.save_final_model(model)
    return results_df


@command
def report(spark: SparkSession, source: str, output: str) -> None:
    """Save the data for each chart and figure in the study."""
    with _open_study(spark, source) as model_study:
        write_report(model_study, output)


@command
def train(
    spark: SparkSession, tables: str, model: str, penalty: float = DEFAULT_PENALTY
) -> None:
    """Fit the final four-effect model on all ratings and save it."""
    catalog = Tables(spark, tables)
    save_model(
        spark,
        fit(
            catalog.ratings, regularized(penalty), build_category_lookup(catalog.movies)
        ),
        model,
    )


@command
def train_self_tuned(spark: SparkSession, tables: str, model: str) -> None:
    """Fit and save a four-effect model, estimating each effect's penalty from its variances."""
    catalog = Tables(spark, tables)
    save_model(
        spark,
        SelfTunedModel.fit(
            catalog.ratings, build_category_lookup(catalog.movies)
        ).model,
        model,
    )


@command
def calibrate(
    spark: SparkSession,
    tables: str,
    model: str,
    rows: str,
    coverage: Fraction = COVERAGE,
) -> None:
    """Calibrate prediction intervals for a saved model from its errors on held-out ratings."""
    scored_df = _predict_with_saved_model(
        spark, tables, model, filter_complete_ratings(read_table(spark, rows))
    )
    Calibration.of(scored_df, coverage).save(spark, model)


@command
def score(spark: SparkSession, tables: str, model: str, rows: str) -> DataFrame:
    """Score rows with a saved model, adding intervals if it is calibrated. No ratings are read."""
    input_df = read_table(spark, rows)
    scored_df = _predict_with_saved_model(spark, tables, model, input_df)
    if calibration := Calibration.load(spark, model):
        return calibration.around(scored_df).select(
            *input_df.columns, "prediction", "low", "high"
        )
    return scored_df.select(*input_df.columns, "prediction")


@command
def refresh(
    spark: SparkSession,
    model: str,
    batch: str,
    rows: str,
    penalty: float | None = None,
    tables: str | None = None,
) -> None:
    """Update a model with a batch of ratings, keeping its penalty. Trained models need --tables."""
    ratings = filter_complete_ratings(read_table(spark, rows, schemas.RATINGS_SCHEMA))
    apply_batch(
        spark, model, batch, ratings, penalty, Tables(spark, tables) if tables else None
    )


@command
def stream_ingest(
    spark: SparkSession, tables: str, inbox: str, output: str, every: str | None = None
) -> None:
    """Ingest a stream of rating text files, quarantining invalid lines."""
    job = IngestRatings(spark, output, Tables(spark, tables).movies)
    job.follow(read_text_stream(spark, inbox), inbox, every)


@command
def stream_latest(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> None:
    """Maintain the latest rating per user and movie from a Parquet file stream."""
    _follow(LatestRatings(spark, output), inbox, "ratings", every)


@command
def stream_effects(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> None:
    """Maintain running totals for the movie effects from a Parquet file stream."""
    _follow(MovieEffects(spark, output), inbox, "ratings", every)


@command
def stream_weeks(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> None:
    """Maintain weekly counts and means from a Parquet file stream."""
    _follow(WeeklyRatings(spark, output), inbox, "ratings", every)


@command
def stream_genres(
    spark: SparkSession, tables: str, inbox: str, output: str, every: str | None = None
) -> None:
    """Maintain per-genre counts and totals from a Parquet file stream."""
    _follow(
        GenreCounts(spark, output, Tables(spark, tables).movies),
        inbox,
        "ratings",
        every,
    )


@command
def stream_predictions(
    spark: SparkSession, model: str, inbox: str, output: str, every: str | None = None
) -> None:
    """Score a stream of probe rows with a saved model's movie and user effects."""
    job = Predictions(spark, output, load_model(spark, model).without_coarse_effects())
    _follow(job, inbox, "probe_ratings", every)


@command
def stream_monitor(
    spark: SparkSession, model: str, inbox: str, output: str, every: str | None = None
) -> None:
    """Track the monthly errors of a saved model's movie and user effects on a ratings stream."""
    job = ErrorMonitor(spark, output, load_model(spark, model).without_coarse_effects())
    _follow(job, inbox, "ratings", every)


def _predict_with_saved_model(
    spark: SparkSession, tables: str, model: str, rows: DataFrame
) -> DataFrame:
    enriched_df = build_category_lookup(Tables(spark, tables).movies).attach(
        rows.drop("genres")
    )
    return load_model(spark, model).predict(enriched_df)


def _open_study(spark: SparkSession, source: str) -> Study:
    split_store = prepare.SavedSets(spark, source)
    catalog = Tables(spark, source)
    return (
        split_store.study()
        if split_store.exists()
        else Study.of(catalog.ratings, catalog.movies)
    )


def _follow(job: StreamJob, inbox: str, table_name: str, every: str | None) -> None:
    job.follow(read_parquet_stream(job.spark, inbox, table_name), inbox, every)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starfit", description="Analyse and model star ratings."
    )
    parser.add_argument(
        "--save", help="write a result to this new folder instead of showing it"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            options = ARGUMENTS[parameter.name]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                subparser.add_argument(
                    f"--{parameter.name}", default=parameter.default, **options
                )
    query_help = [
        f"{name}\n    {function.__doc__}"
        for name, function in get_all_queries().items()
    ]
    subparsers.choices["query"].epilog = "\n".join(query_help)
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = vars(_build_parser().parse_args(argv))
    function = COMMANDS[args.pop("command")]
    save_path = args.pop("save")
    result_df = function(build_session(), **args)
    if result_df is not None and save_path:
        result_df.write.parquet(save_path)
    elif result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
