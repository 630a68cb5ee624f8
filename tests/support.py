"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starfit import schemas
from starfit.sources.versions import VersionedFolder

IO_METRICS = (
    "inputRecords",
    "outputRecords",
    "shuffleWriteRecords",
    "shuffleWriteBytes",
)


def get_data_folder(name: str) -> str:
    """Return the path to a sample dataset, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = schemas.RATINGS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Capture the block's job count and input, output and shuffle metrics; populated on exit."""
    context = spark.sparkContext._jsc.sc()
    totals = Counter()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield totals
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    totals["jobs"] = len(job_ids)
    job_infos = filter(
        None, map(spark.sparkContext.statusTracker().getJobInfo, job_ids)
    )
    for stage_id in {stage_id for info in job_infos for stage_id in info.stageIds}:
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            for metric in IO_METRICS:
                totals[metric] += getattr(stage, metric)()


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[list[set[str]]]:
    """Capture the input columns of each shuffle executed in the block; populated on exit."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    shuffle_columns = []
    store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        n = store.executionsCount()
        return store.executionsList(n - 1, 1).apply(0).executionId() if n else -1

    previous_id = get_last_execution_id()
    yield shuffle_columns
    for execution in map(
        store.execution, range(previous_id + 1, get_last_execution_id() + 1)
    ):
        plan = (
            execution.isDefined() and execution.get().physicalPlanDescription()
        ) or ""
        executed_ids = set(
            re.findall(r"ShuffleQueryStage \(\d+\).*\n.*- Exchange \((\d+)\)", plan)
        )
        for exchange_id, columns in re.findall(
            r"\((\d+)\) Exchange\nInput \[\d+\]: \[(.*)\]", plan
        ):
            if exchange_id in executed_ids:
                shuffle_columns.append(set(re.findall(r"(\w+)#", columns)))


@contextmanager
def broadcasts(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the row count of each broadcast executed in the block; populated on exit."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    row_counts = []
    store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> int:
        spark.range(1).collect()
        listener_bus.waitUntilEmpty()
        return (
            store.executionsList(store.executionsCount() - 1, 1).apply(0).executionId()
        )

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    marker_id = run_marker_query()
    yield row_counts
    for execution_id in range(marker_id + 1, run_marker_query()):
        values = store.executionMetrics(execution_id).mkString(";")
        plan_graph = store.planGraph(execution_id)
        for node in to_list(plan_graph.allNodes()):
            if node.name() == "BroadcastExchange":
                [row_metric] = (
                    m
                    for m in to_list(node.metrics())
                    if m.name() == "number of output rows"
                )
                matches = re.findall(
                    rf"(?:^|;){row_metric.accumulatorId()} -> ([\d,]+)", values
                )
                row_counts += [int(n.replace(",", "")) for n in matches]


def largest_partition_share(df: DataFrame) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_before_publishing(survived: int = 0) -> Iterator[None]:
    """Allow ``survived`` saves to succeed, then fail the next just before it writes its manifest."""
    original_write = VersionedFolder._write_atomically
    call_counter = count()

    def write_or_crash(*args: object) -> None:
        if next(call_counter) >= survived:
            raise SimulatedCrash
        original_write(*args)

    with patch.object(VersionedFolder, "_write_atomically", write_or_crash):
        yield


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    exact = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    rounded = {
        name: pc.round(table[name], 7)
        for name in table.column_names
        if name not in exact
    }
    keys = pa.table({**exact, **rounded})
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name
