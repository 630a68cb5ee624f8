"""Shared helpers for creating, unioning and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(label_col: str, tables: Mapping[Any, DataFrame]) -> DataFrame:
    """Union tables and append a column that labels each row with its source table."""
    unioned = union_tables(
        df.withColumn(label_col, lit(label)) for label, df in tables.items()
    )
    return unioned.select(
        *[name for name in unioned.columns if name != label_col], label_col
    )


def union_entities(movies: DataFrame, users: DataFrame) -> DataFrame:
    """Union a movie table and a user table, keyed by ``kind`` and ``entity_id``."""
    return union_tables(
        df.withColumnRenamed(f"{kind}_id", "entity_id").select(
            lit(kind).alias("kind"), "*"
        )
        for kind, df in (("movie", movies), ("user", users))
    )


def summarise(df: DataFrame, records: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Return one row per record, where a record maps column names to aggregates or literals.

    All records are computed in a single pass and are returned even if the input is empty.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return df.agg(array(*structs).alias("records")).select(inline("records"))
