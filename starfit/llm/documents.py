"""Document keys, and helpers for applying results to a DataFrame of documents.

A document is identified by its id and text. Rows that match on both are the same document. Rows
that share only an id, or have a null id, are distinguished by a hash of their text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, struct, xxhash64

from starfit.llm.text import text_or_empty
from starfit.operators.lookup import Lookup

DOC_KEY_COLUMNS = ("doc_id", "text_hash")
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2**23

Kernel = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select only ``DOC_KEY_COLUMNS`` and the given columns, so other columns cannot collide."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return docs.select(doc_id, xxhash64(text_or_empty()).alias("text_hash"), *columns)


def row_struct() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions in joins."""
    return struct("*").alias("row")


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MiB, unless the session already configures a limit.

    The JVM and the Python worker each hold several off-heap copies of a batch. At Spark's default
    of 64 MiB, which text data easily reaches, that exceeds a small executor's memory overhead.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def apply_arrow_kernel(
    kernel: Kernel, return_type: str, column: Column | str
) -> Column:
    """Apply a kernel as an Arrow UDF, passing it each task's values as an iterator of arrays."""
    set_default_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def kernel_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from kernel(batches)
        # The Python worker is reused and would otherwise hold its peak memory in all later stages.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer does not copy the call into every filter on its result.
    return kernel_udf.asNondeterministic()(column)


def annotate_documents(docs: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Add the fields that a kernel computes from each text, replacing columns of the same name."""
    temp_col = f"annotation_{uuid.uuid4().hex}"
    annotated_df = docs.withColumn(
        temp_col, apply_arrow_kernel(kernel, schema, text_or_empty())
    )
    fields = {
        name: col(temp_col)[name]
        for name in annotated_df.schema[temp_col].dataType.names
    }
    return annotated_df.withColumns(fields).drop(temp_col)


def filter_kept_documents(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return one row per document flagged ``kept`` in ``flags_df``, which has a row per input row.

    Only dropped and duplicated documents go into the lookup, so texts are not shuffled as long as
    that lookup is small enough to broadcast.
    """
    doc_flags = flags_df.groupBy(*DOC_KEY_COLUMNS).agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    excluded = Lookup.of(
        doc_flags.filter("NOT kept OR n > 1").drop("n"),
        *DOC_KEY_COLUMNS,
        null_safe=True,
    )
    keyed_df = select_with_doc_key(docs, row_struct())
    kept_df = excluded.attach(keyed_df, "left_anti")
    duplicates = excluded.derive(
        excluded.rows.filter("kept"), *DOC_KEY_COLUMNS, null_safe=True
    )
    if not duplicates.rows.isEmpty():
        kept_df = kept_df.unionByName(
            duplicates.attach(keyed_df, "left_semi").dropDuplicates(
                list(DOC_KEY_COLUMNS)
            )
        )
    return kept_df.select("row.*")
