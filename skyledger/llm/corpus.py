"""Shared helpers for corpus operators: a common document projection and size-bounded Arrow batches.

Every operator selects only the columns it needs, so other input columns never collide with its own.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.operators.skew import salted_join
from skyledger.storage.scratch import materialize

WHITE_SPACE = r"\x20\x09-\x0D"

_TARGET_BATCH_BYTES = 2 << 20


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(column: str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(column), F.lit(f"[^{WHITE_SPACE}]+")).cast(
        "bigint"
    )


def select_content_bytes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Select each row's ``doc_id``, and its text as UTF-8 bytes in ``content``."""
    return docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(text_column).cast("binary").alias("content"),
    )


def filter_kept_documents(
    docs: DataFrame,
    decisions: DataFrame,
    id_column: str = "doc_id",
    **extra_keys: Column,
) -> DataFrame:
    """Filter ``docs`` by ``decisions``, which holds ``doc_id`` and ``kept`` for each row with a non-null id.

    Rows with duplicate ids are distinguished by ``extra_keys``, which maps additional join key columns in
    ``decisions`` to the expressions that compute them from ``docs``. Remaining duplicates are resolved
    deterministically by keeping the row with the lowest hash. Only dropped or duplicate ids are joined to the
    documents, and extra keys and ranks are only computed for rows with duplicate ids.
    """
    doc_columns = F.col(id_column).cast("bigint").alias("doc_id"), F.struct("*").alias(
        "doc"
    )
    keyed_docs = docs.where(F.col(id_column).isNotNull()).select(
        *doc_columns, F.spark_partition_id().alias("part")
    )
    id_stats = decisions.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.bool_or("kept").alias("kept")
    )
    flagged_ids = materialize(id_stats.where("rows > 1 OR NOT kept").drop("rows"))
    unique_docs = salted_join(
        keyed_docs, flagged_ids.drop("kept"), ["doc_id"], "left_anti", ["part"]
    ).select("doc.*")
    duplicate_ids = flagged_ids.where("kept").drop("kept")
    if duplicate_ids.isEmpty():
        return unique_docs

    join_keys = ["doc_id", *extra_keys]
    duplicates = salted_join(
        keyed_docs, duplicate_ids, ["doc_id"], "left_semi", ["part"]
    ).select("doc.*")
    keyed_duplicates = duplicates.select(
        *doc_columns, *(expr.alias(name) for name, expr in extra_keys.items())
    )
    rank = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy(F.xxhash64(F.to_json("doc")))
    )
    deduplicated = keyed_duplicates.withColumn("rank", rank).where("rank = 1")
    resolved_docs = deduplicated.join(
        decisions.where("kept").select(*join_keys).distinct(), join_keys, "left_semi"
    )
    return unique_docs.union(resolved_docs.select("doc.*"))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of about 2 MB to limit the size of a task's intermediate data."""
    for batch in batches:
        rows_per_slice = max(
            1, batch.num_rows * _TARGET_BATCH_BYTES // max(batch.nbytes, 1)
        )
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def map_batches(df: DataFrame, func, schema: pa.Schema) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, given the Arrow schema of its output batches."""
    return df.mapInArrow(func, from_arrow_schema(schema))


def to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from tuples whose values follow the schema's field order."""
    return pa.record_batch(
        list(map(list, zip(*rows))) or [[] for _ in schema], schema=schema
    )
