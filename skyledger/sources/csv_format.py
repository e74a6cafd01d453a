"""The CSV dialect for all exports: UTF-8, a header row, quotes escaped by doubling, and whitespace preserved."""

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(**_DIALECT)


def csv_line(*columns: str) -> Column:
    """Serialize the columns as one CSV line in the export dialect, without a line terminator."""
    options = {name: str(value) for name, value in _DIALECT.items() if name != "header"}
    return F.to_csv(F.struct(*columns), options)


def csv_reader(spark: SparkSession, schema: str, free_text: bool) -> DataFrameReader:
    """Return a reader for the export dialect. ``free_text`` allows multiline values but makes files unsplittable."""
    return spark.read.schema(schema).options(
        **_DIALECT, multiLine=free_text, mode="FAILFAST"
    )
