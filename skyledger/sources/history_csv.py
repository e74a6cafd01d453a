"""Import and export city histories as CSV files, one file per city."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.arrays import make_struct
from skyledger.functions.csv_text import parse_number, split_cells
from skyledger.functions.names import (
    FILE_SUFFIX,
    slug_to_file_name,
    file_name_to_slug,
    star_name,
)
from skyledger.functions.times import parse_date
from skyledger.operators.rows import with_columns_evaluated_once, nan_to_null
from skyledger.schemas import COORDINATES, MEASURES, TABLE_SCHEMAS
from skyledger.sources.csv_folder import (
    CHUNK_BYTES,
    read_chunks,
    read_with_schema,
    write_files,
)
from skyledger.sources.csv_format import csv_line

# Maps each history column to its CSV header name, in file order.
HEADERS = {
    "obs_date": "time",
    "temp_min": "temperature_2m_min",
    "temp_max": "temperature_2m_max",
    "precipitation": "precipitation_sum",
    "humidity": "humidity",
    "pressure": "pressure",
    "wind_speed": "wind_speed",
    "city": "ville",
    "source": "source",
    "latitude": "latitude",
    "longitude": "longitude",
}

_NUMERIC_COLUMNS = (*MEASURES, *COORDINATES)
_STRING_COLUMNS = ("city", "source")


def read_folder_lines(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the data lines and layout of every ``.csv`` file directly in ``folder``, regardless of its name.

    The files are read as text because Spark's CSV reader assumes one column order for all files in a scan.
    """
    return _data_lines(read_chunks(spark, folder, chunk_bytes), F.col("content"))


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Like ``read_folder_lines``, but for a DataFrame with each file's ``file_name`` and ``content``."""
    name = F.col("file_name")
    csv_files = files.filter(name.endswith(FILE_SUFFIX) & ~name.contains("/"))
    return _data_lines(csv_files, F.regexp_replace("content", r"\A\x{FEFF}", ""))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed history columns, resolved by name from its file's header.

    Missing cells, empty cells and invalid or non-finite numbers become null. ``reason`` is the parse error
    (``too_many_cells`` or ``bad_date``), and only rejected rows retain the raw ``line``.
    """

    def get_cell(column: str) -> Column:
        return F.get("cells", F.col(f"layout.places.{column}") - 1)

    split_df = with_columns_evaluated_once(lines, cells=split_cells(F.col("line")))
    with_date_df = with_columns_evaluated_once(
        split_df, obs_date=parse_date(get_cell("obs_date"))
    )
    has_extra_cells = F.array_size("cells") > F.col("layout.width")
    reason = F.when(has_extra_cells, "too_many_cells").when(
        F.col("obs_date").isNull(), "bad_date"
    )
    return with_date_df.select(
        "file_name",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("line")).alias("line"),
        *("layout.city_slug", "layout.title", "layout.lacks"),
        "obs_date",
        *(parse_number(get_cell(column)).alias(column) for column in _NUMERIC_COLUMNS),
        *(
            F.nullif(get_cell(column), F.lit("")).alias(column)
            for column in _STRING_COLUMNS
        ),
    )


def file_has_column(column: str) -> Column:
    """Return whether a parsed line's source file has ``column`` in its header."""
    return ~F.array_contains("lacks", column)


def format_history_lines(history: DataFrame) -> DataFrame:
    """Format each history row as a CSV ``line``, with its city's ``file_name`` and its ``obs_date``."""
    normalized_df = nan_to_null(history).withColumns(
        {name: F.nullif(name, F.lit("")) for name in _STRING_COLUMNS}
    )
    return normalized_df.select(
        slug_to_file_name("city_slug").alias("file_name"),
        "obs_date",
        csv_line(*HEADERS).alias("line"),
    )


def export_lines(lines: DataFrame, folder: str) -> None:
    """Write ``format_history_lines`` output to one ``meteo_<slug>.csv`` per city, overwriting it if it exists."""
    write_files(lines, folder, ",".join(HEADERS.values()), order="obs_date")


def export_histories(history: DataFrame, folder: str) -> None:
    """Write each city's rows to its CSV file, leaving other files unchanged."""
    export_lines(format_history_lines(history), folder)


def read_exported_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Read a new folder written by ``export_histories``, using the store's column names and keeping null dates."""
    history_schema = StructType.fromDDL(TABLE_SCHEMAS["city_history"])
    return read_with_schema(
        spark, folder, StructType([history_schema[column] for column in HEADERS])
    )


def _data_lines(files: DataFrame, text: Column) -> DataFrame:
    split_df = with_columns_evaluated_once(
        files, lines=F.array_remove(F.split(text, r"\r?\n"), "")
    )
    with_layout_df = _with_layout(split_df, F.get("lines", 0))
    lines = with_layout_df.select(
        "file_name", "layout", F.posexplode("lines").alias("index", "line")
    )
    return lines.filter(F.col("index") > 0).drop("index")


def _with_layout(files: DataFrame, header: Column) -> DataFrame:
    """Add a ``layout`` struct, computed once per file.

    It contains the ``city_slug`` and ``title`` derived from the file name, the header's column count
    (``width``), the missing columns (``lacks``), and the 1-based column positions (``places``).
    """
    positions = {
        column: F.array_position("names", name).cast("int")
        for column, name in HEADERS.items()
    }
    layout = make_struct(
        city_slug=file_name_to_slug("file_name"),
        title=star_name("file_name"),
        width=F.array_size("names"),
        lacks=F.array_compact(
            F.array(
                *(
                    F.when(position == 0, column)
                    for column, position in positions.items()
                )
            )
        ),
        places=make_struct(**positions),
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(files, names=split_cells(header)), layout=layout
    )
