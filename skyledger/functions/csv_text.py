"""Parsing for CSV lines whose schema varies per row, which ``from_csv`` does not support."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'
_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, unquoting double-quoted values and preserving whitespace."""
    cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf",((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)"), 1
    )
    return F.when(line.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def parse_number(cell: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``NaN``, ``inf`` or ``1d``."""
    number = cell.try_cast("double")
    return F.when(cell.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def _unquote(cell: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(cell, rf"(?s)\A{_QUOTED_FIELD_PATTERN}(.*)", group)
        for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)
