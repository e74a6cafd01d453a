"""Identify runs of consecutive rows in a series (gaps and islands)."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def run_number(continues_run: Column, window: WindowSpec) -> Column:
    """Return a run id that increments at every row of ``window`` where ``continues_run`` is false or null."""
    is_run_start = F.when(continues_run, 0).otherwise(1)
    return F.sum(is_run_start).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
