"""Text reports: writing ``key TAB value`` style lines to a new folder and
reading such a folder back.

A report is written by the executors as part files of one folder; when an
order is asked for, the rows are range-partitioned and sorted first, so the
part files hold consecutive ranges and reading them in name order gives the
whole report in order.  Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .delimited import read_text_lines


def write_report(
    df: DataFrame, path: str, line: Column, order_by: Sequence[Column] | None = None
) -> None:
    """Write one text line per row of ``df`` to the new folder ``path``;
    fail if it already exists."""
    rows = df
    if order_by:
        rows = rows.orderBy(*order_by)
    rows.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_report_back(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a report folder as ``key, value``: split at the first tab,
    the value keeping any further tabs.  Lines without a tab, blank lines
    included, are skipped; repeated lines each give a row.

    Only a line feed ends a line, as in :func:`write_report`, so keys with a
    carriage return or a leading byte-order mark come back as written."""
    parts = F.split(F.col("line"), "\t", 2)
    return read_lines(spark, path).where(F.col("line").contains("\t")).select(
        F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as ``line``: blank lines,
    carriage returns and byte-order marks included."""
    return read_text_lines(spark, path).select("line")
