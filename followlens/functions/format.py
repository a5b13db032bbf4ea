"""Rendering columns as delimited text lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def render(col: Column) -> Column:
    """A value as text; NULL becomes the empty string so that fields never
    shift (``concat_ws`` would silently skip a NULL)."""
    return F.coalesce(col.cast("string"), F.lit(""))


def format_record(cols: list[Column], sep: str) -> Column:
    """The columns rendered and joined by ``sep``."""
    return F.concat_ws(sep, *[render(c) for c in cols])
