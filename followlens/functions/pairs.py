"""Unordered pairs of ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_pair(a: Column, b: Column) -> tuple[Column, Column]:
    """``(lo, hi)``: the two ids in numeric order, so both directions of a
    follow share one key.  A self-follow gives ``lo == hi``."""
    return F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")
