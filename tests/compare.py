"""Comparing a Spark result with rows from DuckDB as multisets."""

from __future__ import annotations

import math
from collections import Counter


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    left = normalise([tuple(r) for r in spark_rows])
    right = normalise(duck_rows)
    if left != right:
        only_left = list((left - right).elements())[:5]
        only_right = list((right - left).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(left.values())} Spark rows vs {sum(right.values())} DuckDB rows; "
            f"only in Spark {only_left}; only in DuckDB {only_right}"
        )
