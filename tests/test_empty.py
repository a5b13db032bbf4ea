"""Every analysis and streaming run over empty tables: no errors, and
empty results except the one-row summaries."""

from __future__ import annotations

import inspect
import os

import pytest

from followlens import runs
from followlens.schemas import TABLE_SCHEMAS, nullable
from followlens.streaming import jobs

RUNS = [(n, f) for n, f in inspect.getmembers(runs, inspect.isfunction) if n.startswith("run_")]
RUNS += [(n, f) for n, f in inspect.getmembers(jobs, inspect.isfunction) if n.startswith("run_stream_")]

ONE_ROW = {"run_follower_count_stats", "run_same_hobby_follow_share", "run_hop_distance_to_user"}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-tables")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], nullable(schema)).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name,run", RUNS, ids=[n for n, _ in RUNS])
def test_empty_tables(spark, empty_dir, name, run):
    rows = run(spark, empty_dir).collect()
    assert len(rows) == (1 if name in ONE_ROW else 0)
