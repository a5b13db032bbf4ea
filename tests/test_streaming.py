"""Streaming jobs: processed in several micro-batches, stopped and resumed
from their checkpoint, their final tables equal the batch analyses."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from followlens.plans import text, visits
from followlens.schemas import FOLLOW_EDGES, PAGE_VISITS, RAW_LINES, UNFOLLOW_EVENTS, nullable
from followlens.sources.tables import TableSet
from followlens.streaming import jobs


def _split(table_file: str, folder, parts: int):
    """Write the rows of a Parquet file as ``parts`` files in reverse arrival
    order, so later files carry earlier hours (late rows)."""
    rows = pq.read_table(table_file)
    n = rows.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    files = []
    for i in range(parts):
        piece = rows.slice(bounds[i], bounds[i + 1] - bounds[i])
        path = os.path.join(folder, f"chunk-{parts - i:03d}.parquet")
        pq.write_table(piece, path)
        files.append(path)
    return files


def _stage(tmp_path, name, small_dir, parts=4):
    src = tmp_path / f"{name}-source"
    src.mkdir()
    hold = tmp_path / f"{name}-held"
    hold.mkdir()
    files = _split(os.path.join(small_dir, f"{name}.parquet"), str(hold), parts)
    return src, files


def _release(src, files):
    for f in files:
        os.replace(f, os.path.join(src, os.path.basename(f)))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _run_in_two_parts(spark, tmp_path, small_dir, table, schema, start):
    src, files = _stage(tmp_path, table, small_dir)
    paths = jobs.StreamPaths.under(str(tmp_path / f"{table}-job"))
    _release(src, files[:2])
    queries = start(jobs.read_stream(spark, str(src), schema, max_files_per_trigger=1), paths)
    for q in queries if isinstance(queries, tuple) else (queries,):
        q.awaitTermination()
    _release(src, files[2:])
    queries = start(jobs.read_stream(spark, str(src), schema, max_files_per_trigger=1), paths)
    for q in queries if isinstance(queries, tuple) else (queries,):
        q.awaitTermination()
    return paths


def test_page_visit_counts_resume(spark, tmp_path, small_dir):
    paths = _run_in_two_parts(spark, tmp_path, small_dir, "page_visits", PAGE_VISITS, jobs.start_page_visit_counts)
    got = jobs.read_keyed_table(spark, paths, "page_id bigint, n_visits bigint")
    assert len([f for f in os.listdir(f"{paths.checkpoint}/commits") if f.isdigit()]) >= 4
    expected = visits.page_visit_counts(
        TableSet(spark, small_dir).page_visits, TableSet(spark, small_dir).user_profiles
    ).select("page_id", "n_visits")
    assert _rows(got) == _rows(expected)


def test_daily_visit_counts_resume(spark, tmp_path, small_dir):
    paths = _run_in_two_parts(spark, tmp_path, small_dir, "page_visits", PAGE_VISITS, jobs.start_daily_visit_counts)
    got = jobs.daily_from_state(spark, paths)
    expected = visits.daily_visit_counts(TableSet(spark, small_dir).page_visits)
    assert _rows(got) == _rows(expected)


def test_follower_counts_resume(spark, tmp_path, small_dir):
    paths = _run_in_two_parts(spark, tmp_path, small_dir, "follow_edges", FOLLOW_EDGES, jobs.start_follower_counts)
    got = jobs.read_keyed_table(spark, paths, "user_id bigint, n_followers bigint")
    edges = TableSet(spark, small_dir).follow_edges
    expected = edges.groupBy(F.col("followee_id").alias("user_id")).agg(F.count(F.lit(1)).alias("n_followers"))
    assert _rows(got) == _rows(expected)


def test_word_count_resume(spark, tmp_path, small_dir):
    paths = _run_in_two_parts(spark, tmp_path, small_dir, "note_lines", RAW_LINES, jobs.start_word_count)
    got = jobs.read_keyed_table(spark, paths, "word string, n bigint")
    expected = text.word_count(TableSet(spark, small_dir).note_lines)
    assert _rows(got) == _rows(expected)


def test_last_seen_never_lowered_by_late_rows(spark, tmp_path, small_dir):
    paths = _run_in_two_parts(spark, tmp_path, small_dir, "page_visits", PAGE_VISITS, jobs.start_last_seen)
    got = jobs.read_keyed_table(spark, paths, jobs.LAST_SEEN)
    assert got.count() == got.select("actor_id").distinct().count()
    expected = visits.last_action_time(TableSet(spark, small_dir).page_visits)
    assert _rows(got) == _rows(expected)


def test_inactive_users_stream(spark, tmp_path, small_dir):
    t = TableSet(spark, small_dir)
    paths = _run_in_two_parts(spark, tmp_path, small_dir, "page_visits", PAGE_VISITS, jobs.start_last_seen)
    renamed = t.user_profiles.withColumn("nickname", F.concat(F.lit("new "), F.coalesce("nickname", F.lit(""))))
    for profiles in (t.user_profiles, renamed):
        got = jobs.inactive_from_state(spark, paths, profiles)
        assert _rows(got) == _rows(visits.inactive_users(t.page_visits, profiles))


def test_follower_loss_alerts_resume(spark, tmp_path, small_dir):
    paths = _run_in_two_parts(spark, tmp_path, small_dir, "unfollow_events", UNFOLLOW_EVENTS, jobs.start_follower_losses)
    lost = {}
    for r in TableSet(spark, small_dir).unfollow_events.collect():
        if r.unfollow_time is not None:
            lost.setdefault(r.followee_id, []).append(r.unfollow_time)
    for window, least in ((24, 10), (100, 4)):
        expected = [
            (user, hour, n)
            for user, hours in lost.items()
            for hour in set(hours)
            if (n := sum(hour - window < h <= hour for h in hours)) >= least
        ]
        assert expected and _rows(jobs.follower_loss_alerts(spark, paths, window, least)) == sorted(expected, key=repr)


def test_keyed_tables_are_empty_before_the_first_batch(spark, tmp_path):
    paths = jobs.StreamPaths.under(str(tmp_path))
    assert jobs.follower_loss_alerts(spark, paths).count() == 0


def test_dedup_visits_across_restarts(spark, tmp_path, small_dir):
    paths = _run_in_two_parts(spark, tmp_path, small_dir, "page_visits", PAGE_VISITS, jobs.start_dedup_visits)
    src = tmp_path / "page_visits-source"
    # Re-deliver the first chunk's rows after the restart: all are copies.
    first = sorted(os.listdir(src))[0]
    pq.write_table(pq.read_table(os.path.join(src, first)), os.path.join(src, "chunk-999.parquet"))
    jobs.start_dedup_visits(jobs.read_stream(spark, str(src), PAGE_VISITS), paths).awaitTermination()
    got = spark.read.schema(nullable(PAGE_VISITS)).parquet(paths.output)
    expected = TableSet(spark, small_dir).page_visits.distinct()
    assert got.count() == got.select("action_id").distinct().count()
    assert _rows(got) == _rows(expected)


def test_late_visits_flags(spark, tmp_path, small_dir):
    paths = _run_in_two_parts(
        spark, tmp_path, small_dir, "page_visits", PAGE_VISITS,
        lambda stream, p: jobs.start_late_visits(stream, p, lateness=24),
    )
    rows = spark.read.parquet(f"{paths.output}/rows").select("action_id", "latest_seen", "is_late")
    # The same flags from a plain loop over the files in the order they arrived.
    expected, latest = [], None
    files = sorted((tmp_path / "page_visits-source").iterdir(), key=lambda f: (f.stat().st_mtime_ns // 1_000_000, f.name))
    for file in files:
        for r in pq.read_table(file).select(["action_id", "action_time"]).to_pylist():
            hour = r["action_time"]
            late = hour is not None and latest is not None and hour < latest - 24
            expected.append((r["action_id"], latest, late))
            latest = hour if latest is None else max(latest, hour or latest)
    assert _rows(rows) == sorted(expected, key=repr)
    assert any(late for _, _, late in expected)


@pytest.mark.parametrize(
    "run",
    [jobs.run_stream_page_visit_counts, jobs.run_stream_dedup_visits, jobs.run_stream_late_visits],
)
def test_whole_table_runs(spark, tiny_dir, run):
    assert run(spark, tiny_dir).count() > 0


def test_table_stream_reads_files_folders_and_uris_alike(spark, small_dir, tmp_path):
    folder = str(tmp_path)
    expected = spark.read.parquet(f"{small_dir}/page_visits.parquet")
    expected.repartition(3).write.parquet(f"{folder}/page_visits.parquet")
    for n, place in enumerate((small_dir, folder, f"file://{folder}")):
        stream = jobs.table_stream(spark, place, "page_visits", PAGE_VISITS)
        out = f"{folder}/out-{n}"
        writer = stream.writeStream.option("checkpointLocation", f"{folder}/state-{n}").trigger(availableNow=True)
        writer.format("parquet").start(out).awaitTermination()
        assert spark.read.parquet(out).count() == expected.count()
