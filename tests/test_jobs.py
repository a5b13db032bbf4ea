"""Report, load and merge jobs: line formats, order, refusal to overwrite,
quarantine tables and idempotent merges."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from followlens import cli, jobs, runs
from followlens.sources.reports import read_report_back, write_report


def _lines(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_hobby_frequency_report_is_ordered_by_bytes(spark, small_dir, tmp_path):
    out = str(tmp_path / "hobbies")
    jobs.write_report(spark, "hobby_frequency", small_dir, out)
    lines = _lines(out)
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    expected = {(r.hobby, r.n_users) for r in runs.run_hobby_frequency(spark, small_dir).collect()}
    assert {(k, int(v)) for k, v in (line.rsplit("\t", 1) for line in lines)} == expected


def test_report_refuses_existing_folder(spark, small_dir, tmp_path):
    out = str(tmp_path / "twice")
    jobs.write_report(spark, "inactive_users", small_dir, out)
    with pytest.raises(PySparkException):
        jobs.write_report(spark, "inactive_users", small_dir, out)


def test_inactive_users_report_ordered_by_id(spark, small_dir, tmp_path):
    out = str(tmp_path / "inactive")
    jobs.write_report(spark, "inactive_users", small_dir, out)
    ids = [int(line.split(",")[0]) for line in _lines(out)]
    assert ids == sorted(ids) and len(ids) == runs.run_inactive_users(spark, small_dir).count()


def test_top_pages_report_in_rank_order(spark, small_dir, tmp_path):
    out = str(tmp_path / "top")
    jobs.write_report(spark, "top_pages", small_dir, out)
    ranked = runs.run_top_pages(spark, small_dir).orderBy("rank").collect()
    assert [int(line.split(",")[0]) for line in _lines(out)] == [r.page_id for r in ranked]


def test_activity_summary_report_reads_back(spark, small_dir, tmp_path):
    out = str(tmp_path / "activity")
    jobs.write_report(spark, "activity_summary", small_dir, out)
    back = {(r.key, r.value) for r in read_report_back(spark, out).collect()}
    expected = {
        (str(r.user_id), f"{r.n_actions}, {r.n_pages}") for r in runs.run_activity_summary(spark, small_dir).collect()
    }
    assert back == expected


def test_read_report_back_splits_at_first_tab(spark, tmp_path):
    folder = tmp_path / "report"
    folder.mkdir()
    (folder / "part-00000").write_text("a\tb\tc\n\nno tab\nk\t\nk\t\n", encoding="utf-8")
    rows = sorted(map(tuple, read_report_back(spark, str(folder)).collect()))
    assert rows == [("a", "b\tc"), ("k", ""), ("k", "")]


def test_a_report_comes_back_as_written(spark, tmp_path):
    # Made-up keys that other line rules would cut or change.
    rows = [("\ufeffmark", "1"), ("a\rb", "2"), ("\r", "3"), ("tail\r", "x\r"), ("", "4"), ("\u2028", "5")]
    out = str(tmp_path / "words")
    write_report(spark.createDataFrame(rows, "key string, value string").coalesce(1), out, F.concat_ws("\t", "key", "value"))
    assert sorted(map(tuple, read_report_back(spark, out).collect())) == sorted(rows)


@pytest.mark.parametrize("name", sorted(jobs.REPORTS))
def test_every_report_writes(spark, tiny_dir, tmp_path, name):
    out = str(tmp_path / name)
    jobs.write_report(spark, name, tiny_dir, out)
    assert len(_lines(out)) == runs.__dict__[f"run_{name}"](spark, tiny_dir).count()


def test_load_drop_writes_rows_and_quarantine(spark, small_dir, tmp_path):
    out = str(tmp_path / "follows")
    jobs.load_drop(spark, "follows", small_dir, out)
    rows = spark.read.parquet(f"{out}/rows")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    total = runs.TableSet(spark, small_dir).follow_lines.count()
    assert rows.count() + quarantine.count() == total
    assert rows.count() == runs.run_load_follow_lines(spark, small_dir).count()
    assert quarantine.where("reason IS NULL").count() == 0
    assert set(quarantine.columns) == {"file_name", "byte_offset", "line", "reason"}


def test_load_drop_fail_mode(spark, small_dir, tmp_path):
    with pytest.raises(PySparkException):
        jobs.load_drop(spark, "visits", small_dir, str(tmp_path / "visits"), mode="fail")


def test_merge_jobs_are_repeatable(spark, small_dir, tmp_path):
    jobs.merge_profiles(spark, small_dir, str(tmp_path / "p1"))
    jobs.merge_profiles(spark, small_dir, str(tmp_path / "p2"))
    one = sorted(map(tuple, spark.read.parquet(str(tmp_path / "p1" / "table")).collect()), key=repr)
    two = sorted(map(tuple, spark.read.parquet(str(tmp_path / "p2" / "table")).collect()), key=repr)
    assert one == two
    ids = [r[0] for r in one]
    assert len(ids) == len(set(ids))
    jobs.merge_follows(spark, small_dir, str(tmp_path / "f1"))
    merged = spark.read.parquet(str(tmp_path / "f1" / "table"))
    assert merged.count() == merged.select("follow_id").distinct().count()


def test_cli_report(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "cli-words")
    cli.main(["report", "word_count", "--tables", tiny_dir, "--out", out])
    assert len(_lines(out)) == runs.run_word_count(spark, tiny_dir).count()


def test_word_count_report_from_text_files(spark, tmp_path):
    notes = tmp_path / "notes"
    notes.mkdir()
    (notes / "a.txt").write_text("b a\na  \n\n", encoding="utf-8")
    out = str(tmp_path / "words")
    cli.main(["report", "word_count", "--lines", str(notes), "--out", out])
    assert _lines(out) == ["\t1", "a\t2", "b\t1"]


def test_cli_stream_once(spark, tiny_dir, tmp_path):
    import shutil

    source = tmp_path / "visits"
    source.mkdir()
    shutil.copy(os.path.join(tiny_dir, "page_visits.parquet"), source / "part-0.parquet")
    state = str(tmp_path / "state")
    cli.main(["stream", "page_visit_counts", "--source", str(source), "--state", state, "--once"])
    from followlens.streaming import jobs as stream_jobs

    got = stream_jobs.read_keyed_table(spark, stream_jobs.StreamPaths.under(state), "page_id bigint, n_visits bigint")
    expected = runs.run_page_visit_counts(spark, tiny_dir).select("page_id", "n_visits")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_report_takes_parameters_from_the_command_line(spark, small_dir, tmp_path):
    out = str(tmp_path / "chess")
    cli.main(["report", "users_with_hobby", "--hobby", "Chess", "--tables", small_dir, "--out", out])
    lines = _lines(out)
    assert lines and all(line.startswith("Chess\t") for line in lines)
    with pytest.raises(SystemExit):
        cli.main(["report", "users_with_hobby", "--k", "3", "--tables", small_dir, "--out", str(tmp_path / "no")])
