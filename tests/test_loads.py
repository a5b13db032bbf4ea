"""Parsing raw drops: which lines are kept, what they parse to, why the
others are rejected, and the merges built on top."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from followlens.plans import loads
from followlens.schemas import FOLLOW_EDGES, RAW_LINES, USER_PROFILES, nullable
from followlens.sources import delimited


def _lines(spark, texts, file_name="drop/part-0.txt"):
    rows = [(file_name, i * 100, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, nullable(RAW_LINES))


# Made-up drop lines, deliberately corrupted: padding, signs, bad numbers,
# quotes, a byte-order mark, a header, a comment and a semicolon.
PROFILE_CASES = [
    ("1,a,b,3,H,extra", (1, "a", "b", 3, "H")),
    ("2,a,b, 3 ,H", (2, "a", "b", 3, "H")),
    ("\t7,a,b,3,H", (7, "a", "b", 3, "H")),
    ("+8,a,b,-3,H\r", (8, "a", "b", -3, "H")),
    ("9, a ,b ,3,H ", (9, " a ", "b ", 3, "H ")),
    ("3,a,b,3", None),
    ("4,a,b,3,", None),
    ("x,a,b,3,H", None),
    ("x17,a,b,3,H", None),
    ("1.5,a,b,3,H", None),
    ("NaN,a,b,3,H", None),
    ("１２,a,b,3,H", None),
    ("12345678901234567890,a,b,3,H", None),
    ("5,a,b,3000000000,H", None),
    ('5,"a,b",c,3,H', None),
    ("﻿6,a,b,3,H", None),
    ("user_id,nickname,job_title,region_code,hobby", None),
    ("", None),
    ("# a comment", None),
    ("6;a,b,3,H", None),
]


def test_profile_lines(spark):
    # Made-up drop lines covering padding, signs, bad numbers and quoting.
    df = _lines(spark, [t for t, _ in PROFILE_CASES])
    kept = delimited.load_profile_lines(df).orderBy("byte_offset").collect()
    expected = [(i * 100, want) for i, (_, want) in enumerate(PROFILE_CASES) if want is not None]
    assert [(r.byte_offset, (r.user_id, r.nickname, r.job_title, r.region_code, r.hobby)) for r in kept] == expected


def test_rejects_carry_a_reason(spark):
    df = _lines(spark, [t for t, _ in PROFILE_CASES])
    parsed = delimited.parse_lines(df, delimited.PROFILE_LAYOUT)
    rejected = delimited.rejected_lines(parsed).collect()
    assert len(rejected) == sum(1 for _, want in PROFILE_CASES if want is None)
    reasons = {r.line: r.reason for r in rejected}
    assert reasons["3,a,b,3"] == "fewer than 5 fields"
    assert reasons["5,a,b,3000000000,H"] == "region_code is not a int integer"
    assert all(r.reason for r in rejected)


def test_fail_mode_raises(spark):
    df = _lines(spark, ["1,a,b,3,H", "x,a,b,3,H"])
    with pytest.raises(PySparkException):
        delimited.load_profile_lines(df, mode="fail").collect()
    assert delimited.load_profile_lines(_lines(spark, ["1,a,b,3,H"]), mode="fail").count() == 1


def test_follow_description_with_comma(spark):
    df = _lines(spark, ["1,2,3,4,hello, world", "1,2,3,4,", "1,2,3,4,,x", "1,2,3,,d"])
    kept = delimited.load_follow_lines(df).collect()
    assert [(r.byte_offset, r.description) for r in kept] == [(0, "hello"), (200, "")]


def test_visit_type_with_comma_pushes_time(spark):
    df = _lines(spark, ["1,2,3,opened,7", "1,2,3,opened, twice,7", "1,2,3,a,b,7"])
    kept = delimited.load_visit_lines(df).collect()
    assert [(r.byte_offset, r.action_type, r.action_time) for r in kept] == [(0, "opened", 7)]


def test_merge_profile_updates_newest_wins(spark):
    table = spark.createDataFrame(
        [(1, "old", "t", 1, "h"), (2, "keep", "t", 2, "h")], nullable(USER_PROFILES)
    )
    # Made-up drop: user 1 updated twice, user 3 new, later file names newer.
    drop = spark.createDataFrame(
        [
            ("b.txt", 0, "1,newest,,5,"),
            ("a.txt", 50, "1,older,t,4,x"),
            ("a.txt", 0, "3,new,t,3,y"),
        ],
        nullable(RAW_LINES),
    )
    kept = delimited.load_profile_lines(drop)
    merged = loads.merge_profile_updates(table, kept)
    got = {r.user_id: tuple(r) for r in merged.collect()}
    # "1,newest,,5," has only four fields: rejected, so a.txt:50 wins.
    assert got == {1: (1, "older", "t", 4, "x"), 2: (2, "keep", "t", 2, "h"), 3: (3, "new", "t", 3, "y")}
    again = loads.merge_profile_updates(merged, kept)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_merge_follow_lines_adds_new_ids_once(spark):
    edges = spark.createDataFrame([(10, 1, 2, 5, "x")], nullable(FOLLOW_EDGES))
    drop = spark.createDataFrame(
        [("a", 0, "10,9,9,9,dup"), ("a", 10, "11,1,3,6,new"), ("b", 0, "11,1,3,6,new")],
        nullable(RAW_LINES),
    )
    merged = loads.merge_follow_lines(edges, delimited.load_follow_lines(drop))
    assert sorted(map(tuple, merged.collect())) == [(10, 1, 2, 5, "x"), (11, 1, 3, 6, "new")]
    again = loads.merge_follow_lines(merged, delimited.load_follow_lines(drop))
    assert again.count() == 2


def test_tagged_sources_cut_to_one_layout(spark, small_dir):
    from followlens.sources.tables import TableSet

    t = TableSet(spark, small_dir)
    tagged = loads.tagged_sources(t.profile_lines, t.follow_lines)
    profiles = tagged.where(F.col("source") == "profiles").select(
        "user_id", "nickname", "job_title", "region_code", "hobby", "file_name", "byte_offset"
    )
    direct = delimited.load_profile_lines(t.profile_lines)
    assert sorted(map(tuple, profiles.collect())) == sorted(map(tuple, direct.collect()))


def test_read_text_lines_offsets(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    # Made-up raw file: a byte-order mark, a multi-byte character, a CRLF line.
    (folder / "part-0.txt").write_bytes("﻿1,é,b,3,H\n2,a,b,3,H\r\n\n3,a,b,3,H\n".encode("utf-8"))
    lines = delimited.read_text_lines(spark, str(folder)).orderBy("byte_offset").collect()
    assert [(r.byte_offset, r.line) for r in lines] == [
        (0, "﻿1,é,b,3,H"),
        (14, "2,a,b,3,H\r"),
        (25, ""),
        (26, "3,a,b,3,H"),
    ]
    kept = delimited.load_profile_lines(delimited.read_text_lines(spark, str(folder))).collect()
    assert sorted(r.user_id for r in kept) == [2, 3]


def test_text_lines_do_not_depend_on_splits(spark, tmp_path):
    # Made-up raw file with a byte-order mark, carriage returns, empty and long
    # lines, and text after the last line feed.
    lines = ["\ufefffirst"] + [("é" * (i % 90)) + ("\r" if i % 7 == 0 else "") + f"{i}\rx" * (i % 3) for i in range(400)]
    folder = tmp_path / "notes a+b"
    (folder / "sub").mkdir(parents=True)
    (folder / "sub" / "one.txt").write_bytes("\n".join([*lines, "end"]).encode("utf-8"))
    (folder / "two.txt").write_bytes(b"x\n\ny\n")
    expected, offset = [("two.txt", 0, "x"), ("two.txt", 2, ""), ("two.txt", 3, "y")], 0
    for line in [*lines, "end"]:
        expected.append(("sub/one.txt", offset, line))
        offset += len(line.encode("utf-8")) + 1
    for size in ("1000", "134217728"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = delimited.read_text_folder(spark, str(folder)).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert sorted(map(tuple, got)) == sorted(expected)
