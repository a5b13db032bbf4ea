"""Small operators on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from followlens.functions import format_record, parse_int, parse_long, split_drop_trailing, trim_control
from followlens.operators import relational as rel
from followlens.sources.delimited import PROFILE_LAYOUT, FOLLOW_LAYOUT, read_sources


def test_split_like_java(spark):
    df = spark.createDataFrame([("a,,b,,",), ("",), (",,,",), (",a",)], "s string")
    got = [r.f for r in df.select(split_drop_trailing(F.col("s"), ",").alias("f")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"]]


def test_split_fields_variants(spark):
    from followlens.functions.text import split_fields

    df = spark.createDataFrame([("k\tv\tw\t",)], "s string")
    row = df.select(
        split_fields(F.col("s"), "\t").alias("a"),
        split_fields(F.col("s"), "\t", keep_trailing=True).alias("b"),
        split_fields(F.col("s"), "\t", limit=2).alias("c"),
    ).first()
    assert row.a == ["k", "v", "w"]
    assert row.b == ["k", "v", "w", ""]
    assert row.c == ["k", "v\tw\t"]


def test_clean_and_parse(spark):
    from followlens.functions.parse import clean_and_parse

    df = spark.createDataFrame([("\t 42 \r",)], "s string")
    row = df.select(clean_and_parse(F.col("s")).alias("t"), clean_and_parse(F.col("s"), as_int=True).alias("n")).first()
    assert (row.t, row.n) == ("42", 42)


def test_trim_control_keeps_no_break_space(spark):
    df = spark.createDataFrame([("\t x \r\n",), (" x ",), (None,)], "s string")
    got = [r.t for r in df.select(trim_control(F.col("s")).alias("t")).collect()]
    assert got == ["x", " x ", None]


def test_strict_integers(spark):
    df = spark.createDataFrame([(" 12 ",), ("+3",), ("-0",), ("1e3",), ("2147483648",), ("0x1",)], "s string")
    got = [(r.l, r.i) for r in df.select(parse_long(F.col("s")).alias("l"), parse_int(F.col("s")).alias("i")).collect()]
    assert got == [(12, 12), (3, 3), (0, 0), (None, None), (2147483648, None), (None, None)]


def test_format_record_never_shifts(spark):
    df = spark.createDataFrame([(1, None, "x")], "a int, b string, c string")
    assert df.select(format_record([F.col("a"), F.col("b"), F.col("c")], ",").alias("l")).first().l == "1,,x"


def test_full_join_defaults_and_lookups(spark):
    left = spark.createDataFrame([(1, 10), (2, 20)], "k int, n int")
    right = spark.createDataFrame([(2, "b"), (3, "c")], "k int, name string")
    got = sorted(map(tuple, rel.full_join_defaults(left, right, "k", {"n": 0, "name": "UNKNOWN"}).collect()))
    assert got == [(1, 10, "UNKNOWN"), (2, 20, "b"), (3, 0, "c")]
    stored_nulls = left.withColumn("n", F.lit(None).cast("int")), right.withColumn("name", F.lit(None).cast("string"))
    got = {r.k: (r.n, r["name"]) for r in rel.full_join_defaults(*stored_nulls, "k", {"n": 0, "name": "UNKNOWN"}).collect()}
    assert got == {1: (None, "UNKNOWN"), 2: (None, None), 3: (0, None)}
    inner = rel.lookup_inner(left, right.withColumnRenamed("k", "id"), "k", "id", ["name"]).collect()
    assert [(r.k, r.name) for r in inner] == [(2, "b")]


def test_filter_groups_and_order(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (10,)], "k int")
    kept = rel.filter_groups(df, "k", [F.count(F.lit(1)).alias("n")], F.col("n") >= 2).collect()
    assert [(r.k, r.n) for r in kept] == [(1, 2)]
    assert [r.k for r in rel.order_by_key(df.distinct(), "k", as_text=True).collect()] == [1, 10, 2]
    assert [r.k for r in rel.order_by_key(df.distinct(), "k").collect()] == [1, 2, 10]


def test_newest_and_oldest_by_key(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (2, 1, None)], "k int, t int, v string")
    assert sorted(map(tuple, rel.newest_by_key(df, "k", ["t"], ["v"]).collect())) == [(1, "b"), (2, None)]
    assert sorted(map(tuple, rel.oldest_by_key(df, "k", ["t"], ["v"]).collect())) == [(1, "a"), (2, None)]


def test_read_sources(spark, tmp_path):
    p = tmp_path / "p"
    f = tmp_path / "f"
    p.mkdir()
    f.mkdir()
    # Made-up drops of two layouts.
    (p / "a.txt").write_text("1,ann,Analyst,3,Chess\nbad line\n", encoding="utf-8")
    (f / "b.txt").write_text("7,1,2,5,hi\n", encoding="utf-8")
    df = read_sources(spark, {"profiles": (str(p), PROFILE_LAYOUT), "follows": (str(f), FOLLOW_LAYOUT)})
    rows = {r.source: r for r in df.collect()}
    assert set(rows) == {"profiles", "follows"}
    assert rows["profiles"].nickname == "ann" and rows["profiles"].follow_id is None
    assert rows["follows"].followee_id == 2 and rows["follows"].user_id is None
