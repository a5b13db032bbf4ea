from __future__ import annotations

import base64
import gzip
import hashlib
import re

from followlens.llm import web_archive

from .rows import stored


def test_round_trip_through_the_index(spark, tmp_path):
    html = [None, "", "é <p>" * 9000, *[f"<p>{i % 40}</p>" for i in range(300)], "a\r\n\r\nb", "<p>7</p>"]
    urls = [None, "http://[bad", "https://a.example.com/x y\r\nX: 1?q=é", *[f"http://h{i % 5}.example.org/{i % 50}" for i in range(300)], "", "u"]
    ids = [None, *range(5000, 5000 + len(html) - 2), 5005]
    pages = spark.createDataFrame(list(zip(ids, urls, html, ids, strict=True)), "page_id bigint, url string, html string, digest bigint")
    pages = stored(pages.repartition(4), tmp_path / "pages")
    folder = str(tmp_path / "archive")
    captures = web_archive.write_archives(pages, folder)
    captures = captures.repartition(3)
    whole = web_archive.BLOCK_ENTRIES
    parts = web_archive.build_index(captures, folder, block_entries=7)
    assert whole > 7 and parts
    rows = web_archive.read_captures(captures, folder, parts).collect()
    assert len(rows) == len(html)
    key = lambda i: (i is None, i or 0)
    got = sorted((key(r.page_id and int(r.page_id)), r.payload_bytes, r.payload_digest) for r in rows)
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    assert got == sorted((key(i), len((t or "").encode()), digest(t)) for i, t in zip(ids, html, strict=True))
    for d in {r.payload_digest for r in rows}:
        same = [r for r in rows if r.payload_digest == d]
        first = [r for r in same if r.record_type == "response"]
        least = min((r.page_id for r in same if r.page_id), key=int)
        assert len(first) == 1 and first[0].page_id == least and first[0].refers_to is None
        assert all(r.refers_to == least for r in same if r.record_type == "revisit")


def test_revisits_name_the_record_of_their_response(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://x.org/{i}", "gone" if i % 3 else f"page {i}") for i in range(60)], "page_id bigint, url string, html string")
    for folder in (tmp_path / "a", tmp_path / "b"):
        web_archive.write_archives(stored(pages.repartition(3), f"{folder}-pages"), str(folder)).count()
    ids = []
    for folder in (tmp_path / "a", tmp_path / "b"):
        data = b"".join(gzip.decompress(f.read_bytes()) for f in folder.glob("*.warc.gz"))
        kinds = dict(zip(re.findall(rb"WARC-Record-ID: (\S+)", data), re.findall(rb"WARC-Type: (\S+)", data), strict=True))
        refers = re.findall(rb"WARC-Refers-To: (\S+)", data)
        assert len(refers) == 39 and {kinds[r] for r in refers} == {b"response"} and len(set(refers)) == 1
        ids += kinds
    assert len(set(ids)) == 120


def test_missing_captures_and_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    captures = web_archive.write_archives(none, str(tmp_path / "a"))
    parts = web_archive.build_index(captures, str(tmp_path / "a"))
    wanted = spark.createDataFrame([("com,example)/", "7")], "key string, capture string")
    (tmp_path / "a").mkdir(exist_ok=True)
    assert parts == [] and web_archive.read_captures(wanted, str(tmp_path / "a"), parts).count() == 0


def test_url_keys():
    assert web_archive.url_key("https://WWW.Example.com:80/a/b?x=1#top") == "com,example,www)/a/b?x=1"
    assert web_archive.url_key(None) == ")"
