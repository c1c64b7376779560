import base64
import hashlib
import random

import pytest

from fleetlake.llm import warc
from fleetlake.llm.warc import frame_chunks, read_archives, unframe_chunks, write_archives
from fleetlake.session import new_path


def round_trip(spark, rows, least_bytes=0):
    path = new_path(spark, "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, payload int").repartition(3), path, least_bytes)
    return read_archives(spark, path).collect()


def brute_force(rows, least_bytes=0):
    want = []
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        same = [i for i, _, other, _ in rows if (other or "").encode() == payload and i is not None]
        first = min(same, default=None) if len(payload) >= least_bytes else page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((page_id, len(payload), digest, *(("response", None) if first == page_id else ("revisit", first))))
    return sorted(want, key=str)


#: Made-up pages, some with text that looks like an archive or like chunk framing.
PAGES = [None, "", "", "<p>a</p>", "<p>a</p>", "WARC/1.1", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "0\r\n\r\n",
         "é" * 40_000, "é" * 40_000, "日本" * 9_000 + "WARC/1.1\r\n" * 3_000, "\x00\r\n", "end\r\n\r\n"]


@pytest.mark.parametrize("least_bytes", [0, 9])
def test_pages_survive_the_archives(spark, least_bytes):
    rows = [(i, f"http://example.com/{i}?q=é WARC/1.1", html, 1) for i, html in enumerate(PAGES)]
    rows += [(100 + i, None, "copy", None) for i in range(60)] + [(None, "no id", "copy", None), (None, "", "alone", None)]
    random.Random(1).shuffle(rows)
    got = round_trip(spark, rows, least_bytes)
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got], key=str) == brute_force(rows, least_bytes)
    assert all(r.intact for r in got)
    texts = {i: (html or "").encode() for i, _, html, _ in rows if i is not None}
    assert all(bytes(r.payload) == texts[r.page_id] for r in got if r.record_type == "response" and r.page_id is not None)


def test_repeated_rows_are_all_read(spark):
    long_page = "long " * 20_000
    got = round_trip(spark, [(1, "u", long_page, 1)] * 3 + [(1, "u", "other", 1), (2, "u", long_page, 1)])
    assert sorted((r.page_id, r.payload_bytes, r.record_type) for r in got) == [(1, 5, "response"), *[(1, 100_000, "response")] * 3, (2, 100_000, "revisit")]


def test_no_pages(spark):
    assert round_trip(spark, []) == []


def test_small_splits_read_every_record_once(spark):
    rows = [(i, "u", f"{i} " * (i * 37 % 900), 0) for i in range(300)]
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "10007")
        got = round_trip(spark, rows)
    finally:
        spark.conf.set(key, before)
    assert sorted((r.page_id, r.payload_bytes) for r in got) == [(i, len(html)) for i, _, html, _ in rows]


def test_lost_segment_is_noticed(spark):
    path = new_path(spark, "archives")
    write_archives(spark.createDataFrame([(1, "u", "long " * 20_000), (2, "u", "short")], "page_id long, url string, html string"), path)
    text = spark.read.option("lineSep", "WARC/1.1\r\n").text(path).filter("value != '' AND value NOT LIKE '%Segment-Number: 2%'")
    text.selectExpr("concat('WARC/1.1\r\n', value)").write.option("lineSep", "\r\n").text(damaged := new_path(spark, "damaged"))
    assert {r.page_id: r.intact for r in read_archives(spark, damaged).collect()} == {1: False, 2: True}


def test_chunks_hide_version_lines():
    for size in (0, 1, warc.CHUNK_BYTES - 3, warc.CHUNK_BYTES, 3 * warc.CHUNK_BYTES + 1):
        payload = b"x" * size + b"WARC/1.1\r\n" * 5
        framed = frame_chunks(payload)
        assert b"WARC/1.1" not in framed and unframe_chunks(framed) == payload
