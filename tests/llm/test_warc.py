"""Archives written, read back and compared with their pages."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re

from salesgrid.llm.warc import archived_pages, read_archives, write_archives


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_round_trip(spark, tmp_path):
    texts = ["<p>é</p>", "a\r\n\r\nb", "\r\n", "\r\n\r\n", "", None, "x\r\n\r\n\r\n", "0\r\n\r\n", "WARC/1.1\r\n\r\n", "é€" * 60_000]
    rows = [(i, f"http://a/{i}", t, 1) for i, t in enumerate(texts + texts[:3] + texts[-1:])]
    rows += [rows[-1], (99, None, "no address", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, block int")
    path = str(tmp_path / "archives")
    write_archives(pages, path, segment_bytes=50_000)
    got = read_archives(spark, path).collect()
    assert len(got) == len(rows)
    want = {i: (t or "").encode() for i, _, t, _ in rows}
    of = lambda record: record and int(record.split(":")[2])
    largest = {p: i for i, p in sorted(want.items())}
    for r in got:
        payload = want[of(r.record_id)]
        assert r.digest == "sha1:" + sha1(payload) and r.stated_length == len(payload)
        if r.type == "response":
            assert r.payload == payload and largest[payload] == of(r.record_id) and r.refers_to is None
        else:
            assert r.type == "revisit" and of(r.refers_to) == largest[payload] != of(r.record_id)


def test_revisits_state_their_profile_and_records_their_date(spark, tmp_path):
    before = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    pages = spark.createDataFrame([(1, "http://a", "same"), (2, "http://b", "same"), (3, "http://c", "x" * 500)],
                                  "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "archives"), segment_bytes=300)
    text = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "archives").glob("*.gz")).decode()
    heads = [h for h in text.split("\r\n\r\n") if h.startswith("WARC/1.1")]
    assert len(heads) == 5
    assert all(("WARC-Type: revisit" in h) == ("identical-payload-digest" in h) for h in heads)
    dates = [dt.datetime.fromisoformat(re.search("WARC-Date: (.*Z)", h)[1]) for h in heads]
    assert all(before <= d <= dt.datetime.now(dt.timezone.utc) for d in dates)


def test_missing_and_broken_parts(spark, tmp_path):
    record = lambda fields, block: (b"WARC/1.1\r\n" + b"".join(b"%s: %s\r\n" % f for f in fields.items())
                                    + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n")
    part = lambda n, of, block, **more: record({b"WARC-Type": b"continuation", b"WARC-Segment-Number": b"%d" % n,
                                                b"WARC-Segment-Origin-ID": of, **{k.encode(): v for k, v in more.items()}}, block)
    first = lambda i, block: record({b"WARC-Type": b"response", b"WARC-Record-ID": i, b"WARC-Segment-Number": b"1"}, block)
    total = "WARC-Segment-Total-Length"
    data = [part(3, b"<a>", b"\r\n\xff\xfe!", **{total: b"17"}), first(b"<a>", b"H: 1\r\n\r\n"), part(2, b"<a>", b"abcd"),
            first(b"<b>", b"H\r\n\r\nx"), part(3, b"<b>", b"z", **{total: b"8"}),
            record({b"WARC-Type": b"response", b"WARC-Record-ID": b"<c>"},
                   b"Transfer-Encoding: chunked\r\n\r\n5;x=1\r\nab\r\nc\r\n2\r\nde\r\n0\r\n\r\n"),
            record({b"WARC-Type": b"response", b"WARC-Record-ID": b"<d>"}, b"Transfer-Encoding: chunked\r\n\r\n9\r\nabc"),
            b"no record\r\n\r\n", record({b"WARC-Type": b"response", b"WARC-Record-ID": b"<e>"}, b"H\r\n\r\nlast"),
            record({b"WARC-Record-ID": b"<f>"}, b"cut off here")[:-12]]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in data))
    got = {r.record_id: r.payload for r in read_archives(spark, str(tmp_path)).collect()}
    assert got == {"<a>": b"abcd\r\n\xff\xfe!", "<b>": None, "<c>": b"ab\r\ncde", "<d>": None, "<e>": b"last"}


def test_all_pages(spark, small_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    largest = {p: i for i, p in sorted(pages.items())}
    want = {(i, len(p), sha1(p), *(("response", None) if largest[p] == i else ("revisit", largest[p]))) for i, p in pages.items()}
    got = archived_pages(spark, small_dir).collect()
    assert len(got) == len(pages) and {tuple(r) for r in got} == want
