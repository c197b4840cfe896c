import gzip
import hashlib
from base64 import b32encode

from postwave.llm import warc


def sha1(data):
    return b32encode(hashlib.sha1(data).digest()).decode()


def test_archives_keep_every_payload(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 300 + "end"
    html = {1: "<p>a</p>", 2: "", 3: None, 4: long, 5: "<p>a</p>", 6: long[:-1] + "\n", 7: "\r", 8: "<p>a</p>", 9: long}
    rows = [(i, f"http://a.example/{i} b" if i % 2 else None, h) for i, h in html.items()] + [(8, "http://a.example", "<p>a</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS size")
    path = f"{tmp_path}/archives"
    warc.write_archives(pages, path, chunk=1000)
    found = {}
    for row in warc.read_archives(spark, path).collect():
        found.setdefault(row.record_id, {})[row.chunk] = row
    name = "<urn:page:{}:1>".format
    assert set(found) == set(map(name, html))
    for page, text in html.items():
        data, chunks = (text or "").encode(), found[name(page)]
        last = chunks[max(chunks)]
        twins = max(i for i, h in html.items() if (h or "") == (text or ""))
        assert [r.chunk for r in chunks.values() if r["last"]] == [max(chunks)]
        assert (last.payload_bytes, last.payload_digest) == (len(data), sha1(data))
        assert (last.record_type, last.refers_to) == (("response", None) if page == twins else ("revisit", name(twins)))
        if page == twins:
            assert b"".join(bytes(chunks[i].payload) for i in sorted(chunks)) == data
    assert len(found[name(9)]) > 10 and all(len(r.payload) <= 2000 for r in found[name(9)].values())


def test_small_payloads_may_all_be_stored(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (None, None, "abc"), (3, None, "abc")],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/a", least_bytes=3)
    rows = warc.read_archives(spark, f"{tmp_path}/a").collect()
    name = "<urn:page:{}:1>".format
    assert {(r.record_id, r.refers_to) for r in rows} == {
        (name(1), None), (name(2), None), (name("none"), name(3)), (name(3), None)}
    report = {(r.page_id, r.refers_to) for r in warc.archive_report(pages).collect()}
    assert report == {(1, 2), (2, None), (None, 3), (3, None)}
    assert warc.archive_report(pages.limit(0)).count() == 0


def test_archives_of_other_writers_are_read(spark, tmp_path):
    """Made-up records as crawlers write them: other kinds, other letter case, one gzip member each, a cut-off end."""
    def record(kind, name, block, *more):
        head = [b"WARC/1.0", b"WARC-Type: " + kind, b"warc-record-id: <urn:uuid:" + name + b">", *more,
                b"Content-Length: %d" % len(block)]
        return b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"
    http = b"Content-Type: application/http; msgtype=response"
    body = b"\xff\x00line\nWARC/1.0\r\n" * 500
    records = [
        record(b"warcinfo", b"0", b"software: crawler\r\n"),
        record(b"request", b"1", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", b"Content-Type: application/http; msgtype=request"),
        record(b"response", b"2", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + body, http),
        record(b"revisit", b"3", b"HTTP/1.1 200 OK\r\ncontent-length: 8500\r\n\r\n", http,
               b"WARC-Refers-To: <urn:uuid:2>", b"WARC-Payload-Digest: sha1:" + sha1(body).encode()),
        record(b"revisit", b"4", b""),
        record(b"response", b"5", b"HTTP/1.1 204 No Content\r\n\r\n", http),
        record(b"response", b"6", b"HTTP/1.1 200 OK\r\n\r\n" + body, http)[:-3000],
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = warc.read_archives(spark, str(tmp_path), chunk=1000).collect()
    chunks = [r for r in rows if r.record_id == "<urn:uuid:2>"]
    assert b"".join(bytes(r.payload) for r in chunks) == body and max(len(r.payload) for r in chunks) == 1000
    assert [(r.record_id[10:-1], r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows if r["last"]] == [
        ("2", "response", None, len(body), sha1(body)), ("3", "revisit", "<urn:uuid:2>", 8500, sha1(body)),
        ("4", "revisit", None, None, None), ("5", "response", None, 0, sha1(b""))]
    assert rows[-1].record_id == "<urn:uuid:6>" and rows[-1].payload_bytes < len(body)
