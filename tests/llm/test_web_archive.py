"""WARC archives: exact round trip, shared payloads, damaged records."""

import base64
import gzip
import hashlib
import io

from kiln.llm import web_archive

# Made-up pages: nulls, empty and very long payloads, repeated payloads and rows, header-like text.
PAGES = [
    (1, "https://a.example/1", "<p>same</p>"),
    (2, "https://a.example/2", "<p>same</p>"),
    (9, "https://a.example/9\r\nX: y", "<p>same</p>"),
    (3, None, None),
    (4, "https://a.example/4", ""),
    (5, "https://a.example/é", "é\r\n\r\nWARC/1.1\r\n" * 40_000),
    (6, "https://a.example/6", "single"),
    (6, "https://a.example/6", "single"),
    (None, "https://a.example/none", "<p>same</p>"),
]


def pages(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")


def test_round_trip(spark, tmp_path):
    written = web_archive.write_archives(web_archive.with_revisits(pages(spark)), str(tmp_path / "out"), archive_bytes=2000)
    assert sum(r.n_records for r in written.collect()) == len(PAGES)
    rows = web_archive.read_archives(written).collect()
    assert not [r.error for r in rows if r.error]
    largest = {html or "": max(i for i, _, h in PAGES if i and (h or "") == (html or "")) for _, _, html in PAGES}
    found = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload)) for r in rows)
    expected = []
    for i, _, html in PAGES:
        data = (html or "").encode()
        response = i == largest[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        refers = None if response else f"urn:page:{largest[html or '']}"
        expected.append((f"urn:page:{i or ''}", "response" if response else "revisit", refers, len(data), digest, data if response else None))
    key = lambda r: (r[0], r[1])
    assert sorted(found, key=key) == sorted(expected, key=key)
    assert {r.url for r in rows} == {"https://a.example/9%0D%0AX: y" if i == 9 else url for i, url, _ in PAGES}


def test_small_payloads_are_never_shared(spark):
    rows = web_archive.with_revisits(pages(spark), min_bytes=12).collect()
    assert not [r for r in rows if r.refers_to]


def test_empty_table(spark, tmp_path):
    none = web_archive.with_revisits(pages(spark, []))
    assert web_archive.read_archives(web_archive.write_archives(none, str(tmp_path / "none"))).count() == 0


def test_each_record_is_a_member(spark):
    packed = web_archive.pack_record("urn:page:1", None, b"abc", None, "2026-01-01T00:00:00Z")
    assert gzip.decompress(packed).endswith(b"Content-Length: 3\r\n\r\nabc\r\n\r\n")


def test_damaged_records_are_reported_and_reading_goes_on(spark, tmp_path):
    member = lambda i, data: web_archive.pack_record(f"urn:page:{i}", "u", data, None, "2026-01-01T00:00:00Z")
    wrong = gzip.compress(gzip.decompress(member(2, b"abc")).replace(b"\r\n\r\nabc", b"\r\n\r\nabd"))
    longer = gzip.compress(gzip.decompress(member(3, b"abc")) + b"more")
    broken = bytearray(member(4, bytes(range(256)) * 50))
    broken[60:80] = bytes(20)
    whole = [member(1, b"x"), wrong, longer, bytes(broken), member(5, b"y" * 10**6), member(6, b"cut")[:-9]]
    path = tmp_path / "damaged.warc.gz"
    path.write_bytes(b"".join(whole))
    rows = web_archive.read_archives(spark.createDataFrame([(str(path),)], "archive string")).collect()
    assert [r.record_id for r in rows if not r.error] == ["urn:page:1", "urn:page:5"]
    assert len([r for r in rows if r.error]) == 4
    assert [r.position for r in rows] == [sum(map(len, whole[:i])) for i in range(6)]


def test_the_reader_holds_bounded_pieces():
    data = gzip.compress(bytes(50 << 20))
    members = web_archive.Members(io.BytesIO(data))
    members.start()
    total = 0
    while piece := members.piece():
        assert len(piece) <= web_archive.PIECE
        total += len(piece)
    assert total == 50 << 20
