"""Web archives: round trip, shared payloads, and reading single records."""

from __future__ import annotations

import hashlib
import os

import zstandard

from marketlake.llm.web_archives import page_of, read_archives, record_uri, write_archives

SHARED = "<p>" + "é" * 60 + "</p>"
# Made up for this test: shared, short, missing and repeated payloads, odd ids and URLs.
PAGES = [
    (5, "https://a.example/x y?q=ü", SHARED, "k"),
    (3, "https://a.example/1\r\nX: y", SHARED, "k"),
    (9, None, SHARED, None),
    (3, "https://a.example/1", SHARED, "k"),
    (7, "https://a.example/2", "short", "k"),
    (8, "https://a.example/3", "short", "k"),
    (-4, "", None, "k"),
    (2**62, "https://a.example/4", "", "k"),
    (None, "https://a.example/5", SHARED, "k"),
    (10, "https://a.example/6", "head\r\n\r\nbody\r\n\r\n" * 200_000, "k"),
]
SCHEMA = "page_id long, url string, html string, digest string"


def test_record_names_carry_the_page():
    for page in (None, 0, 1, -1, 2**63 - 1, -(2**63)):
        assert page_of(record_uri(page)) == page


def test_archives_give_back_every_page(spark, tmp_path):
    folder = f"file:{tmp_path}/archives"
    index = write_archives(spark.createDataFrame(PAGES, SCHEMA).repartition(3), folder)
    found = read_archives(index, folder).collect()
    assert len(found) == len(PAGES)
    texts = {p: (h or "").encode() for p, _, h, _ in PAGES}
    for r in found:
        payload = texts[r.page_id]
        copy = payload == SHARED.encode() and r.page_id != 3
        assert (r.record_type, r.refers_to) == (("revisit", 3) if copy else ("response", None))
        assert r.payload_digest == hashlib.sha256(payload).hexdigest()
        assert r.payload_bytes == len(payload)
        assert r.payload == (None if copy else payload)
    urls = {r.page_id: r.url for r in found if r.page_id != 3}
    assert urls[9] is None and urls[5] == "https://a.example/x%20y?q=%C3%BC"

    one = read_archives(index.where("page_id = 7"), folder).collect()
    assert [(r.page_id, bytes(r.payload)) for r in one] == [(7, b"short")]


def test_bundles_unpack_to_plain_archives(spark, tmp_path):
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(PAGES, SCHEMA).coalesce(1), folder)
    records = 0
    for name in os.listdir(folder):
        with open(f"{folder}/{name}", "rb") as f:
            plain = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
        while plain:
            head, _, rest = plain.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n")
            length = int(head.rsplit(b"Content-Length: ", 1)[1])
            assert rest[length : length + 4] == b"\r\n\r\n"
            plain, records = rest[length + 4 :], records + 1
    assert records == len(PAGES)


def test_no_pages(spark, tmp_path):
    index = write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert index.count() == 0
    assert read_archives(index, str(tmp_path / "none")).count() == 0
