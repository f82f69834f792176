import base64
import hashlib

import zstandard

from crimelens.llm import warc
from crimelens.llm.warc import parse_record, read_bundles, write_bundles

SCHEMA = "page_id long, url string, html string"
# Made-up pages: repeated payloads, NULLs, line breaks in a header field and in the payload.
PAGES = [(i, f"http://example.org/{i}", f"<p>{i % 40}</p>\r\n\r\né" * (i % 7)) for i in range(300)]
PAGES += [(1000, None, None), (1001, "http://x/\r\nWARC-Type: revisit", ""), (1002, "u", "long " * 200_000)]


def test_records_come_back_whole(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 2_000)
    pages = spark.createDataFrame([(*p, 0) for p in PAGES], SCHEMA + ", digest int").repartition(3)
    found = {r.page_id: r for r in read_bundles(write_bundles(pages, scratch)).collect()}
    assert len(found) == len(PAGES)
    last = {}
    for page_id, _, html in PAGES:
        last[html or ""] = max(page_id, last.get(html or "", 0))
    for page_id, _, html in PAGES:
        row, payload = found[page_id], (html or "").encode()
        full = last[html or ""]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if full == page_id else ("revisit", full))
        assert found[full].payload == payload


def test_a_bundle_is_an_ordinary_zstandard_file(spark, scratch):
    index = write_bundles(spark.createDataFrame(PAGES[:50], SCHEMA).coalesce(1), scratch).collect()
    (path,) = {r.bundle for r in index}
    with open(path, "rb") as file:
        data = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert data.count(b"WARC/1.1\r\n") == 50
    first = parse_record(data)
    assert first["id"] in {str(p[0]) for p in PAGES}


def test_a_path_without_a_scheme_lies_on_the_default_file_system(spark):
    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    assert warc._resolved(spark, "/pages") == warc._resolved(spark, "file:/pages") == "/pages"
    conf.set("fs.defaultFS", "viewfs://cluster/")
    conf.set("fs.viewfs.mounttable.cluster.link./pages", "file:///tmp")
    try:
        assert warc._resolved(spark, "/pages") == "viewfs://cluster/pages"
    finally:
        conf.set("fs.defaultFS", before)


def test_small_payloads_are_written_in_full(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")], SCHEMA)
    found = read_bundles(write_bundles(pages, scratch, min_revisit_bytes=4)).collect()
    assert sorted((r.page_id, r.refers_to) for r in found) == [(1, None), (2, None), (3, 4), (4, None)]


def test_odd_rows(spark, scratch):
    pages = spark.createDataFrame([(None, "u", "a"), (7, "u", "a"), (7, "u", "a"), (None, "u", "b")], SCHEMA)
    found = read_bundles(write_bundles(pages, scratch)).collect()
    assert sorted((r.page_id or 0, r.refers_to or 0) for r in found) == [(0, 0), (0, 7), (7, 0), (7, 0)]
    assert read_bundles(write_bundles(pages.limit(0), scratch)).collect() == []
