"""Round trips through archives, and archives damaged on purpose."""

import struct

import pytest
import zstandard as zstd

from vigil.llm.warc import DICTIONARY_MAGIC, page_id_of, parse_record, payload_digest, read_archives, write_archives

PAGES = "page_id long, url string, html string, payload string"
# Pages made up for the test.
ROWS = [
    (1, "http://a.example/1", "<p>same</p>", "x"),
    (2, "http://a.example/2\r\nWARC-Type: none", "<p>same</p>", "x"),
    (3, None, None, None),
    (4, "http://a.example/ü", "", "x"),
    (5, "http://a.example/5", "line\r\n\r\nend\r\n\r\n", "x"),
    (6, "http://a.example/6", "long " * 100_000, "x"),
    (7, "http://a.example/7", "<p>ünï</p>", "x"),
    (7, "http://a.example/7", "<p>ünï</p>", "x"),
]


def test_pages_come_back_with_their_payloads(spark, tmp_path):
    write_archives(spark.createDataFrame(ROWS, PAGES).repartition(2), str(tmp_path / "archives"))
    rows = read_archives(spark, str(tmp_path / "archives")).withColumns({"page": page_id_of("record_id"), "to": page_id_of("refers_to")}).collect()
    assert all(r.error is None for r in rows)
    payloads = {r[0]: (r[2] or "").encode() for r in ROWS}
    assert sorted(r.page for r in rows) == [1, 2, 3, 4, 5, 6, 7, 7]
    assert {r.page: (r.payload_digest, r.payload_bytes) for r in rows} == {i: (payload_digest(p), len(p)) for i, p in payloads.items()}
    assert {(r.page, r.to) for r in rows if r.record_type == "revisit"} == {(1, 2), (3, 4)}
    assert all(bytes(r.payload) == payloads[r.page] for r in rows if r.record_type == "response")


def test_small_payloads_can_stay_responses(spark, tmp_path):
    write_archives(spark.createDataFrame(ROWS, PAGES), str(tmp_path / "archives"), least_revisit_bytes=5)
    rows = read_archives(spark, str(tmp_path / "archives"), payloads=False).collect()
    assert [r.refers_to for r in rows if r.record_type == "revisit"] == ["<urn:page:2>"]


def test_no_pages(spark, tmp_path):
    (tmp_path / "archives").mkdir()
    write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "archives" / "none"))
    assert read_archives(spark, str(tmp_path / "archives")).count() == 0


RECORD = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\nHTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n" % (payload_digest(b"body").encode(), 42)


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"", b"", None),
        (b"WARC/1.1", b"HTTP/1.1", "no WARC header"),
        (b"Length: 42", b"Length: 43", "the block's length isn't the stated one"),
        (b"body\r\n\r\n", b"body\r\n__", "no end of record"),
        (b"Length: 4\r\n\r\nbody", b"Length: 5\r\n\r\nbody", "the payload's length isn't the stated one"),
        (b"body", b"body"[::-1], "the payload doesn't have the stated digest"),
    ],
)
def test_records_are_checked(old, new, error):
    assert parse_record(RECORD.replace(old, new) if old else RECORD)["error"] == error


def test_a_cut_archive_gives_its_whole_records_and_an_error(spark, tmp_path):
    words = b"WARC/1.1 HTTP/1.1 Content-Length " * 9
    frame = zstd.ZstdCompressor(dict_data=zstd.ZstdCompressionDict(words)).compress(RECORD)
    (tmp_path / "cut").write_bytes(struct.pack("<II", DICTIONARY_MAGIC, len(words)) + words + frame + frame[:-5])
    rows = sorted(read_archives(spark, str(tmp_path)).collect(), key=lambda r: r.position)
    assert [(r.record_type, r.error) for r in rows] == [("response", None), (None, "cut off in a record")]
