"""Records derived from archived responses. The responses are made up for the tests."""

import hashlib

from shelfstat.llm.warc_derivatives import derive_records, page_text, read_warc, write_warc

SCHEMA = "record_id string, target_uri string, date string, http_headers string, payload string, text string"
PAGE = (
    "<html><head><title>A &amp; B</title><script>var x='</p>';</script></head><body><!-- no -->"
    "<p>One <b>two</b></p><a href='http://example.org/x'>next</a><br>5 &lt; 6</body>"
)
RESPONSES = [
    ("<urn:uuid:1>", "http://example.org/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s", PAGE, "clash"),
    ("<urn:uuid:2>", "http://example.org/é", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK", "plain\r\n\r\ntext", None),
    ("<urn:uuid:3>", None, None, None, None, None),
    ("<urn:uuid:4>", "http://example.org/long", "2024-01-01T00:00:00Z", "", "<p>word " * 50_000, None),
]


def test_page_text_keeps_only_what_is_read():
    assert page_text(PAGE) == "A & B\nOne two\nnext\n5 < 6"
    assert page_text("a < b <!-- open") == "a < b"
    assert page_text("<script>never closed") == ""


def test_records_refer_to_their_source(spark):
    rows = derive_records(spark.createDataFrame(RESPONSES, SCHEMA)).collect()
    assert len(rows) == 2 * len(RESPONSES) and len({r.record_id for r in rows}) == len(rows)
    source = {r[0]: r for r in RESPONSES}
    for r in rows:
        origin = source[r.refers_to]
        assert (r.target_uri, r.warc_date) == origin[1:3]
        assert r.source_headers == (origin[3] or "")
        assert r.source_payload_digest == "sha256:" + hashlib.sha256((origin[4] or "").encode()).hexdigest()
        assert r.block_digest == "sha256:" + hashlib.sha256(r.block.encode()).hexdigest()
        assert r.content_length == len(r.block.encode())
        if r.warc_type == "conversion":
            assert r.block == page_text(origin[4] or "")
        else:
            assert f"source-payload-digest: {r.source_payload_digest}" in r.block
    first = next(r.block for r in rows if r.refers_to == "<urn:uuid:1>" and r.warc_type == "metadata")
    assert "source-header: Server: s" in first and "outlink: http://example.org/x" in first


def test_written_files_read_back_equal(spark, scratch_dir):
    records = derive_records(spark.createDataFrame(RESPONSES, SCHEMA))
    write_warc(records, f"{scratch_dir}/warc")
    back = {r.headers["warc-record-id"]: r for r in read_warc(spark, f"{scratch_dir}/warc").collect()}
    expected = records.collect()
    assert len(back) == len(expected)
    for r in expected:
        assert back[r.record_id].complete and back[r.record_id].block == r.block
        assert back[r.record_id].headers["warc-refers-to"] == r.refers_to
        assert back[r.record_id].headers.get("warc-target-uri") == r.target_uri


def test_empty_table_and_repeated_rows(spark):
    responses = spark.createDataFrame([RESPONSES[0]] * 2, SCHEMA)
    rows = derive_records(responses).collect()
    assert len(rows) == 4 and len({r.record_id for r in rows}) == 2
    assert derive_records(responses.limit(0)).count() == 0
