"""ARC files converted to WARC and read back. All pages are made up for the test."""

import gzip
import hashlib

import pytest

from closingbell.llm.queries import converted_pages
from closingbell.llm.web_archives import convert_arcs, read_arcs, read_warcs

HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
LONG = b"<p>" + b"copied " * 30
TRICKY = b"\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\n\xff\xfe\x00" + b"-" * 100
VERSION_1 = b"filedesc://old.arc 0.0.0.0 19960923142103 text/plain %d\n%s\n"
VERSION_2 = b"filedesc://new.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 new.arc %d\n%s\n"


def arc(version, records):
    """An archive of (url, date, mime, block)."""
    about = b"%d 0 Example\nURL and so on\n" % version
    out = [(VERSION_1, VERSION_2)[version - 1] % (len(about), about)]
    more = (b"", b" 200 sum - 77 new.arc")[version - 1]
    for url, date, mime, block in records:
        out.append(b"%s 127.0.0.1 %s %s%s %d\n%s\n" % (url, date, mime, more, len(block), block))
    return b"".join(out)


@pytest.fixture
def archives(tmp_path):
    folder = tmp_path / "arcs"
    folder.mkdir()
    (folder / "old.arc").write_bytes(arc(1, [
        (b"http://a.example/with space#page=30", b"19961104142103", b"text/html", HTTP + LONG),
        (b"http://a.example/#page=4", b"199611", b"text/html", HTTP + TRICKY),
        (b"dns:a.example#page=5", b"19961104142103", b"text/dns", b"a.example A 127.0.0.1"),
        (b"http://a.example/#page=6", b"19961104142103", b"text/html", HTTP),
    ]))
    (folder / "new.arc.gz").write_bytes(gzip.compress(arc(2, [
        (b"http://b.example/#page=2", b"20010101000001", b"text/html", HTTP + LONG),
        (b"http://b.example/#page=7", b"20010101000001", b"text/html", HTTP),
        (b"http://b.example/#page=31", b"20010101000002", b"text/html", HTTP + LONG),
    ])))
    (folder / "none.arc").write_bytes(arc(1, []))
    return str(folder)


def test_records_as_declared(spark, archives):
    rows = {r.url: r for r in read_arcs(spark, archives).collect()}
    assert len(rows) == 7
    assert bytes(rows["http://a.example/#page=4"].payload) == TRICKY
    assert rows["http://a.example/#page=4"].captured_at == "1996-11-01T00:00:00Z"
    assert rows["http://b.example/#page=7"].mime == "text/html"
    assert bytes(rows["dns:a.example#page=5"].http) == b""


def test_round_trip_keeps_everything(spark, archives, tmp_path):
    convert_arcs(spark, archives, str(tmp_path / "warcs"))
    old = {r.url: r for r in read_arcs(spark, archives).collect()}
    new = {r.url: r for r in read_warcs(spark, str(tmp_path / "warcs")).collect()}
    assert old.keys() == new.keys() and len({r.record_id for r in new.values()}) == 7
    for url, row in new.items():
        payload = bytes(old[url].payload)
        assert (row.http, row.captured_at, row.payload_bytes) == (old[url].http, old[url].captured_at, len(payload))
        assert row.payload_digest == hashlib.sha256(payload).hexdigest()
        original = new["http://a.example/with space#page=30"]  # captured first
        if payload == LONG and row is not original:
            assert (row.record_type, row.payload) == ("revisit", None)
            assert (row.refers_to, row.refers_to_url) == (original.record_id, original.url)
        else:
            assert bytes(row.payload) == payload and row.refers_to is None
            assert row.record_type == ("resource" if url.startswith("dns") else "response")


def test_smallest_page_keeps_the_payload(spark, archives):
    rows = {r.page_id: r for r in converted_pages(spark, archives).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {2: None, 30: 2, 31: 2, 4: None, 5: None, 6: None, 7: None}
    assert {r.payload_digest for r in (rows[2], rows[30], rows[31])} == {hashlib.sha256(LONG).hexdigest()}
    assert rows[31].payload_bytes == len(LONG)


def test_cut_archive_is_an_error(spark, tmp_path):
    whole = arc(1, [(b"http://a.example/", b"19961104142103", b"text/html", HTTP + LONG)])
    (tmp_path / "cut.arc").write_bytes(whole[:-20])
    with pytest.raises(Exception, match="ends inside a record"):
        read_arcs(spark, str(tmp_path)).collect()
