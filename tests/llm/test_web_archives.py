"""Legacy archives converted and read back. The archives and their pages are made up for the tests."""

import gzip
import hashlib
import base64
import os

from marketlens.llm.web_archives import arc_captures, convert_archives, header_fields, opened, read_archives, warc_date, with_originals

HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"


def version_one(documents):
    about = b"1 0 Sample\nURL IP-address Archive-date Content-type Archive-length\n"
    out = [b"filedesc://one.arc 0.0.0.0 19990102030405 text/plain %d\n" % len(about) + about]
    return out + [b"%s 192.0.2.7 19990102030405 text/html %d\n" % (url, len(body)) + body for url, body in documents]


def version_two(documents):
    about = b"2 0 Sample\n"
    out = [b"filedesc://two.arc 0.0.0.0 200001 text/plain 200 - - 0 two.arc %d\n" % len(about) + about]
    return out + [b"%s 192.0.2.8 200001 image/gif 200 abc - 9 two.arc %d\n" % (url, len(body)) + body for url, body in documents]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_header_lines_and_dates():
    assert header_fields(b"http://a/b c 1.2.3.4 19990101 text/html 12\n", 1)["url"] == "http://a/b c"
    assert header_fields(b"http://a 1.2.3.4 x text/html 12\n", 1) is None and header_fields(b"\n", 2) is None
    assert warc_date("199912") == "1999-12-01T00:00:00Z" and warc_date("20010203040506") == "2001-02-03T04:05:06Z"


def test_reading_goes_on_after_a_wrong_length():
    parts = version_one([(b"http://a", b"<html>one"), (b"http://b", b"two")])
    parts[1] = parts[1].replace(b" 9\n", b" 4\n")
    whole = b"\n".join(parts)
    assert [c.block for c in arc_captures(opened(whole))][1:] == [b"<htm", b"two"]
    last = list(arc_captures(opened(whole[:-1])))[-1]
    assert last.block == b"tw" and last.truncated


def test_archives_of_both_versions(spark, scratch):
    binary = bytes(range(256)) * 3 + b"\r\n\r\nWARC/1.1\r\nfiledesc: x\n"
    pages = [(b"http://a/%d" % i, HEAD + p) for i, p in enumerate([b"same", b"", b"same", "größer 😀".encode(), b"", b"long " * 200_000])]
    os.mkdir(f"{scratch}/arc")
    with open(f"{scratch}/arc/one.arc", "wb") as f:
        f.write(b"\n".join(version_one(pages)) + b"\n")
    with open(f"{scratch}/arc/two.arc.gz", "wb") as f:  # a gzip member for each document
        f.write(b"".join(gzip.compress(part + b"\n") for part in version_two([(b"dns:a", b"192.0.2.7"), (b"http://pic", binary), (b"http://z", HEAD + b"same")])))
    open(f"{scratch}/arc/empty.arc", "wb").close()
    for name, least in (("all", 0), ("some", 1)):
        convert_archives(spark, f"{scratch}/arc", f"{scratch}/{name}", first_by="target_uri", least_bytes=least)
        records = with_originals(read_archives(spark, f"{scratch}/{name}"), ["target_uri"])
        got = {r.target_uri: r for r in records.collect() if r.type != "warcinfo"}
        assert len(got) == 9 and all(r.intact for r in got.values())
        for url, block in pages:
            row, payload = got[url.decode()], block[len(HEAD) :]
            assert row.payload_digest == digest(payload) and row.http_head.encode() == HEAD and row.date == "1999-01-02T03:04:05Z"
            assert row.type == "revisit" or bytes(row.payload) == payload
        assert {u: r.first_target_uri for u, r in got.items() if r.type == "revisit"} == {"http://a/2": "http://a/0", "http://z": "http://a/0"} | ({"http://a/4": "http://a/1"} if name == "all" else {})
        assert bytes(got["http://pic"].payload) == binary and got["http://pic"].type == "resource" and got["http://z"].date == "2000-01-01T00:00:00Z"
    ids = [{r.record_id for r in read_archives(spark, f"{scratch}/{name}", keep_payload=False).collect()} for name in ("all", "some")]
    assert ids[0] == ids[1] and len(ids[0]) == 11


def test_no_captures(spark, scratch):
    os.mkdir(f"{scratch}/none")
    open(f"{scratch}/none/empty.arc", "wb").close()
    convert_archives(spark, f"{scratch}/none", f"{scratch}/out")
    assert read_archives(spark, f"{scratch}/out").count() == 0
