"""ARC files, written here in both versions from made-up pages, come back from the converted archives as they were."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from emporia.llm.jobs import archived_pages

HEADS = {
    1: "1 0 Archive\nURL IP-address Archive-date Content-type Archive-length\n",
    2: "2 0 Archive\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n",
}


def write_arc(path: str, version: int, pages: list[tuple]) -> None:
    head = HEADS[version].encode()
    with open(path, "wb") as out:
        out.write(gzip.compress(b"filedesc://made-up.arc 0.0.0.0 20260101000000 text/plain %d\n" % len(head) + head + b"\n"))
        for page_id, body in pages:
            content = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Page-Id: {page_id}\r\n\r\n".encode() + body
            middle = "" if version == 1 else "200 - - 0 made-up.arc "
            out.write(gzip.compress(f"http://example.invalid/{page_id} 192.0.2.1 20260102030405 text/html {middle}{len(content)}\n".encode() + content + b"\n"))


@pytest.mark.parametrize("version", [1, 2])
def test_converted_pages_keep_their_payloads(spark, tmp_path, version):
    long, short = "dé\r\n\r\n漢 ".encode() * 200, b"short"
    pages = [(1, long), (2, short), (3, b""), (4, long), (5, short), (6, long), (7, long + b"x"), (8, b"\n" * 1000), (9, b"\r\n\r\nHTTP/1.1 200 OK\r\n\r\n")]
    for part in range(2):
        write_arc(f"{tmp_path}/{part}.arc.gz", version, pages[part::2])
    files = spark.createDataFrame([(f"file://{tmp_path}/{part}.arc.gz",) for part in range(2)], "file string")
    got = {r.page_id: tuple(r)[1:] for r in archived_pages(files).collect()}
    original = {long: 6}
    assert got == {i: (len(body), hashlib.sha1(body).hexdigest(), "revisit" if original.get(body, i) != i else "response",
                       original[body] if original.get(body, i) != i else None) for i, body in pages}


def test_no_archives_give_no_pages(spark):
    assert archived_pages(spark.createDataFrame([], "file string")).count() == 0
