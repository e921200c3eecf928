"""Landing readers, document text and one ingest load on files the test writes."""

from __future__ import annotations

import os
import zlib
from landward.sources.documents import pdf_text
from landward.sources.landing import read_landed

# A made-up one-page PDF for the test; the drawn strings hold invented contact data.
_CONTENT = b"BT /F1 10 Tf 40 780 Td (Call \\(555\\) 123-4567 or ann@x.com) Tj 0 -12 Td [(at ) -20 (5:00 pm)] TJ ET"


def _pdf(stream: bytes, flate: bool = False) -> bytes:
    body = zlib.compress(stream) if flate else stream
    filt = b" /Filter /FlateDecode" if flate else b""
    return (b"%PDF-1.4\n1 0 obj\n<< /Type /Catalog >>\nendobj\n4 0 obj\n<< /Length "
            + str(len(body)).encode() + filt + b" >>\nstream\n" + body
            + b"\nendstream\nendobj\ntrailer\n<< /Root 1 0 R >>\n%%EOF\n")


def test_pdf_text():
    for flate in (False, True):
        status, text = pdf_text(_pdf(_CONTENT, flate))
        assert status == "ok" and text == "Call (555) 123-4567 or ann@x.comat 5:00 pm"
    assert pdf_text(_pdf(_CONTENT)[:60])[0] == "failed"
    assert pdf_text(b"\x89PNG....")[0] == "failed"


def test_readers_set_malformed_aside(spark, scratch):
    csv = os.path.join(scratch, "t.csv")
    with open(csv, "w") as fh:
        fh.write('id,zip,note\n1,01234,"a, b"\n2,5,x\n3,9\n\n4,7,y\n')
    read = read_landed(spark, csv, "csv")
    try:
        assert read.data.count() == 3 and read.corrupt.count() == 1
        assert [f.dataType.simpleString() for f in read.data.schema.fields] == ["int", "int", "string"]
    finally:
        read.release()
    js = os.path.join(scratch, "t.dat")
    with open(js, "w") as fh:
        fh.write('{"a": 1, "b": "x"}\n{broken\n\n{"a": 2, "c": true}\n')
    read = read_landed(spark, js, "json")
    try:
        assert sorted(read.data.columns) == ["a", "b", "c"]
        assert read.data.count() == 2 and read.corrupt.count() == 1
    finally:
        read.release()
