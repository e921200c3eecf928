"""Document text extraction: landed PDF and image files to plain text, in parallel.

Files are processed by `mapInPandas` over the (file_id, path, content) rows, so the
work spreads over all tasks and no file passes through the Spark driver. The built-in
extractor reads simple PDFs: it decodes each page content stream (plain or
FlateDecode) and collects the strings drawn by the `Tj` and `TJ` operators, in order.
A truncated or unreadable PDF gives status `failed`; images and anything else give
`unsupported`. A bad file never stops the job. Another extractor can be passed in as
a function of (file name, bytes) returning (status, text).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_SCHEMA = "file_id bigint, path string, status string, text string"

_STREAM = re.compile(rb"<<(.*?)>>\s*stream\r?\n(.*?)\r?\n?endstream", re.S)
_TEXT_OPS = re.compile(rb"\[((?:[^\]\\]|\\.)*)\]\s*TJ|\(((?:[^()\\]|\\.|\((?:[^()\\]|\\.)*\))*)\)\s*(?:Tj|'|\")",
                       re.S)
_STRING = re.compile(rb"\(((?:[^()\\]|\\.|\((?:[^()\\]|\\.)*\))*)\)", re.S)
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f",
            b"(": b"(", b")": b")", b"\\": b"\\"}


def _unescape(raw: bytes) -> str:
    out = bytearray()
    i = 0
    while i < len(raw):
        ch = raw[i:i + 1]
        if ch == b"\\" and i + 1 < len(raw):
            nxt = raw[i + 1:i + 2]
            if nxt in _ESCAPES:
                out += _ESCAPES[nxt]
                i += 2
                continue
            m = re.match(rb"[0-7]{1,3}", raw[i + 1:i + 4])
            if m:
                out.append(int(m.group(), 8) & 0xFF)
                i += 1 + len(m.group())
                continue
            if nxt in (b"\n", b"\r"):
                i += 2
                continue
            out += nxt
            i += 2
            continue
        out += ch
        i += 1
    return out.decode("latin-1")


def pdf_text(content: bytes) -> tuple[str, str | None]:
    """(status, text) of a simple PDF."""
    if not content.startswith(b"%PDF-"):
        return "failed", None
    if b"%%EOF" not in content[-64:]:
        return "failed", None
    pieces: list[str] = []
    found = False
    for header, body in _STREAM.findall(content):
        data = body
        if b"FlateDecode" in header:
            try:
                data = zlib.decompress(body)
            except zlib.error:
                return "failed", None
        for arr, single in _TEXT_OPS.findall(data):
            found = True
            if arr:
                pieces.extend(_unescape(s) for s in _STRING.findall(arr))
            else:
                pieces.append(_unescape(single))
    if not found:
        return "failed", None
    return "ok", "".join(pieces)


def default_extractor(file_name: str, content: bytes) -> tuple[str, str | None]:
    ext = file_name.rsplit(".", 1)[-1].lower() if "." in file_name else ""
    if ext == "pdf" or content[:5] == b"%PDF-":
        try:
            return pdf_text(content)
        except Exception:
            return "failed", None
    return "unsupported", None


def extract_text(files: DataFrame,
                 extractor: Callable[[str, bytes], tuple[str, str | None]] = default_extractor
                 ) -> DataFrame:
    """file_id, path, status, text for every (file_id, path, content) row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            status, text = [], []
            for path, content in zip(pdf["path"], pdf["content"]):
                name = path.rsplit("/", 1)[-1]
                try:
                    s, t = extractor(name, bytes(content) if content is not None else b"")
                except Exception:
                    s, t = "failed", None
                status.append(s)
                text.append(t)
            yield pd.DataFrame({"file_id": pdf["file_id"], "path": pdf["path"],
                                "status": status, "text": text})

    return files.select("file_id", "path", "content").mapInPandas(run, TEXT_SCHEMA)


def normalise_space(c) -> F.Column:
    """Every run of white space replaced by one space."""
    return F.regexp_replace(c, r"\s+", " ")
