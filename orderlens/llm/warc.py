"""Derive metadata and plain-text records from archived web responses.

For each WARC ``response`` record two records are built that refer to it:

- ``metadata`` lists the response's status line, its HTTP headers and its digest;
- ``conversion`` holds the page as plain text, in UTF-8, for HTML and text responses, menus,
  forms and footers included.

Both keep the target URI and date and name the response in WARC-Refers-To; their own
ids follow from the response's id, so a rerun gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.page_text import blocks
from orderlens.llm.tables import prepare_workers

RECORD = "record_id string, refers_to string, warc_type string, target_uri string, warc_date string, headers map<string, string>, content binary"
CRLF = b"\r\n"


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_headers(block: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line and (name, value) pairs of a header block; folded lines continue the last value."""
    first, *lines = block.decode("utf-8", "replace").replace("\r\n", "\n").split("\n")
    pairs: list[tuple[str, str]] = []
    for line in lines:
        if line[:1] in (" ", "\t") and pairs:
            pairs[-1] = (pairs[-1][0], f"{pairs[-1][1]} {line.strip()}")
        elif ":" in line:
            name, value = line.split(":", 1)
            pairs.append((name.strip(), value.strip()))
    return first, pairs


def split_block(data: bytes) -> tuple[bytes, bytes]:
    """Headers and body of a record or HTTP message; without an empty line all of it is headers."""
    head, _, body = data.partition(CRLF + CRLF)
    return head, body


def write_record(headers: dict[str, str], content: bytes) -> bytes:
    """A whole WARC/1.1 record."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(content)}"]
    return CRLF.join(line.encode() for line in lines) + CRLF * 2 + content + CRLF * 2


def _usual_case(name: str) -> str:
    """A WARC header name as the standard writes it; archives may write it in any case."""
    return "-".join(w.upper() if w.lower() in ("warc", "id", "uri", "ip") else w.capitalize() for w in name.split("-"))


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """WARC headers and content block of a record; without a valid length the block takes all that follows."""
    head, rest = split_block(record)
    headers = {_usual_case(k): v for k, v in parse_headers(head)[1]}
    length = headers.get("Content-Length", "")
    return headers, rest[: int(length)] if length.isascii() and length.isdigit() else rest


def _join_chunks(body: bytes) -> bytes:
    """The body without chunk sizes; one that an archive stored without them stays as it is."""
    parts, at = [], 0
    while at < len(body):
        try:
            end = body.index(CRLF, at)
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            return b"".join(parts) if parts else body
        if size <= 0:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(parts)


def _inflate(body: bytes) -> bytes:
    """The body decompressed from gzip, zlib or raw deflate, as far as it goes; other bytes stay as they are."""
    for form in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        parts, rest = [], body
        while rest:
            stream = zlib.decompressobj(form)
            try:
                parts.append(stream.decompress(rest))
            except zlib.error:
                break
            rest = stream.unused_data
        if parts:
            return b"".join(parts)
    return body


def decode_body(body: bytes, fields: list[tuple[str, str]]) -> bytes | None:
    """Undo the content and transfer encodings that HTTP headers name; None if one of them is unknown."""
    named = [v for kind in ("content-encoding", "transfer-encoding") for k, v in fields if k.lower() == kind]
    for coding in reversed([x.strip().lower() for x in ",".join(named).split(",")]):
        if coding == "chunked":
            body = _join_chunks(body)
        elif coding in ("gzip", "x-gzip", "deflate"):
            body = _inflate(body)
        elif coding not in ("", "identity"):
            try:
                body.decode()  # archives often store the decoded page under its old headers
            except UnicodeDecodeError:
                return None
    return body


def _plain_text(body: bytes, content_type: str) -> str | None:
    kind, _, rest = content_type.lower().partition(";")
    charset = rest.partition("charset=")[2].strip(" \"'") or "utf-8"
    if kind.strip() not in ("text/html", "application/xhtml+xml", "text/plain"):
        return None
    try:
        text = body.decode(charset, "replace")
    except (LookupError, ValueError):  # no such character set, or one that is not for texts
        text = body.decode("utf-8", "replace")
    return text if kind.strip() == "text/plain" else "\n".join(b.text for b in blocks(text, whole=True))


def derive_records(record: bytes | None) -> list[tuple]:
    """The records derived from one response record; other types and null give none."""
    source, block = read_record(record or b"")
    if source.get("WARC-Type") != "response" or "WARC-Record-ID" not in source:
        return []
    head, body = split_block(block)
    status, fields = parse_headers(head)
    payload = source.get("WARC-Payload-Digest", digest(body))
    notes = [("http-status", status), *((f"http-header-{k.lower()}", v) for k, v in fields), ("payload-digest", payload)]
    contents = {"metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in notes).encode())}
    page = decode_body(body, fields)
    text = None if page is None else _plain_text(page, next((v for k, v in fields if k.lower() == "content-type"), ""))
    if text is not None:
        contents["conversion"] = ("text/plain; charset=utf-8", text.encode())
    out = []
    for kind, (mime, content) in contents.items():
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source['WARC-Record-ID'] + kind)}>"
        headers = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Refers-To": source["WARC-Record-ID"]}
        headers |= {k: source[k] for k in ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID") if k in source}
        headers |= {"WARC-Source-Payload-Digest": payload, "WARC-Block-Digest": digest(content), "Content-Type": mime}
        out.append((name, source["WARC-Record-ID"], kind, source.get("WARC-Target-URI"), source.get("WARC-Date"), headers, content))
    return out


def derivatives(records: DataFrame, record_col: str = "record", keep: tuple[str, ...] = ()) -> DataFrame:
    """Metadata and conversion records of a column of whole WARC records; ``keep`` names columns to carry along.

    ``write_record(headers, content)`` turns a row into the bytes of an archive file.
    """
    prepare_workers(records.sparkSession)

    @F.pandas_udf(f"array<struct<{RECORD}>>")
    def derive(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = [part.split()[0] for part in RECORD.replace("map<string, string>", "map").split(", ")]
        for batch in batches:
            yield batch.map(lambda record: [dict(zip(names, row)) for row in derive_records(record)], na_action=None)

    return records.select(*keep, F.inline(derive(F.col(record_col))))
