"""WARC 1.1 records (ISO 28500), each compressed as its own gzip member so that it can be read by offset and length."""

import base64
import hashlib
import uuid
import zlib
from urllib.parse import quote, unquote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URI = "about:blank"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"


def compress(data: bytes, level: int) -> bytes:
    """Compress ``data`` into a single gzip member. The output is deterministic."""
    return zlib.compress(data, level, _GZIP_WBITS)


def decompress(member: bytes) -> bytes:
    """Decompress a single gzip member."""
    return zlib.decompress(member, _GZIP_WBITS)


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the conventional format in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, escaping spaces, line breaks and non-ASCII characters."""
    return quote(url or PLACEHOLDER_URI, safe=_URI_PUNCTUATION)


def format_record(page: dict, digest: str, warc_date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record with no payload if ``refers_to`` is set.

    Two extension fields store the page ids. A third stores the original URL when the target URI does not preserve it.
    """
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    target_uri = encode_target_uri(page["url"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], target_uri, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Page-Address": (
            None
            if page["url"] in (None, target_uri) and page["url"] != PLACEHOLDER_URI
            else quote(page["url"])
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        original_uri = encode_target_uri(page["refers_to_url"])
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["refers_to"], original_uri, digest, warc_date
            ),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> dict:
    """Parse a record written by :func:`format_record`. Raises ``ValueError`` on a length or digest mismatch."""
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    content_length = int(fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = (
        body[:content_length].partition(_BLANK_LINE)[2]
        if fields["WARC-Type"] == "response"
        else None
    )
    if (
        body[content_length:] != _BLANK_LINE
        or payload is not None
        and payload_digest(payload) != digest
    ):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    target_uri = (
        None
        if fields["WARC-Target-URI"] == PLACEHOLDER_URI
        else fields["WARC-Target-URI"]
    )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": (
            unquote(fields["Page-Address"]) if "Page-Address" in fields else target_uri
        ),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "refers_to_url": fields.get("WARC-Refers-To-Target-URI"),
        "payload_digest": digest,
        "payload": payload,
    }


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"
