"""The bytes of one WARC 1.1 record, for use inside tasks."""

import base64
import hashlib
import re
from urllib.parse import quote

RECORD_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DOUBLE_CRLF = b"\r\n\r\n"


def record_id(collection: str, page_id: int | None) -> str:
    """The URI that names a page's record."""
    return f"urn:{collection}:page:{'' if page_id is None else page_id}"


def _parse_page_id(bracketed_id: str) -> int | None:
    number = bracketed_id.rpartition(":")[2].removesuffix(">")
    return int(number) if number else None


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page: dict, collection: str, date: str) -> bytes:
    """A page as a response record or, if it ``refers_to`` another, as a revisit record without the payload."""
    payload = page["payload"]
    own_id = record_id(collection, page["page_id"])
    revisit = page["refers_to"] is not None
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if revisit else payload)
    target = (
        own_id
        if page["url"] is None
        else re.sub(r"[\x00-\x20\x7f]", lambda found: quote(found[0]), page["url"])
    )
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{own_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
    }
    if revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{record_id(collection, page['refers_to'])}>",
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return head.encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF


def _parse_headers(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> dict:
    """The ``RECORD_FIELDS`` of a record. A response whose payload does not match its digest raises an error."""
    warc_head, http_head, payload = record.removesuffix(_DOUBLE_CRLF).split(
        _DOUBLE_CRLF, 2
    )
    fields = _parse_headers(warc_head)
    own_id = fields["WARC-Record-ID"][1:-1]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and _digest(payload) != digest:
        raise ValueError(f"the payload of {own_id} does not match its digest")
    return {
        "record_id": own_id,
        "page_id": _parse_page_id(fields["WARC-Record-ID"]),
        "url": (
            None if fields["WARC-Target-URI"] == own_id else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "refers_to": _parse_page_id(fields["WARC-Refers-To"]) if revisit else None,
        "payload_bytes": (
            int(_parse_headers(http_head)["Content-Length"])
            if revisit
            else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }
