"""Serialization and parsing of WARC 1.1 response and revisit records for web pages."""

import base64
import hashlib
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

# The profile that the WARC standard defines for a revisit of an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class Capture(NamedTuple):
    """The id and URL that identify a page in a WARC record."""

    page_id: int | None
    url: str | None

    def target(self) -> str:
        """Return the target URI, percent-encoding characters that are unsafe in a header."""
        return _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), self.url or _PLACEHOLDER_URL
        )

    def record_id(self, digest: str) -> str:
        """Return a deterministic record id, so that a revisit can reference its response."""
        return uuid.uuid5(
            uuid.NAMESPACE_URL, f"{self.target()} {self.page_id} {digest}"
        ).urn


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in upper-case Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    page: Capture, payload: bytes, date: str, refers_to: Capture | None
) -> tuple[str, bytes]:
    """Return a record's id and serialized bytes. A revisit has HTTP headers but no payload."""
    digest = payload_digest(payload)
    record_id = page.record_id(digest)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers) + (
        b"" if refers_to else payload
    )
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
    }
    if refers_to:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{refers_to.record_id(digest)}>",
            "WARC-Refers-To-Target-URI": refers_to.target(),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return record_id, _format_head(_VERSION, fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse one record into a dict. Raises ``ValueError`` on a length or digest mismatch."""
    version, fields, body = _parse_head(record)
    if version != _VERSION or len(body) != int(fields["Content-Length"]) + len(
        _BLANK_LINE
    ):
        raise ValueError("not a whole WARC record")
    _, http_headers, payload = _parse_head(body[: -len(_BLANK_LINE)])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
        )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": _optional_int(fields.get("Page-ID")),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "refers_to": _optional_int(fields.get("Refers-To-Page-ID")),
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload": payload if is_response else None,
    }


def _format_head(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_head(message: bytes) -> tuple[str, dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    first_line, *lines = head.decode().split("\r\n")
    return first_line, dict(line.split(": ", 1) for line in lines), body


def _optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)
