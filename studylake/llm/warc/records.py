"""WARC 1.1 (ISO 28500) serialization with one gzip member per record, and URL sort keys."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple, Self
from urllib.parse import urlsplit

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_READ_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"
_DEFAULT_PORTS = {"http": 80, "https": 443}


class Record(NamedTuple):
    """A WARC record's header fields and content block. Field names are lowercased when parsed."""

    fields: Mapping[str, object]
    block: bytes

    def compressed(self) -> bytes:
        """Serialize the record as a gzip member, omitting fields whose value is None."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        header_lines = "".join(
            f"\r\n{name}: {value}"
            for name, value in fields.items()
            if value is not None
        )
        record_bytes = b"".join(
            [b"WARC/1.1", header_lines.encode(), _BLANK_LINE, self.block, _BLANK_LINE]
        )
        return zlib.compress(record_bytes, _COMPRESSION_LEVEL, _GZIP_WBITS)

    @classmethod
    def parse(cls, record_bytes: bytes) -> Self:
        header, _, body = record_bytes.partition(_BLANK_LINE)
        version, *header_lines = header.decode(errors="replace").split("\r\n")
        split_lines = (line.partition(":") for line in header_lines)
        fields = {name.lower(): value.strip(" \t") for name, _, value in split_lines}
        length = int(fields.get("content-length", -1))
        if (
            not version.startswith("WARC/")
            or length < 0
            or body[length:] != _BLANK_LINE
        ):
            raise ValueError("a gzip member is not one whole WARC record")
        return cls(fields, body[:length])

    @property
    def payload_holder(self) -> str | None:
        """The ID of the record that stores the payload: this record, or the one it revisits."""
        return self.fields.get("warc-refers-to") or self.fields.get("warc-record-id")

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(offset, compressed length, record)``, holding one record in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, Record.parse(b"".join(chunks))
        offset += length


def url_key(url: str | None) -> str:
    """The key under which the spellings of a URL sort together, and a site's pages side by side:
    ``http://www.Example.com:80/a?z=1&b=2#top`` gives ``com,example)/a?b=2&z=1``.

    What is not a URL with a host is its own key, in lower case, and null has the empty key.
    """
    url = (url or "").lower()
    try:
        parts = urlsplit(url)
        host, port = parts.hostname, parts.port
    except ValueError:
        return url
    if not host:
        return url
    host_key = ",".join(reversed(re.sub(r"^www\d*\.", "", host).rstrip(".").split(".")))
    if port not in (None, _DEFAULT_PORTS.get(parts.scheme)):
        host_key += f":{port}"
    query = "&".join(sorted(filter(None, parts.query.split("&"))))
    return f"{host_key}){parts.path or '/'}{'?' if query else ''}{query}"
