"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 26


class WarcError(ValueError):
    """Raised when the input is corrupt or is not a WARC archive."""


class Record(NamedTuple):
    """A parsed WARC record. ``offset`` is its gzip member's byte offset in the file; header names are lowercased."""

    offset: int
    headers: dict[str, str]
    http_headers: bytes
    payload: bytes


def compress_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding the block digest and content length headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
        wbits=_GZIP,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield validated records in archive order, holding only one in memory at a time."""
    reader = _GzipMemberReader(stream)
    while (offset := reader.advance()) is not None:
        try:
            headers = _parse_headers(reader.read_through(_BLANK_LINE))
            length = headers.get("content-length", "")
            if not length.isdecimal():
                raise WarcError("Content-Length is missing or no number")
            block = reader.read(int(length))
            if (
                len(block) < int(length)
                or reader.read(len(_BLANK_LINE) + 1) != _BLANK_LINE
            ):
                raise WarcError("the member doesn't end where Content-Length says")
            record = Record(offset, headers, *_split_block(headers, block))
            _verify_digest(headers.get("warc-block-digest"), block, "block")
            # Revisit, truncated and segmented records lack the full payload, so its digest can't be verified.
            if headers.get("warc-type") != "revisit" and not {
                "warc-truncated",
                "warc-segment-number",
            } & set(headers):
                _verify_digest(
                    headers.get("warc-payload-digest"), record.payload, "payload"
                )
        except (WarcError, zlib.error) as exc:
            raise WarcError(f"record at byte {offset}: {exc}") from exc
        yield record


class _GzipMemberReader:
    """Sequential reader that decompresses a stream's gzip members on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream, self._consumed = stream, 0
        self._input, self._output = b"", bytearray()
        self._inflater = zlib.decompressobj(_GZIP)

    def advance(self) -> int | None:
        """Start the next member and return its byte offset, or None at EOF."""
        self._inflater = zlib.decompressobj(_GZIP)
        return self._consumed - len(self._input) if self._has_input() else None

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes, or fewer if the current member ends first."""
        while len(self._output) < size and self._inflate():
            pass
        data = bytes(self._output[:size])
        del self._output[:size]
        return data

    def read_through(self, delimiter: bytes) -> bytes:
        """Read the current member up to ``delimiter``, which is consumed but not returned."""
        search_start = 0
        while (index := self._output.find(delimiter, search_start)) < 0:
            search_start = max(0, len(self._output) - len(delimiter))
            if search_start > _MAX_HEADER_BYTES or not self._inflate():
                raise WarcError("the headers don't end")
        return self.read(index + len(delimiter))[:index]

    def _has_input(self) -> bool:
        if not self._input:
            self._input = self._stream.read(_READ_BYTES)
            self._consumed += len(self._input)
        return bool(self._input)

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        had_input = self._has_input()
        decompressed = self._inflater.decompress(self._input, _INFLATE_BYTES)
        if not (had_input or decompressed or self._inflater.eof):
            raise WarcError("the file ends within the member")
        self._output += decompressed
        self._input = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        return True


def _parse_headers(data: bytes) -> dict[str, str]:
    version, *lines = (
        data.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    if not version.startswith("WARC/"):
        raise WarcError("the member doesn't begin with a WARC version")
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _split_block(headers: Mapping[str, str], block: bytes) -> tuple[bytes, bytes]:
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return b"", block
    http_headers, _, payload = block.partition(_BLANK_LINE)
    return http_headers, payload


def _verify_digest(digest_header: str | None, data: bytes, section: str) -> None:
    """Verify ``data`` against an ``algorithm:value`` digest. Writers may encode the value as hex or base32."""
    if digest_header is None:
        return
    algorithm, _, expected = digest_header.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise WarcError(f"the {section} digest uses the unknown algorithm {algorithm}")
    digest = hashlib.new(algorithm, data).digest()
    if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
        digest
    ).decode().lower().rstrip("="):
        raise WarcError(f"the {section} doesn't match its digest")
