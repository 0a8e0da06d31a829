"""Parse and serialise WARC 1.1 records and the HTTP responses they contain."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

VERSION = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


@dataclass(frozen=True)
class Record:
    """A WARC record's header, content block and framing error, if any."""

    head: bytes
    block: bytes
    problem: str | None = None


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lower-case field name."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def get_int_field(fields: dict[str, str], name: str) -> int | None:
    """Return a field as a 64-bit integer, or None if it is missing, invalid or out of range."""
    text = fields.get(name, "")
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text) and abs(int(text)) < 2**63
        else None
    )


def serialise(fields: dict[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def parse(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Parse WARC records from byte chunks, which need not align with record boundaries.

    A malformed record is yielded with its error, and parsing resumes at the next version line.
    """
    chunks, buffer = iter(chunks), bytearray()

    def fill_buffer(length: int) -> bool:
        while len(buffer) < length and (chunk := next(chunks, None)) is not None:
            buffer.extend(chunk)
        return len(buffer) >= length

    def find_header_end() -> int:
        search_start = 0
        while (end := buffer.find(BLANK_LINE, search_start)) < 0:
            search_start = len(buffer) - len(BLANK_LINE)
            if not fill_buffer(len(buffer) + 1):
                return len(buffer)
        return end

    while fill_buffer(len(VERSION)):
        start = buffer.find(VERSION)
        del buffer[: start if start >= 0 else 1 - len(VERSION)]
        if start < 0:
            continue
        header = bytes(buffer[: find_header_end()])
        del buffer[: len(header) + len(BLANK_LINE)]
        length = get_int_field(parse_header_fields(header), "content-length")
        if length is None or length < 0:
            yield Record(header, b"", "no content length")
        elif not (
            fill_buffer(length + len(BLANK_LINE))
            and buffer.startswith(BLANK_LINE, length)
        ):
            yield Record(header, b"", "wrong content length")
        else:
            yield Record(header, bytes(buffer[:length]))
            del buffer[: length + len(BLANK_LINE)]


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP body, decoding it if chunked. Raise ValueError on malformed chunks."""
    header, _, body = message.partition(BLANK_LINE)
    if (
        "chunked"
        not in parse_header_fields(header).get("transfer-encoding", "").lower()
    ):
        return body
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, pos):
        start = size_match.end()
        end = size_match.end() + int(size_match[1], 16)
        if start == end:
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[start:end])
        pos = end + 2
    raise ValueError("broken chunked framing")
