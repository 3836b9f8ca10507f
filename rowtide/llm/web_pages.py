"""Decoding of captured HTTP responses, and extraction of text and links from HTML pages."""

from __future__ import annotations

import codecs
import html
import re
import zlib
from typing import NamedTuple

import zstandard

from rowtide.llm.warc import Fields, parse_fields

# Elements that start a new line of text.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)
# Maps each linking element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
}

# Unclosed markup matches to the end of the page, so no input is scanned twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|template|title)(?=[\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1\s*>|\Z)"
    rf"|/?([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    rf"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_STATUS_LINE = re.compile(rb"(HTTP/[\d.]+) +(\d{3}) *([^\r\n]*)")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})(?:;[^\n]*|[ \t\r]*)\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")
# Four bytes of zstd can decompress to 128 KB, so one step exceeds the size limit by at most 16 MB.
_ZSTD_BYTES_PER_STEP = 512
# Unused input is copied at the end of each member, so small chunks keep bodies with many members fast to decompress.
_GZIP_BYTES_PER_STEP = 16 << 10
_GZIP_MAGIC = b"\x1f\x8b"


class HttpResponse(NamedTuple):
    version: str
    status: int
    reason: str
    fields: Fields
    body: bytes


class Page(NamedTuple):
    text: str
    title: str | None
    links: list[dict[str, str]]
    metas: list[dict[str, str]]


def parse_response(block: bytes) -> HttpResponse | None:
    """Parse a block as an HTTP response. Return None if it does not start with a status line."""
    if not (status_match := _STATUS_LINE.match(block)):
        return None
    head, body = [*_BLANK_LINE.split(block, 1), b""][:2]
    version, code, reason = (part.decode("latin-1") for part in status_match.groups())
    return HttpResponse(
        version, int(code), reason, parse_fields(head.decode("latin-1")), body
    )


def decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Return it unchanged if the crawler already decoded it but kept the header."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def decompress(payload: bytes, content_encoding: str, max_bytes: int) -> bytes:
    """Decompress a payload. Raise ValueError for an unknown encoding, corrupt data or output over ``max_bytes``."""
    if content_encoding in ("", "identity") or not payload:
        return payload
    if content_encoding == "zstd":
        return _decompress_zstd(payload, max_bytes)
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content coding {content_encoding}")
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            return _inflate(payload, window_bits, max_bytes)
        except zlib.error:
            continue
    raise ValueError(f"damaged {content_encoding} data")


def decode_text(content: bytes, content_type: str) -> str:
    """Decode text using, in order of precedence, the byte order mark, header charset, page charset or UTF-8."""
    bom_encodings = {
        codecs.BOM_UTF8: "utf-8-sig",
        codecs.BOM_UTF16_LE: "utf-16",
        codecs.BOM_UTF16_BE: "utf-16",
    }
    for bom, encoding in bom_encodings.items():
        if content.startswith(bom):
            return content.decode(encoding, "replace")
    for source in (content_type, content[:1024].decode("latin-1")):
        if charset_match := _CHARSET.search(source):
            try:
                encoding = codecs.lookup(charset_match[1]).name
                # Browsers decode ASCII and ISO-8859-1 as their superset, Windows-1252.
                return content.decode(
                    "cp1252" if encoding in ("ascii", "iso8859-1") else encoding,
                    "replace",
                )
            except (LookupError, UnicodeError):
                continue
    return content.decode(errors="replace")


def parse_page(markup: str) -> Page:
    """Extract a page's visible text (one block per line, whitespace collapsed), title, links and meta tags."""
    parts = _MARKUP.split(
        _OVERLONG_CHAR_REFERENCE.sub("\ufffd", markup.replace("\0", "\ufffd"))
    )
    text_fragments = [parts[0]]
    title = None
    links = []
    metas = []
    for hidden_element, content, element, attributes, text in zip(
        *(parts[i::5] for i in range(1, 6))
    ):
        element = element and element.lower()
        if element in _BLOCK_ELEMENTS:
            text_fragments.append("\0")
        elif attributes and element == "meta":
            metas.append(_parse_attributes(attributes))
        elif (
            attributes
            and (url_attr := _LINK_ATTRIBUTES.get(element))
            and (url := _parse_attributes(attributes).get(url_attr))
        ):
            links.append({"path": f"{element.upper()}@/{url_attr}", "url": url})
        elif hidden_element and title is None and hidden_element.lower() == "title":
            title = " ".join(html.unescape(content).split())
        text_fragments.append(text)
    lines = (
        " ".join(line.split())
        for line in html.unescape("".join(text_fragments)).split("\0")
    )
    return Page("\n".join(filter(None, lines)), title, links, metas)


def _inflate(payload: bytes, window_bits: int, max_bytes: int) -> bytes:
    """Decompress the first stream and any subsequent gzip members, skipping other bytes such as padding."""
    decompressor = zlib.decompressobj(window_bits)
    content = bytearray()
    offset = 0
    while chunk := payload[offset : offset + _GZIP_BYTES_PER_STEP]:
        decompressor = (
            zlib.decompressobj(16 + zlib.MAX_WBITS)
            if decompressor.eof
            else decompressor
        )
        content += decompressor.decompress(chunk, max_bytes + 1 - len(content))
        offset += len(chunk) - len(decompressor.unused_data)
        if len(content) > max_bytes:
            raise ValueError(f"the payload inflates to over {max_bytes} bytes")
        if decompressor.eof and not _GZIP_MAGIC.startswith(
            payload[offset : offset + 2]
        ):
            if (offset := payload.find(_GZIP_MAGIC, offset)) < 0:
                break
    if not decompressor.eof:
        raise zlib.error("the last member is cut off")
    return bytes(content)


def _decompress_zstd(payload: bytes, max_bytes: int) -> bytes:
    decompressor = zstandard.ZstdDecompressor()
    content = bytearray()
    offset = 0
    frame_decoder = decompressor.decompressobj()
    try:
        while chunk := payload[offset : offset + _ZSTD_BYTES_PER_STEP]:
            frame_decoder = (
                decompressor.decompressobj() if frame_decoder.eof else frame_decoder
            )
            content += frame_decoder.decompress(chunk)
            offset += len(chunk) - len(frame_decoder.unused_data)
            if len(content) > max_bytes:
                raise ValueError(f"the payload inflates to over {max_bytes} bytes")
    except zstandard.ZstdError as error:
        raise ValueError("damaged zstd data") from error
    if not frame_decoder.eof:
        raise ValueError("damaged zstd data")
    return bytes(content)


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): html.unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(text))
    }
