"""Generate web crawl derivatives: metadata (WAT) and plain-text conversion (WET) records for WARC responses."""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame

from rowtide.llm import web_pages
from rowtide.llm.tasks import limit_batch_size, map_partitions
from rowtide.llm.warc import Fields, field, format_head, parse_fields, write_warc
from rowtide.operators.rows import select_columns

_SCHEMA = "warc_type string, record_id string, refers_to string, target_uri string, head string, block binary"
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_to_json = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode


def build_derivatives(
    records: DataFrame, *, max_inflated_bytes: int = 256 << 20
) -> DataFrame:
    """Build WAT and WET records from the ``response`` records in ``(head, block)`` rows, without a shuffle.

    Each response produces a ``metadata`` record: JSON containing all WARC and HTTP headers, the digests and their
    verification results, and the title, meta tags and links of an HTML page. HTML and other text payloads also
    produce a ``conversion`` record with the plain text. Both reference the response in ``WARC-Refers-To`` and copy
    its target URI, date and digests. The metadata record references the conversion in ``WARC-Concurrent-To``.
    Record ids are derived deterministically from the response, so duplicate rows and reruns give identical records.

    Returns ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``, ``head`` and ``block``. Rows with a null
    head are skipped, and a null block is treated as empty. Fields missing from a response are omitted. An empty
    page produces empty text. A payload that is not HTTP, cannot be decompressed or would decompress to more than
    ``max_inflated_bytes`` produces only a metadata record, with the reason in ``Problem``.
    """

    def convert_partition(batches):
        for batch in limit_batch_size(batches, "block"):
            responses = zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            )
            yield list(
                zip(
                    *(
                        row
                        for response in responses
                        for row in _derive_records(*response, max_inflated_bytes)
                    )
                )
            )

    cleaned_df = select_columns(
        records, head="make_valid_utf8(head)", block="coalesce(block, X'')"
    )
    return map_partitions(
        cleaned_df.filter(field("WARC-Type").rlike(r"(?i)^response\s*$")),
        convert_partition,
        _SCHEMA,
    )


def write_derivatives(records: DataFrame, path: str, **options) -> None:
    """Write ``build_derivatives`` to a new folder, as a ``.warc.wat.gz`` and a ``.warc.wet.gz`` file per partition."""
    extension = "if(warc_type = 'metadata', 'warc.wat', 'warc.wet')"
    write_warc(build_derivatives(records, **options), path, extension=extension)


def digest(content: bytes) -> str:
    """Return the digest of ``content`` in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _derive_records(
    head: str, block: bytes, max_inflated_bytes: int
) -> Iterator[tuple]:
    fields = parse_fields(head)
    warc_headers = _first_value_by_name(fields)
    source_id = warc_headers.get("warc-record-id")
    target_uri = warc_headers.get("warc-target-uri")
    date = warc_headers.get("warc-date")
    metadata, text = _extract_metadata_and_text(warc_headers, block, max_inflated_bytes)

    def build_record(
        warc_type: str,
        content_type: str,
        content: str,
        concurrent_to: str | None = None,
    ) -> tuple:
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type}:{source_id or head + digest(block)}').urn}>"
        output_block = content.encode(errors="replace")
        output_headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date or _UNKNOWN_DATE,
            "WARC-Target-URI": target_uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Source-Block-Digest": metadata["Block-Digest"],
            "WARC-Source-Payload-Digest": metadata.get("Payload-Digest"),
            "WARC-Truncated": (
                warc_headers.get("warc-truncated")
                if warc_type == "conversion"
                else None
            ),
            "WARC-Block-Digest": digest(output_block),
            "Content-Type": content_type,
            "Content-Length": len(output_block),
        }
        return (
            warc_type,
            record_id,
            source_id,
            target_uri,
            format_head(output_headers.items()),
            output_block,
        )

    conversion = (
        None
        if text is None
        else build_record("conversion", "text/plain; charset=utf-8", text)
    )
    envelope = {
        "Format": "WARC",
        "WARC-Header-Metadata": _group_fields_by_name(fields),
        "Payload-Metadata": metadata,
    }
    yield build_record(
        "metadata",
        "application/json",
        _to_json({"Envelope": envelope}),
        conversion and conversion[1],
    )
    if conversion:
        yield conversion


def _extract_metadata_and_text(
    warc_headers: dict[str, str], block: bytes, max_inflated_bytes: int
) -> tuple[dict, str | None]:
    """Return a response block's payload metadata and plain text. The text is None if it cannot be extracted."""
    metadata = {
        "Actual-Content-Length": len(block),
        **_verify_or_compute_digest("Block-Digest", warc_headers, block),
    }
    if not (response := web_pages.parse_response(block)):
        return metadata | {"Problem": "not an HTTP response"}, None
    http_headers = _first_value_by_name(response.fields)
    is_chunked = "chunked" in http_headers.get("transfer-encoding", "").lower()
    payload = (
        web_pages.decode_chunked_body(response.body) if is_chunked else response.body
    )
    metadata |= _verify_or_compute_digest("Payload-Digest", warc_headers, payload)
    metadata["HTTP-Response-Metadata"] = http_metadata = {
        "Response-Message": {
            "Version": response.version,
            "Status": str(response.status),
            "Reason": response.reason,
        },
        "Headers": _group_fields_by_name(response.fields),
        "Entity-Length": len(payload),
    }
    media_type = http_headers.get("content-type", "").partition(";")[0].strip().lower()
    if media_type and not media_type.startswith(("text/", *_HTML_TYPES)):
        return metadata, None
    try:
        content = web_pages.decompress(
            payload,
            http_headers.get("content-encoding", "").lower(),
            max_inflated_bytes,
        )
    except ValueError as error:
        return metadata | {"Problem": str(error)}, None
    text = web_pages.decode_text(content, http_headers.get("content-type", ""))
    if media_type in _HTML_TYPES or (not media_type and text.lstrip().startswith("<")):
        page = web_pages.parse_page(text)
        http_metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
        return metadata, page.text
    return metadata, text if media_type else None


def _verify_or_compute_digest(
    name: str, warc_headers: dict[str, str], content: bytes
) -> dict:
    """Return the declared digest and, for supported algorithms, whether it is valid. Compute one if it is missing."""
    if not (declared := warc_headers.get(f"warc-{name.lower()}")):
        return {name: digest(content)}
    algorithm, _, expected = declared.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return {name: declared}
    actual = hashlib.new(algorithm, content).digest()
    is_valid = expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")
    return {name: declared, f"{name}-Verified": is_valid}


def _first_value_by_name(fields: Fields) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(fields)}


def _group_fields_by_name(fields: Fields) -> dict[str, str | list[str]]:
    """Convert header fields to a JSON-serialisable dict, collecting the values of repeated names into lists."""
    grouped: dict[str, list[str]] = {}
    for name, value in fields:
        grouped.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in grouped.items()
    }
