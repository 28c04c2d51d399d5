"""Derive metadata (WAT) and plain-text (WET) records from crawl responses."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.arrays import slice_batches
from starloom.llm.warc.pages import Page, decode_entity, parse_page
from starloom.llm.warc.records import (
    Fields,
    MalformedRecord,
    Message,
    digest,
    digest_matches,
    decode_body,
    format_record,
    parse_record,
    parse_response,
)

_HTML_TYPES = ("text/html", "application/xhtml+xml")

_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "warc_date": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "source_intact": pa.bool_(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)


def derive_records(records: DataFrame, max_entity_bytes: int = 2**27) -> DataFrame:
    """Return one row per record derived from the complete WARC records in the binary ``record`` column (no shuffle).

    Each response produces a ``metadata`` record whose JSON contains the source's WARC and HTTP headers, digests, title,
    meta tags and links. An HTML or plain-text response with a 2xx status also produces a ``conversion`` record with
    the extracted text, which may be empty. Both reference the response in ``WARC-Refers-To``, and the metadata record
    references the conversion in ``WARC-Concurrent-To``. Ids and dates are derived from the source, so reruns and
    duplicate rows produce byte-identical output.

    Digests are copied from the source, or computed if missing; ``source_intact`` indicates whether the source block
    matches its declared digest. If a payload is unreadable or decompresses to more than ``max_entity_bytes``, only the
    metadata record is emitted, with the error in ``problem``. A null or malformed record produces a row with only
    ``problem`` set. Other record types are skipped, and other columns are ignored.
    """
    derive_batches = partial(_derive_batches, max_entity_bytes=max_entity_bytes)
    return records.select("record").mapInArrow(
        derive_batches, from_arrow_schema(_SCHEMA)
    )


def _derive_batches(
    batches: Iterator[pa.RecordBatch], max_entity_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "record"):
        rows = []
        for record in batch["record"].to_numpy(False):
            try:
                rows += _derive_record(parse_record(record or b""), max_entity_bytes)
            except MalformedRecord as error:
                rows.append({"problem": str(error)})
        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


def _derive_record(source: Message, max_entity_bytes: int) -> list[dict[str, Any]]:
    fields = source.by_name()
    if fields.get("warc-type") != "response":
        return []
    if not fields.get("warc-record-id"):
        raise MalformedRecord("no WARC-Record-ID")
    base_row = {
        "refers_to": fields["warc-record-id"],
        "target_uri": fields.get("warc-target-uri"),
        "warc_date": fields.get("warc-date"),
        "source_block_digest": fields.get("warc-block-digest") or digest(source.body),
        "source_payload_digest": fields.get("warc-payload-digest"),
        "source_intact": digest_matches(fields.get("warc-block-digest"), source.body),
    }
    http_metadata: dict[str, Any] = {}
    page = None
    try:
        response, status = parse_response(source.body)
        base_row["source_payload_digest"] = base_row["source_payload_digest"] or digest(
            response.body
        )
        http_metadata = {
            "Response-Message": status,
            "Headers": _fields_to_dict(response.fields),
            "Entity-Length": len(response.body),
            "Entity-Digest": base_row["source_payload_digest"],
        }
        page = (
            _read_payload(response, max_entity_bytes)
            if status["Status"].startswith("2")
            else None
        )
    except MalformedRecord as error:
        base_row["problem"] = str(error)

    conversions = []
    if page:
        http_metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
        conversions.append(
            _build_derived_row(
                base_row, "conversion", "text/plain; charset=utf-8", page.text
            )
        )
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": _fields_to_dict(source.fields),
        "Payload-Metadata": {
            "Actual-Content-Length": len(source.body),
            "Block-Digest": base_row["source_block_digest"],
            "HTTP-Response-Metadata": http_metadata,
        },
    }
    concurrent_to_fields = [
        ("WARC-Concurrent-To", conversion["record_id"]) for conversion in conversions
    ]
    content = json.dumps({"Envelope": envelope}, ensure_ascii=False)
    return [
        _build_derived_row(
            base_row, "metadata", "application/json", content, *concurrent_to_fields
        ),
        *conversions,
    ]


def _read_payload(response: Message, max_entity_bytes: int) -> Page | None:
    content_type = response.by_name().get("content-type", "text/html")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None
    text = decode_entity(decode_body(response, max_entity_bytes), content_type)
    return parse_page(text) if media_type in _HTML_TYPES else Page(text, None, [], [])


def _build_derived_row(
    base_row: dict[str, Any],
    warc_type: str,
    content_type: str,
    content: str,
    *extra_fields: tuple[str, str],
) -> dict[str, Any]:
    record_id = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, base_row['refers_to'] + warc_type).urn}>"
    )
    fields = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", base_row["warc_date"]),
        ("WARC-Target-URI", base_row["target_uri"]),
        ("WARC-Refers-To", base_row["refers_to"]),
        *extra_fields,
        ("Content-Type", content_type),
    ]
    return {
        **base_row,
        "warc_type": warc_type,
        "record_id": record_id,
        "record": format_record(fields, content.encode()),
    }


def _fields_to_dict(fields: Fields) -> dict[str, str | list[str]]:
    """Convert header fields to a dict. Repeated fields, such as Set-Cookie, map to a list of all their values."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in fields:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }
