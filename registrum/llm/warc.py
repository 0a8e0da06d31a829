"""Write pages to WARC archives and read archives back, reassembling segmented records.

I/O uses Spark's built-in text source and sink, so archives can be on any file system the session
can access, a failed task leaves no partial file, and no file is ever fully loaded into memory.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from registrum.concurrency import map_concurrently
from registrum.filesystem import glob_names, move
from registrum.llm.support import warc_records
from registrum.llm.support.tables import (
    detect_hot_keys,
    id_sort_key,
    materialize_stage,
    text_or_empty,
)
from registrum.llm.support.texts import CHUNK_BYTES, as_bytes, chunk_bounds
from registrum.llm.support.warc_records import (
    BLANK_LINE,
    VERSION,
    Record,
    parse_header_fields,
    get_int_field,
)
from registrum.operators.joins import lookup_join

RECORDS_PER_FILE = 100_000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_RECORD_BYTES = (1 << 24) - 1

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "n_segments": pa.int32(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "head": pa.binary(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class Framing:
    """Maximum segment size, HTTP chunk size and gzip compression level for WARC records."""

    segment_bytes: int = 1 << 15
    chunk_bytes: int = 1 << 13
    compression_level: int = 1


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    revisit_bytes: int = 100,
    framing: Framing = Framing(),
) -> None:
    """Write one record per page to ``.warc.gz`` files in the new directory ``path``.

    The payload is the UTF-8 encoded ``html`` (empty if null), segmented as needed to fit any size.
    Among identical payloads of at least ``revisit_bytes``, the page with the smallest ID becomes a
    response record and the rest become revisit records. Null IDs sort last, and ties are broken by
    a URL fingerprint. Duplicate rows produce duplicate records. A null ID or URL is omitted from
    the header, and whitespace and control characters in URLs are percent-encoded. Other columns
    are ignored.
    """
    payload = text_or_empty("html").cast("binary").alias("payload")
    records = (
        pages.select(col("page_id").cast("long"), col("url").cast("string"), payload)
        .withColumn("digest", sha2("payload", 256))
        .withColumn("record", md5(to_json(struct("page_id", "url", "digest"))))
    )
    large_records = records.where(octet_length("payload") >= revisit_bytes)
    digests = materialize_stage(
        large_records.select("digest", id_sort_key("page_id").alias("order"), "record"),
        "digests",
    )
    first_record = F.min(struct("order", "record"))["record"].alias("original")
    digest_groups = digests.frame.groupBy("digest").agg(
        first_record, count("*").alias("copies")
    )
    originals = digest_groups.where("copies > 1").drop("copies")
    hot_keys = detect_hot_keys(digests, "digest")
    joined = lookup_join(records, originals, ["digest"], "left", skew_of=hot_keys)

    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    gzip_members = joined.mapInArrow(
        partial(_encode_gzip_members, framing, date), "value binary"
    )
    writer = gzip_members.select(col("value").cast("string")).write
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        path, "none", lineSep="\0"
    )
    digests.discard()

    spark = pages.sparkSession
    stems = [
        f"{path}/{name.removesuffix('.txt')}"
        for name in glob_names(spark, f"{path}/*.txt")
    ]
    map_concurrently(
        spark, lambda stem: move(spark, f"{stem}.txt", f"{stem}.warc.gz"), stems
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's ``.warc.gz`` and ``.warc`` files into one row per logical record.

    Segments may appear in any file and in any order. They are grouped by origin ID, sorted and
    validated against the total length. Duplicate continuation records are ignored. The ``payload``
    of an HTTP message is dechunked and verified against its digest. A revisit record has no
    payload; ``refers_to`` identifies the original record.

    Records that fail validation are returned with a null payload and the reason in ``problem``.
    """
    chunks = _read_byte_chunks(spark, path)
    unsegmented = chunks.mapInArrow(
        _read_unsegmented_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    segments = chunks.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    return unsegmented.union(
        sorted_segments.mapInArrow(
            _reassemble_segments, from_arrow_schema(_RECORD_SCHEMA)
        )
    )


def _read_byte_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``file`` as small byte chunks, in order and within a single partition.

    Spark never splits a gzip file. It does split uncompressed files, so their chunks must be
    re-sorted. Their delimiter cannot overlap itself, so all splits agree on chunk boundaries.
    """
    file_id = xxhash64("_metadata.file_path").alias("file")
    value = col("value").cast("binary")
    compressed = spark.read.text(
        path, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    compressed = compressed.select(
        file_id, concat(value, lit(BLANK_LINE)).alias("value")
    )

    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    uncompressed = spark.read.text(
        path, lineSep=VERSION.decode(), pathGlobFilter="*.warc"
    )
    uncompressed = uncompressed.select(
        file_id, concat(lit(VERSION), value).alias("value"), position
    )
    sorted_chunks = uncompressed.repartition("file").sortWithinPartitions(
        "file", "place"
    )
    return compressed.union(sorted_chunks.drop("place"))


def _encode_gzip_members(
    framing: Framing, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each record as a separate gzip member to allow random access to the archive.

    The text sink appends a separator to every row. For a record under 16 MB, the member's last byte
    (the high byte of its size field) is zero, so it is stripped here and used as the separator.
    """

    def compress_record(record: bytes) -> bytes:
        if len(record) > _MAX_RECORD_BYTES:
            raise ValueError(
                "A record must stay under 16 MB; choose a smaller segment size."
            )
        return zlib.compress(record, framing.compression_level, wbits=31)[:-1]

    for batch in batches:
        for bounds in chunk_bounds(batch["payload"]):
            pages = batch[bounds].to_pylist()
            members = [
                compress_record(record)
                for page in pages
                for record in _build_page_records(page, framing, date)
            ]
            yield pa.record_batch({"value": pa.array(members, pa.binary())})


def _build_page_records(page: dict, framing: Framing, date: str) -> Iterator[bytes]:
    record_id = uuid.UUID(page["record"], version=3)
    url = page["url"] and re.sub(
        r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), page["url"]
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": url}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_fields,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    block = warc_records.HTTP_RESPONSE_HEADER
    if page["original"] in (None, page["record"]):
        block += warc_records.chunked(page["payload"], framing.chunk_bytes)
    else:
        fields["WARC-Type"], fields["WARC-Profile"] = "revisit", _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{uuid.UUID(page['original'], version=3).urn}>"

    offsets = range(0, len(block), framing.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{uuid.uuid3(record_id, str(segment_number)).urn}>",
                **common_fields,
                "WARC-Segment-Origin-ID": f"<{record_id.urn}>",
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield warc_records.serialise(
            fields, block[offset : offset + framing.segment_bytes]
        )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    rows = (
        row
        for batch in batches
        for bounds in chunk_bounds(batch["value"])
        for row in zip(
            batch["file"][bounds].to_numpy(), as_bytes(batch["value"][bounds])
        )
    )
    for _, file_rows in groupby(rows, itemgetter(0)):
        yield from warc_records.parse(chunk for _, chunk in file_rows)


def _is_segment(record: Record) -> bool:
    return not record.problem and b"\r\nwarc-segment-number:" in record.head.lower()


def _read_unsegmented_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        _record_to_row(record, 1)
        for record in _parse_batches(batches)
        if not _is_segment(record)
    )
    return _to_record_batches(rows, _RECORD_SCHEMA)


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_segment_row(record: Record) -> dict:
        fields = parse_header_fields(record.head)
        origin_id = fields.get("warc-segment-origin-id") or fields.get("warc-record-id")
        segment_number = get_int_field(fields, "warc-segment-number")
        return {
            "origin": origin_id,
            "number": segment_number,
            "head": record.head,
            "payload": record.block,
        }

    return _to_record_batches(
        map(to_segment_row, filter(_is_segment, _parse_batches(batches))),
        _SEGMENT_SCHEMA,
    )


def _reassemble_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_segments(origin_id: str, segments: Iterable[dict]) -> list[dict]:
        by_number, copy_count = {}, 0
        for segment in segments:
            by_number.setdefault(segment["number"], segment)
            copy_count += segment["number"] == 1
        sorted_segments = list(by_number.values())
        block = b"".join(segment["payload"] for segment in sorted_segments)
        total_length = get_int_field(
            parse_header_fields(sorted_segments[-1]["head"]),
            "warc-segment-total-length",
        )
        problem = None
        if total_length is None or list(by_number) != list(
            range(1, len(sorted_segments) + 1)
        ):
            problem = "missing segment"
        elif total_length != len(block):
            problem = "wrong total length"
        row = _record_to_row(
            Record(sorted_segments[0]["head"], block, problem), len(sorted_segments)
        )
        return [{**row, "record_id": origin_id}] * max(copy_count, 1)

    sub_batches = (
        batch[bounds] for batch in batches for bounds in chunk_bounds(batch["payload"])
    )
    groups = groupby(
        (row for batch in sub_batches for row in batch.to_pylist()),
        itemgetter("origin"),
    )
    return _to_record_batches(
        (row for group in groups for row in merge_segments(*group)), _RECORD_SCHEMA
    )


def _record_to_row(record: Record, segment_count: int) -> dict:
    fields = parse_header_fields(record.head)
    payload = None
    problem = record.problem
    if not problem and fields.get("warc-type") != "revisit":
        try:
            payload = _extract_verified_payload(fields, record.block)
        except ValueError as error:
            problem = str(error)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": get_int_field(fields, "warc-page-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "n_segments": segment_count,
        "payload": payload,
        "problem": problem,
    }


def _extract_verified_payload(fields: dict[str, str], block: bytes) -> bytes:
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = warc_records.extract_http_payload(block) if is_http else block
    algorithm, _, expected = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, payload).digest()
        if (
            expected != digest.hex()
            and expected != base64.b32encode(digest).decode().lower()
        ):
            raise ValueError("wrong payload digest")
    return payload


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["payload"] or b"") + 512
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
