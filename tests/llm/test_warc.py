"""Tests for lossless WARC round trips. All corrupt records are synthetic."""

import gzip
import random

import pytest

from registrum.llm.support.warc_records import HTTP_RESPONSE_HEADER, parse, serialise
from registrum.llm.warc import Framing, read_warc, write_warc
from tests.crosscheck import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_MESSAGE = (
    HTTP_RESPONSE_HEADER
    + b"3;note=1\r\nabc\r\nA\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n"
)


def response(record_id, block, **fields):
    base_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    return serialise(
        base_fields | {key.replace("_", "-"): value for key, value in fields.items()},
        block,
    )


def make_segments(record_id, total=len(CHUNKED_MESSAGE)):
    def make_continuation(segment_number, block, total=None):
        fields = {
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
        }
        return serialise({**fields, "WARC-Segment-Total-Length": total}, block)

    first = response(record_id, CHUNKED_MESSAGE[:40], WARC_Segment_Number=1)
    return [
        first,
        make_continuation(2, CHUNKED_MESSAGE[40:-30]),
        make_continuation(3, CHUNKED_MESSAGE[-30:], total),
    ]


@pytest.mark.usefixtures("any_scale")
def test_round_trip(spark, tmp_path, with_clutter):
    rng, duplicate_html = random.Random(1), "é" * 50
    fragments = [
        "\r",
        "\n",
        "\r\n\r\n",
        "WARC/1.1\r\n",
        "0\r\n",
        "\0",
        "😀",
        "Content-Length: 1",
    ]
    random_bodies = [
        "".join(rng.choices(fragments, k=size)) for size in [*range(60), 60_000]
    ]
    responses = [
        *(
            (page_id, f"http://a.example/{page_id}", html)
            for page_id, html in enumerate(random_bodies)
        ),
        *[
            (100, None, duplicate_html),
            (101, "", "x" * 99),
            (102, "", "x" * 99),
            (None, "u", None),
        ],
        *[(103, "twice", "long " * 99)] * 2,
    ]
    revisits = [(page_id, "u", duplicate_html) for page_id in (None, *range(200, 240))]
    pages_df = spark.createDataFrame(revisits + responses, PAGES_SCHEMA)
    path = f"{tmp_path}/out"
    write_warc(
        with_clutter(pages_df), path, framing=Framing(segment_bytes=150, chunk_bytes=37)
    )

    expected = [
        (*page[:2], "response", (page[2] or "").encode(), None) for page in responses
    ]
    expected += [(*page[:2], "revisit", None, None) for page in revisits]
    records = read_warc(spark, path).collect()
    actual = [
        (row.page_id, row.url, row.record_type, row.payload, row.problem)
        for row in records
    ]
    assert_same_rows(actual, expected)
    (original_id,) = (row.record_id for row in records if row.page_id == 100)
    assert {row.refers_to for row in records} == {None, original_id}
    assert max(row.n_segments for row in records) > 1_000

    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.warc.gz")
    )
    assert (
        warc_bytes.startswith(b"WARC/1.1\r\n")
        and warc_bytes.count(b"WARC-Type: revisit") == 41
    )


def test_reassembles_segments_across_files_and_reports_corrupt_records(spark, tmp_path):
    first, second, third = make_segments("whole")
    plain_records = [
        third,
        *make_segments("gap")[::2],
        *make_segments("headless")[1:],
        *make_segments("endless")[:2],
    ]
    gzip_records = [
        *(second, second, *make_segments("short", total=5)),
        response("overlong", b"abc").replace(b"Length: 3", b"Length: 30"),
        *(
            first,
            response("cut", CHUNKED_MESSAGE[:-25]),
            response("simple", b"HTTP/1.0 200\r\n\r\nbody"),
        ),
        response("altered", CHUNKED_MESSAGE, WARC_Payload_Digest="sha1:AAAA"),
        response("truncated", CHUNKED_MESSAGE)[:-20],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        [
            ("whole", b"abc0123456789", None),
            ("simple", b"body", None),
            *(
                (record_id, None, "missing segment")
                for record_id in ("gap", "headless", "endless")
            ),
            *(
                (record_id, None, "wrong content length")
                for record_id in ("overlong", "truncated")
            ),
            ("short", None, "wrong total length"),
            ("cut", None, "broken chunked framing"),
            ("altered", None, "wrong payload digest"),
        ],
    )


def test_reads_uncompressed_archive_in_splits(spark, tmp_path, configure):
    rng = random.Random(2)
    fragments = [b"\r\n", b"WARC/1.1\r\n", b"WARC/", b"\xff", b"text"]
    bodies = {f"WARC/1.{n}": b"".join(rng.choices(fragments, k=n)) for n in range(150)}
    records = (
        response(record_id, b"HTTP/1.0 200\r\n\r\n" + body)
        for record_id, body in bodies.items()
    )
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    configure("spark.sql.files.maxPartitionBytes", "701")
    actual_df = read_warc(spark, str(tmp_path)).select(
        "record_id", "payload", "problem"
    )
    assert_same_rows(
        actual_df, [(record_id, body, None) for record_id, body in bodies.items()]
    )


@pytest.mark.parametrize("size", [1, 2, 5, 64])
def test_parses_records_across_buffer_boundaries(size):
    data = b"junk".join(
        [b"", *make_segments("one"), b"WARC/1.1\r\nWARC-Type: cut short"]
    )
    records = list(
        parse(data[offset : offset + size] for offset in range(0, len(data), size))
    )
    assert records == list(parse([data]))
    assert [record.problem for record in records] == [
        None,
        None,
        None,
        "no content length",
    ]


def test_escapes_url_to_prevent_header_injection(spark, tmp_path):
    write_warc(
        spark.createDataFrame([(1, "a\r\nWARC-Type: x", "")], PAGES_SCHEMA),
        f"{tmp_path}/out",
    )
    record = read_warc(spark, f"{tmp_path}/out").first()
    assert (record.url, record.record_type) == ("a%0D%0AWARC-Type:%20x", "response")


def test_empty_table(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/out")
    assert read_warc(spark, f"{tmp_path}/out").count() == 0
