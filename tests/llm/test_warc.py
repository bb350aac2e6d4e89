import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from maintlens.llm.queries import archived_pages
from maintlens.llm.warc import read_archives, write_archives
from maintlens.llm.warc_format import WarcError, compress_record, read_records
from tests.builders import NOW, frame
from tests.llm.corpus import with_clashing_columns
from tests.support import values

PAGE_SCHEMA = "page_id bigint, url string, html string"

VALID_RECORD = compress_record({"WARC-Type": "resource"}, b"abc")


def make_corrupted_record(old, new):
    """Return a copy of ``VALID_RECORD`` deliberately corrupted by replacing ``old`` with ``new``."""
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


def test_records_are_framed_by_length_regardless_of_content():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        VALID_RECORD,
        random.Random(1).randbytes(200_000),
        bytes(1_000_000),
    ]
    members = [compress_record({"WARC-Type": "resource"}, block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [record.payload for record in records] == blocks
    assert [record.offset for record in records] == [
        sum(map(len, members[:n])) for n in range(len(members))
    ]


def test_base32_digests_from_other_writers_are_verified():
    headers = {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(b'abc').digest()).decode()}"
    }
    assert (
        next(read_records(io.BytesIO(compress_record(headers, b"abc")))).payload
        == b"abc"
    )
    with pytest.raises(WarcError, match="payload doesn't match"):
        next(read_records(io.BytesIO(compress_record(headers, b"abd"))))


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (VALID_RECORD[:-3], "ends within"),
        (VALID_RECORD[:-8] + bytes(8), "incorrect data check"),
        (b"not gzip", "header check"),
        (make_corrupted_record(b"\nabc", b"\nabd"), "block doesn't match"),
        (make_corrupted_record(b"Length: 3", b"Length: 2"), "Content-Length says"),
        (make_corrupted_record(b"Length: 3", b"Length: x"), "no number"),
        (make_corrupted_record(b"WARC/1.1", b"HTTP/1.1"), "WARC version"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_error_includes_byte_offset(damaged, complaint):
    with pytest.raises(WarcError, match=f"byte {len(VALID_RECORD)}: .*{complaint}"):
        list(read_records(io.BytesIO(VALID_RECORD + damaged)))


def test_truncated_archive_raises_if_strict_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut off.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:20])
    with pytest.raises(PythonException, match="ends within"):
        read_archives(spark, str(tmp_path)).collect()
    valid_row, error_row = read_archives(
        spark, str(tmp_path), strict=False, stream_from=1
    ).collect()
    assert (valid_row.payload, valid_row.error) == (
        b"abc",
        None,
    ) and "ends within" in error_row.error


def test_pages_round_trip_with_duplicate_payloads_as_revisit_records(spark, tmp_path):
    large, small = "é" * 50, "x" * 99
    rows = [
        (5, "http://a.example/", large),
        (2, None, large),
        (2, None, large),
        (None, "u", large),
        (1, "u", small),
    ]
    rows += [
        (3, "u", small),
        (6, "u", None),
        (7, "http://b.example/ä b\r\nPage-ID: 0", ""),
        (None, "u", "\0" * 100),
    ]
    with_clashing_columns(frame(spark, PAGE_SCHEMA, rows), "digest").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = archived_pages(spark, str(tmp_path), f"{tmp_path}/out").collect()

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        refers_to = 2 if html == large and page_id != 2 else None
        record_type = "revisit" if refers_to else "response"
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            refers_to,
        )

    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(page_id, html) for page_id, _, html in rows
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n"),
        decompressed.count(large.encode()),
    ) == (len(rows), 2)


def test_page_over_16_mib_produces_valid_archive(spark, tmp_path):
    pages = spark.range(2, numPartitions=1).selectExpr(
        "id AS page_id", "'u' AS url", "repeat('ab', 9e6 - id) AS html"
    )
    write_archives(pages, f"{tmp_path}/out", NOW)
    responses = read_archives(spark, f"{tmp_path}/out").filter(
        "record_type = 'response'"
    )
    assert values(responses.selectExpr("length(payload) AS size"), "size") == [
        17_999_998,
        18_000_000,
    ]


def test_empty_input_writes_no_archives(spark, tmp_path):
    write_archives(frame(spark, PAGE_SCHEMA, []), f"{tmp_path}/out", NOW)
    assert read_archives(spark, f"{tmp_path}/out").count() == 0
