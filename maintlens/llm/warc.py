"""Read and write WARC archives of web pages, deduplicating payloads on write.

I/O goes through Spark's built-in writer and reader, so any storage that Spark supports works, and failed or
re-executed tasks leave no partial or duplicate output.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from maintlens.llm.rows import join_results, encode_utf8
from maintlens.llm.scratch import Scratch, resolve_hadoop_path
from maintlens.llm.warc_format import WarcError, compress_record, read_records
from maintlens.llm.workers import apply_row_udf, prepare_workers
from maintlens.workspace import run_concurrently

EXTENSION = ".warc.gz"

_RECORD_SCHEMA = """
    file string, offset bigint, record_type string, record_id string, refers_to_record string, url string,
    page_id bigint, headers map<string, string>, http_headers binary, payload binary, error string
"""
_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

# The text writer appends a separator to every row. A gzip member ends with the most significant byte of its
# uncompressed size, which is 0 below 16 MiB, so a NUL separator can replace that byte. Larger records are followed
# by a short metadata record that does end in 0.
_SEPARATOR = "\0"


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    records_per_file: int = 5_000,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to archives in the new directory ``path``.

    The payload is the UTF-8 encoded HTML, with no size limit and null treated as empty. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the lowest ``page_id`` gets a response record and the
    rest get revisit records. Rows tied for the lowest ID are all responses. Null IDs sort last and are omitted from
    the record. Null URLs become ``about:blank``, and characters invalid in a URI are percent-encoded. Other columns
    are ignored, and empty input produces no archives. A naive ``captured_at`` is interpreted as UTC.
    """
    spark = pages.sparkSession
    date = f"{captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at:%Y-%m-%dT%H:%M:%SZ}"
    page = F.struct(
        F.isnull("page_id").alias("unnamed"),
        F.col("page_id").cast("bigint").alias("id"),
        "url",
    )
    payloads = pages.select(
        page.alias("page"), encode_utf8("html").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))

    def resolve_original(group: Column) -> dict[str, Column]:
        return {
            "original": F.when(
                ~group["first"]["id"].eqNullSafe(F.col("page.id")), group["first"]
            )
        }

    with Scratch(spark, "warc") as scratch:
        duplicates = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
            F.col("digest").alias("key")
        )
        duplicates = duplicates.agg(
            F.min("page").alias("first"), F.count("*").alias("pages")
        ).where("pages > 1")
        joined = join_results(
            payloads,
            "digest",
            scratch.stage(duplicates.drop("pages")),
            resolve_original,
        )
        member = apply_row_udf(
            partial(_build_gzip_member, date=date),
            "binary",
            "page",
            "original",
            "digest",
            "payload",
        )
        writer = joined.select(member.cast("string")).write.option(
            "maxRecordsPerFile", records_per_file
        )
        writer.text(path, compression="none", lineSep=_SEPARATOR)

    fs, output_dir = resolve_hadoop_path(spark, path)
    parts = [
        status.getPath()
        for status in fs.globStatus(output_dir.suffix("/part-*.txt"))
        if status.getLen()
    ]
    run_concurrently(
        spark, [partial(_rename_part_file, spark, part.toString()) for part in parts]
    )


def read_archives(
    spark: SparkSession, path: str, strict: bool = True, stream_from: int = 128 << 20
) -> DataFrame:
    """Read all archives under ``path`` into one row per record, validating framing and digests.

    Each file is read sequentially by one task. A corrupt record fails the job; with ``strict=False``, it instead
    produces a row with the reason in ``error`` and the rest of the file is skipped. Revisit records have an empty
    ``payload`` and reference their response's ``record_id`` in ``refers_to_record``. Spark loads whole files into
    memory, so files of at least ``stream_from`` bytes are streamed through Arrow's file systems instead.
    """
    prepare_workers(spark)
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{EXTENSION}", recursiveFileLookup=True
    )
    small_files = files.where(F.col("length") < stream_from).select("path", "content")
    large_files = files.where(F.col("length") >= stream_from).select(
        "path", F.lit(None).cast("binary")
    )
    read_partition = partial(_read_files, schema=to_arrow_schema(schema), strict=strict)
    return small_files.union(large_files).mapInArrow(read_partition, schema)


def _rename_part_file(spark: SparkSession, part: str) -> None:
    fs, source = resolve_hadoop_path(spark, part)
    if not fs.rename(
        source, resolve_hadoop_path(spark, part.removesuffix(".txt") + EXTENSION)[1]
    ):
        raise OSError(f"Can't rename {part}.")


def _target_uri(page: dict) -> str:
    return quote(page["url"], safe=_URI_PUNCTUATION) if page["url"] else "about:blank"


def _record_id(*key_parts: object) -> str:
    """Build a deterministic ID from the record's contents, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _build_gzip_member(
    page: dict, original: dict | None, digest: str, payload: bytes, date: str
) -> bytes:
    """Build a page's compressed record, omitting the final byte because the writer's separator supplies it."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["id"], page["url"], date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        headers["Page-ID"] = str(page["id"])
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(
            original["id"], original["url"], date, digest
        )
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original)
        headers["WARC-Refers-To-Date"] = date
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    member = compress_record(
        headers, http_headers.encode() + (b"" if original else payload)
    )
    if not member.endswith(_SEPARATOR.encode()):
        metadata_headers = {
            "WARC-Type": "metadata",
            "WARC-Record-ID": _record_id(headers["WARC-Record-ID"]),
            "WARC-Date": date,
            "WARC-Concurrent-To": headers["WARC-Record-ID"],
        }
        member += compress_record(metadata_headers, b"")
    return member[:-1]


def _read_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for row in _read_file(path, content, strict):
                rows.append(row)
                buffered_bytes += len(row.get("payload", b"")) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _read_file(path: str, content: pa.BinaryScalar, strict: bool) -> Iterator[dict]:
    if content.is_valid:
        stream = pa.BufferReader(content.as_buffer())
    else:
        fs, fs_path = FileSystem.from_uri(quote(unquote(path), safe="/:@"))
        stream = fs.open_input_stream(
            fs_path, compression=None, buffer_size=_BATCH_BYTES
        )
    with stream:
        try:
            for record in read_records(stream):
                page_id = record.headers.get("page-id", "")
                yield {
                    **record._asdict(),
                    "file": path,
                    "record_type": record.headers.get("warc-type"),
                    "record_id": record.headers.get("warc-record-id"),
                    "refers_to_record": record.headers.get("warc-refers-to"),
                    "url": record.headers.get("warc-target-uri"),
                    "page_id": (
                        int(page_id) if page_id.removeprefix("-").isdecimal() else None
                    ),
                }
        except WarcError as exc:
            if strict:
                raise WarcError(f"{path}: {exc}") from exc
            yield {"file": path, "error": str(exc)}
