"""Write web pages to compressed WARC files, and read them in parallel with multiple tasks per file.

Tasks open files through Arrow file systems, so shared mounts, HDFS, S3 and GCS are all supported.
"""

import base64
import functools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, sha1, struct
from pyspark.sql.pandas.types import from_arrow_schema

from winnowry import filesystem
from winnowry.llm.batches import CHUNK_BYTES, split_batches
from winnowry.llm.warc_format import WarcReader, encode_record
from winnowry.llm.words import text_bytes
from winnowry.operators.joins import lookup_join
from winnowry.operators.ordering import with_exclusive_prefix_sums
from winnowry.workspace import materialize, materialized

DAMAGED = "damaged"
PAGE_ID_HEADER = "WARC-Page-ID"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_MIN_SPLIT_BYTES = 256 * 1024

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> int:
    """Write one record per ``page_id, url, html`` row to a new directory, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a
    response, and the others as revisit records that refer to it. Each partition writes one file atomically, so
    tasks are safe to retry. ``date`` is the capture time and defaults to now.

    Null html becomes an empty payload, and long html is not truncated. A null URL is written as ``about:invalid``.
    Null ids rank lowest, and ties are broken by URL. Duplicate rows are written again with the same record id.
    Other columns are ignored, and empty input produces an empty directory.
    """
    spark = pages.sparkSession
    filesystem.create_directory(spark, folder)
    page = struct(
        col("page_id").cast("long").alias("id"),
        coalesce("url", lit(_PLACEHOLDER_URL)).alias("url"),
    )
    hashed_pages = pages.select(
        page.alias("page"), text_bytes("html"), sha1(text_bytes("html")).alias("digest")
    )
    large_pages = hashed_pages.where(F.length("html") >= min_revisit_bytes)
    payloads = large_pages.groupBy("digest").agg(
        F.max("page").alias("original"), count("*").alias("copies")
    )
    stamp = (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = functools.partial(
        _write_file, filesystem.to_qualified_uri(spark, folder), stamp
    )
    with materialized(
        payloads.where("copies > 1").drop("copies")
    ) as duplicate_payloads:
        records = lookup_join(
            hashed_pages, duplicate_payloads, ["digest"], "left", salt_by=["page"]
        )
        return (
            records.mapInArrow(write_partition, "n_records BIGINT")
            .agg(F.sum("n_records"))
            .first()[0]
            or 0
        )


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the ``.warc.gz`` files at or under ``path``, returning one row per record.

    Files are divided into splits of ``split_bytes``, by default sized as Spark would size them. Each task scans its
    split for the gzip magic bytes, accepts a candidate only if it decodes to a WARC record, and reads every record
    that starts in the split, even if it extends past the end. The result is independent of the split boundaries.

    ``offset`` and ``length`` locate a record in its ``file``. Header names are lowercased. A corrupt byte range,
    such as a truncated tail, produces one row with ``record_type`` "damaged", and reading resumes after it.
    """
    files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.warc.gz"
    )
    files = materialize(
        files.selectExpr("_metadata.file_path AS file", "length AS size").where(
            "size > 0"
        )
    )
    if split_bytes is None:
        bytes_per_core = (
            files.agg(F.sum("size")).first()[0] or 0
        ) // spark.sparkContext.defaultParallelism
        max_partition_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        split_bytes = min(max(bytes_per_core, _MIN_SPLIT_BYTES), max_partition_bytes)

    files = files.withColumn("n_splits", expr(f"(size - 1) DIV {split_bytes} + 1"))
    n_splits = files.agg(F.sum("n_splits")).first()[0] or 1
    splits = with_exclusive_prefix_sums(
        files, [], ["file"], splits_before="n_splits"
    ).selectExpr("*", "explode(sequence(0, n_splits - 1)) AS split")
    partitioned_splits = splits.repartitionById(
        n_splits, expr("int(splits_before + split)")
    )
    byte_ranges = partitioned_splits.selectExpr(
        "file",
        "size",
        f"split * {split_bytes} AS start",
        f"least((split + 1) * {split_bytes}, size) AS end",
    )
    return byte_ranges.mapInArrow(_read_splits, from_arrow_schema(_RECORD_SCHEMA))


def build_page_index(records: DataFrame) -> DataFrame:
    """Return the full payload's size and SHA-1 and the record location for each response and revisit.

    A revisit takes its size and digest from the response it references, whose page id is ``refers_to``. These are
    null if that response is missing from ``records``. ``page_id`` is null for records without a page id.
    """
    pages = materialize(
        records.where("record_type IN ('response', 'revisit')").selectExpr(
            f"try_cast(headers['{PAGE_ID_HEADER.lower()}'] AS BIGINT) AS page_id",
            "headers[IF(record_type = 'revisit', 'warc-refers-to', 'warc-record-id')] AS response_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
            "record_type",
            f"nullif(headers['warc-target-uri'], '{_PLACEHOLDER_URL}') AS url",
            "file",
            "offset",
        )
    )
    responses = pages.where("record_type = 'response'")
    revisits = pages.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    originals = responses.selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    originals = originals.join(
        revisits.select("response_id").distinct(), "response_id", "semi"
    )
    resolved = lookup_join(
        revisits,
        materialize(originals.dropDuplicates(["response_id"])),
        ["response_id"],
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "file",
        "offset",
    )


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['url']} {page['id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_page_record(
    stamp: str, page: dict, html: bytes, digest: str, original: dict | None
) -> bytes:
    is_revisit = original not in (None, page)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": stamp,
        "WARC-Target-URI": page["url"],
        PAGE_ID_HEADER: page["id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": stamp,
        }
    return encode_record(
        headers, _HTTP_HEADER_TEMPLATE % len(html) + (b"" if is_revisit else html)
    )


def _write_file(
    folder: str, stamp: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    remaining_batches = split_batches(batches, "html")
    if (first_batch := next(remaining_batches, None)) is None:
        return
    fs, root = FileSystem.from_uri(folder)
    task_context = TaskContext.get()
    filename = f"part-{task_context.partitionId():05d}.warc.gz"
    temp_path = f"{root}/.{filename}.{task_context.taskAttemptId()}"
    n_records = 0
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for batch in chain([first_batch], remaining_batches):
            stream.write(
                b"".join(_encode_page_record(stamp, **row) for row in batch.to_pylist())
            )
            n_records += len(batch)
    fs.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch({"n_records": [n_records]})


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = FileSystem.from_uri(split["file"])
        rows, n_bytes = [], 0
        with fs.open_input_file(path) as file:
            for member in WarcReader(file, split["size"]).members(
                split["start"], split["end"]
            ):
                record_type = member.headers["warc-type"] if member.headers else DAMAGED
                length = member.end - member.start
                rows.append(
                    (
                        split["file"],
                        member.start,
                        length,
                        record_type,
                        member.headers,
                        member.payload,
                    )
                )
                n_bytes += length + len(member.block or b"")
                if n_bytes >= CHUNK_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
