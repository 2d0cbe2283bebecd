import gzip
import hashlib
import io
import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import generate_text, collect_row_counts, with_conflicting_columns
from winnowry.llm.jobs import archive_pages
from winnowry.llm.warc import build_page_index, read_warc, write_warc
from winnowry.llm.warc_format import GZIP_MAGIC, WarcReader, encode_record

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def record(block, compression_level=6):
    return encode_record({"WARC-Type": "resource"}, block, compression_level)


def read_in_splits(data, split_bytes):
    splits = (
        (start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    )
    return [
        member
        for split in splits
        for member in WarcReader(io.BytesIO(data), len(data)).members(*split)
    ]


@pytest.mark.parametrize("step", [1, 2, 7, 100, 10**6])
def test_records_are_read_exactly_once_despite_embedded_gzip_magic(step):
    # Synthetic adversarial input: the blocks are uncompressed, so their gzip magic bytes and nested records
    # appear verbatim in the file.
    blocks = [
        b"first",
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        record(b"inner") + record(b"next"),
        b"",
        b"last",
    ]
    assert [
        member.block
        for member in read_in_splits(
            b"".join(record(block, 0) for block in blocks), step
        )
    ] == blocks


@pytest.mark.parametrize("step", [5000, 70_000])
def test_large_nested_archive_is_read_as_one_record(step):
    rng = random.Random(0)
    nested_archive = b"".join(record(rng.randbytes(900)) for _ in range(200))
    blocks = (
        [rng.randbytes(3000) for _ in range(40)]
        + [nested_archive]
        + [rng.randbytes(3000) for _ in range(40)]
    )
    assert [
        member.block
        for member in read_in_splits(
            b"".join(record(block, 0) for block in blocks), step
        )
    ] == blocks


@pytest.mark.parametrize("step", [1, 13, 10**6])
def test_corrupt_ranges_are_reported_once_and_skipped(step):
    # Deliberately corrupted: leading junk bytes, a flipped checksum bit and a truncated final record.
    bad_checksum = bytearray(record(b"flipped"))
    bad_checksum[-6] ^= 1
    parts = [
        b"junk",
        record(b"one"),
        bytes(bad_checksum),
        record(b"two"),
        record(b"three"),
        record(b"cut off")[:-5],
    ]
    actual = [
        (member.end - member.start, member.block)
        for member in read_in_splits(b"".join(parts), step)
    ]
    assert actual == list(
        zip(map(len, parts), [None, b"one", None, b"two", b"three", None])
    )


class SeekTrackingFile(io.BytesIO):
    lowest = math.inf

    def seek(self, position):
        self.lowest = min(self.lowest, position)
        return super().seek(position)


def test_lookback_is_bounded_near_corruption_or_nested_archive():
    # Deliberately corrupted: junk bytes after every 500th record, and an entire archive nested in one record.
    rng, split_bytes = random.Random(1), 50_000
    parts = [
        record(rng.randbytes(2000)) + b"junk" * (i % 500 == 499) for i in range(2000)
    ]
    parts[1700] = record(b"".join(parts[:100]), 0)
    data, members = b"".join(parts), []
    for start in range(0, len(data), split_bytes):
        file = SeekTrackingFile(data)
        members += WarcReader(file, len(data)).members(
            start, min(start + split_bytes, len(data))
        )
        assert start - file.lowest <= 3 * len(parts[1700])
    assert members == read_in_splits(data, len(data))
    assert Counter(member.block is None for member in members) == {False: 2000, True: 4}


def test_parses_folded_and_mixed_case_headers():
    header = b"WARC/1.0\r\nwarc-TYPE: response\r\nNote: a\r\n  b\r\nContent-Type: application/http\r\nContent-Length: 21"
    (member,) = read_in_splits(
        gzip.compress(header + b"\r\n\r\nHTTP/1.0 200 OK\n\nbody\r\n\r\n"), 50
    )
    assert (member.headers["warc-type"], member.headers["note"], member.payload) == (
        "response",
        "a b",
        b"body",
    )


def test_pages_round_trip_with_revisit_records(spark, tmp_path, no_broadcast):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (page_id, f"http://example.org/{page_id}", generate_text(page_id, 200))
        for page_id in range(20)
    ]
    pages += [
        (page_id, "http://example.org/hot", large_html) for page_id in range(20, 40)
    ] + [(None, None, large_html)]
    pages += [
        (40, "a\r\nWARC-Type: revisit", small_html),
        (41, "", small_html),
        (42, None, None),
        (43, "ü", ""),
    ]
    pages += [
        (44, "long", generate_text(0, 200_000)),
        (45, "head", "HTTP/1.1 404\r\n\r\n"),
        pages[0],
        pages[20],
        pages[39],
    ]
    output_dir = f"{tmp_path}/odd name 100%"
    assert write_warc(
        with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA)), output_dir
    ) == len(pages)

    def build_expected_row(page_id, url, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 39
        record_type, original_id = ("revisit", 39) if is_revisit else ("response", None)
        url = url and url.replace("\r\n", "%0D%0A")
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            original_id,
            url,
        )

    index_df = build_page_index(read_warc(spark, output_dir, split_bytes=20_000)).drop(
        "file", "offset"
    )
    assert collect_row_counts(index_df) == Counter(
        build_expected_row(*page) for page in pages
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n") == len(pages)
        and decompressed.count(large_html.encode()) == 2
    )


def test_write_fails_if_output_dir_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))


def test_empty_pages_table_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archive_pages(spark, str(tmp_path)).collect() == []
