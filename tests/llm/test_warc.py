"""Round-trip tests for WARC records, the WARC data source and page archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from screentally.llm.page_archive import archive_pages, read_archived_pages
from screentally.llm.warc_records import read_records, serialize_record
from screentally.llm.warc_source import SCHEMA, WarcReader, read_warc, write_warc
from tests.support import assert_rows, create_df, get_physical_plan

RANDOM_BYTES = random.Random(1).randbytes(50_000)
NESTED_RECORD = serialize_record({"WARC-Type": "response"}, b"inner", compress=False)
BLOCKS = [
    ("request", RANDOM_BYTES),
    ("response", NESTED_RECORD),
    ("request", b""),
    ("response", b"\r\n\r\n"),
]
UNCOMPRESSED_RECORDS = [
    serialize_record({"WARC-Type": warc_type}, block, compress=False)
    for warc_type, block in BLOCKS
]
WARC_FILES = {
    "plain": b"".join(UNCOMPRESSED_RECORDS),
    "members with sizes": b"".join(
        serialize_record({"WARC-Type": warc_type}, block, True)
        for warc_type, block in BLOCKS
    ),
    "members": b"".join(map(gzip.compress, UNCOMPRESSED_RECORDS)),
    "one member": gzip.compress(b"".join(UNCOMPRESSED_RECORDS)),
}
PAGES_SCHEMA = "page_id bigint, url string, html string, digest int, payload int"


def is_response(headers: dict[str, str]) -> bool:
    return headers["warc-type"] == "response"


@pytest.mark.parametrize("layout", WARC_FILES)
def test_reads_and_skips_records_in_every_layout(layout):
    all_records = list(
        read_records(io.BytesIO(WARC_FILES[layout]), bool, with_blocks=True)
    )
    assert [
        (record.headers["warc-type"], record.block) for record in all_records
    ] == BLOCKS
    assert (
        list(read_records(io.BytesIO(WARC_FILES[layout]), is_response, True))
        == all_records[1::2]
    )
    header_only_records = read_records(
        io.BytesIO(WARC_FILES[layout]), bool, with_blocks=False
    )
    assert list(header_only_records) == [
        record._replace(block=None) for record in all_records
    ]
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(WARC_FILES[layout][:30_000]), is_response, True))


def test_compressed_files_are_valid_gzip_and_skipped_payloads_are_not_decompressed():
    data = WARC_FILES["members with sizes"]
    assert gzip.decompress(data) == WARC_FILES["plain"]
    # Deliberately corrupt the first record's payload.
    corrupted = data[:30_000] + bytes(100) + data[30_100:]
    assert len(list(read_records(io.BytesIO(corrupted), is_response, True))) == 2
    with pytest.raises(ValueError, match="damaged"):
        list(read_records(io.BytesIO(corrupted), bool, True))


def test_parses_folded_and_repeated_headers_and_prevents_header_injection():
    serialized = serialize_record({"A": "1\r\nB: 2"}, b"", compress=False)
    external_record = b"WARC/1.0\nx: one\n\ttwo\nX: three\nCONTENT-LENGTH: 2\n\nab\n\n"
    first, second = read_records(io.BytesIO(serialized + external_record), bool, True)
    assert first.headers == {"a": "1%0D%0AB: 2", "content-length": "0"}
    assert (second.headers["x"], second.block) == ("one two, three", b"ab")


def test_reader_partitions_by_whole_files_and_pushes_down_only_header_filters(
    spark, tmp_path
):
    for name, size in {
        "a.warc": 90,
        "b.warc.gz": 60,
        "c.warc": 30,
        ".d.warc.open": 1,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(str(tmp_path), StructType.fromDDL(SCHEMA), partition_bytes=100)
    partition_files = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in reader.partitions()
    ]
    assert partition_files == [["a.warc"], ["b.warc.gz", "c.warc"]]
    payload_filter = datasource.IsNotNull(("payload",))
    assert reader.pushFilters(
        [datasource.EqualTo(("warc_type",), "x"), payload_filter]
    ) == [payload_filter]


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path):
    schema = "warc_type string, warc_record_id string, warc_date string, x_tag string, x_rank int"
    schema += ", payload binary"
    tags = [None, "", "news", "sport"]
    warc_types = ["response", "request", "metadata"]
    rows = [
        (warc_types[n % 3], f"<{n}>", "2020", tags[n % 4], n or None, bytes(n))
        for n in range(48)
    ]
    records_df = create_df(spark, schema, rows).coalesce(2)
    write_warc(records_df, str(tmp_path), file_bytes=1000)
    assert len(list(tmp_path.glob("*.warc.gz"))) > 2 and not list(tmp_path.glob(".*"))

    for condition in (
        "warc_type IN ('response', 'request') AND x_tag != 'news' AND x_rank >= 7",
        "NOT x_tag <=> 'news' AND x_rank < 30 AND length(payload) > 3",
        "x_tag IS NULL AND warc_type LIKE 're%' AND warc_type NOT LIKE '%que%'",
    ):
        filtered_df = read_warc(
            spark, str(tmp_path), schema, condition, partition_bytes=3000
        )
        assert_rows(filtered_df, records_df.where(condition).collect())
    assert "StringStartsWith(warc_type,re)" in get_physical_plan(filtered_df)

    reused_df = read_warc(spark, str(tmp_path), schema)
    assert reused_df.where("warc_type = 'request'").count() == 16
    assert_rows(reused_df, rows)
    (tmp_path / "cut.warc").write_bytes(WARC_FILES["plain"][:100])
    with pytest.raises(PythonException, match="cut.warc"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_duplicate_payloads_are_stored_once_under_max_page_id(
    spark, tmp_path, min_bytes
):
    duplicate_html = "<p>é\r\n\r\nWARC/1.1</p>"
    long_html = "<p>long</p>" * 300_000
    pages = [
        (1, "u1", duplicate_html),
        *[(3, None, duplicate_html)] * 2,
        (None, "a\nb", duplicate_html),
        (2, "u", long_html),
    ]
    pages += [
        (4, "u4", None),
        (5, "u5", ""),
        (None, "u6", "only without id"),
        (1, "u1", "other"),
    ]
    archive_pages(
        create_df(spark, PAGES_SCHEMA, [(*page, 0, 0) for page in pages]),
        str(tmp_path),
        min_bytes,
    )

    original_ids = [3, None, None, 3, None, None if min_bytes else 5, None, None, None]
    expected = []
    for (page_id, _, html), original_id in zip(pages, original_ids):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        warc_type = "response" if original_id is None else "revisit"
        expected.append((page_id, len(payload), digest, warc_type, original_id))
    assert_rows(read_archived_pages(spark, str(tmp_path)), expected)

    records = read_warc(spark, str(tmp_path)).collect()
    responses = {
        row.warc_record_id: row for row in records if row.warc_type == "response"
    }
    for row in records:
        if row.warc_type == "revisit":
            assert (
                responses[row.warc_refers_to].warc_payload_digest
                == row.warc_payload_digest
            )
            assert row.payload == b"" and row.http_head.startswith("HTTP/1.1 200")


def test_archives_empty_input_from_non_main_thread(spark, tmp_path):
    with ThreadPoolExecutor() as pool:
        pool.submit(
            archive_pages, create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "new")
        ).result()
    assert read_archived_pages(spark, str(tmp_path / "new")).collect() == []
