import base64
import gzip
import hashlib
import io
import zlib

import pytest

from tests.llm.support import (
    read_files,
    random_text,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df
from tributary.llm.__main__ import main
from tributary.llm.jobs import archive_pages
from tributary.llm.warc import read_manifest, read_warc, write_warc
from tributary.llm.warc_records import Capture, compress_record, parse_records

# These pages and URLs are synthetic test data, including the header injection in one URL.
PAGES = [
    (-1, None, None),
    (0, "", ""),
    (1, "https://example.org/é x\r\nWARC-Type: forged", "a\r\n\r\nWARC/1.1\r\n\r\nü"),
    *((n, f"https://example.org/{n}", random_text(n % 25)) for n in range(2, 60)),
    (60, "https://example.org/long", random_text(0, 100_000)),
]
EDGE_CASE_ROWS = [*PAGES, PAGES[5], PAGES[40], (None, "https://example.org/", "no id")]
SMALL_FILE_OPTIONS = {"max_file_bytes": 3000, "shard_bytes": 12_000}
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def expected_records(pages, min_revisit_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        if original_id == page_id or len(payload) < min_revisit_bytes:
            yield page_id, len(payload), digest, "response", None
        else:
            yield page_id, len(payload), digest, "revisit", original_id


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("archive")
    write_warc(
        create_pages_df(spark, EDGE_CASE_ROWS[::-1]), str(root), **SMALL_FILE_OPTIONS
    )
    return root


def test_edge_case_pages_round_trip_as_response_and_revisit_records(spark, archive):
    records = read_warc(spark, str(archive)).collect()
    assert_rows(
        [[row[name] for name in REPORT_COLUMNS] for row in records],
        expected_records(PAGES),
    )
    payloads = {row.record_id: row.payload for row in records}
    resolved_payloads = {
        row.page_id: payloads[row.refers_to_record or row.record_id] for row in records
    }
    assert resolved_payloads == {
        page_id: (html or "").encode() for page_id, _, html in PAGES
    }
    urls = {row.page_id: row.url for row in records}
    assert urls[-1] == "urn:page:-1"
    assert urls[1] == "https://example.org/%C3%A9%20x%0D%0AWARC-Type:%20forged"


def test_files_roll_over_by_compressed_size_in_page_id_order(spark, archive):
    manifest = sorted(read_manifest(spark, str(archive)).collect())
    files = read_files(archive, "*.warc.gz")
    assert {row.file: row.bytes for row in manifest} == {
        name: len(data) for name, data in files.items()
    }
    assert all(
        row.bytes <= SMALL_FILE_OPTIONS["max_file_bytes"] or row.records == 1
        for row in manifest
    )
    assert 1 < len({name.split("-")[1] for name in files}) < len(files)
    records = parse_records(io.BytesIO(gzip.decompress(b"".join(files.values()))))
    assert [row["page_id"] for row in records] == [page[0] for page in PAGES]


def test_each_record_is_separate_gzip_member(archive):
    remaining = b"".join(read_files(archive, "*.warc.gz").values())
    member_count = 0
    while remaining:
        decompressor = zlib.decompressobj(31)
        assert (
            len(list(parse_records(io.BytesIO(decompressor.decompress(remaining)))))
            == 1
        )
        remaining = decompressor.unused_data
        member_count = member_count + 1
    assert member_count == len(PAGES)


def test_retry_after_interrupted_write_is_byte_identical_regardless_of_partitioning(
    spark, archive, tmp_path
):
    (tmp_path / "manifest" / "attempt-0").mkdir(parents=True)
    (tmp_path / ".pages-000000-00000.warc.gz.draft").write_bytes(b"half a file")
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(
        create_pages_df(spark, EDGE_CASE_ROWS).repartition(7),
        str(tmp_path),
        **SMALL_FILE_OPTIONS,
    )
    assert read_files(tmp_path, "*.warc.gz") == read_files(archive, "*.warc.gz")
    with pytest.raises(FileExistsError):
        write_warc(create_pages_df(spark, PAGES), str(tmp_path))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_warc(create_pages_df(spark, PAGES[:40]), str(tmp_path), min_revisit_bytes=1)
    assert_rows(
        read_warc(spark, str(tmp_path)).select(*REPORT_COLUMNS),
        expected_records(PAGES[:40], 1),
    )


def test_parse_records_rejects_corrupt_records():
    record = gzip.decompress(
        compress_record(Capture(1, None, b"whole", None), "date", 6)
    )
    # Simulate corruption: a modified payload, a truncated record and a stray leading byte.
    for corrupt_record in (
        record.replace(b"whole", b"holey"),
        record[:-6],
        b"x" + record,
    ):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(corrupt_record)))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(create_pages_df(spark, []), str(tmp_path)).count() == 0
    assert read_warc(spark, str(tmp_path)).count() == 0


def test_job_reports_every_page(spark, corpus):
    pages = [tuple(row.values()) for row in read_corpus_rows(corpus, "pages")]
    assert_rows(archive_pages(spark, corpus), expected_records(pages))


def test_cli_requires_archive_root(spark, corpus, tmp_path):
    command = ["archive_pages", "--data", corpus, "--output", str(tmp_path / "report")]
    with pytest.raises(SystemExit):
        main(command)
    main([*command, "--root", str(tmp_path / "archive")])
    assert read_files(tmp_path / "archive", "*.warc.gz")
