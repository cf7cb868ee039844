import base64
import gzip
import hashlib
import re

import pytest

from ratewright.filesystem import Location
from ratewright.llm import queries
from ratewright.llm.warc import (
    ArchiveLayout,
    read_archive,
    resolve_revisits,
    write_archive,
)
from tests.llm.corpus import LONG_TEXT, generate_text
from tests.support import assert_same_rows, dying_in, make_df, read_stored_rows

PAGES_SCHEMA = "page_id long, url string, html string"
PAGES = [
    (n, f"https://example.org/{n}", f"<p>{generate_text(n % 150, 80)}</p>")
    for n in range(200)
]
SMALL_FILE_LAYOUT = ArchiveLayout(min_shards=4, max_file_bytes=10_000)


def read_archive_bytes(archive_dir):
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


def read_archived_pages(spark, archive_dir):
    records_df = resolve_revisits(read_archive(spark, str(archive_dir)))
    rows = records_df.select("page_id", "payload", "record_type", "refers_to").collect()
    return [(row.page_id, bytes(row.payload).decode(), *row[2:]) for row in rows]


def test_files_are_sorted_size_capped_in_manifest_and_independent_of_partitioning(
    spark, tmp_path
):
    pages_df = make_df(spark, PAGES_SCHEMA, *PAGES)
    manifest = write_archive(
        pages_df, str(tmp_path / "one"), SMALL_FILE_LAYOUT
    ).collect()
    write_archive(
        pages_df.repartition(7), str(tmp_path / "other folder"), SMALL_FILE_LAYOUT
    )
    files = read_archive_bytes(tmp_path / "one")
    assert files == read_archive_bytes(tmp_path / "other folder")
    assert not list(tmp_path.rglob("*.tmp"))

    assert len({name.split("-")[1] for name in files}) == 4 < len(files)
    assert max(map(len, files.values())) <= SMALL_FILE_LAYOUT.max_file_bytes
    manifest_entries = {row.file_name: (row.n_bytes, row.sha256) for row in manifest}
    assert manifest_entries == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    written_page_ids = re.findall(
        rb"\r\nPage-ID: (\d+)", gzip.decompress(b"".join(files.values()))
    )
    assert list(map(int, written_page_ids)) == list(range(200))

    record_metadata = [
        ("response", None) if n < 150 else ("revisit", n - 150) for n in range(200)
    ]
    expected = [
        (n, html, *metadata) for (n, _, html), metadata in zip(PAGES, record_metadata)
    ]
    assert_same_rows(read_archived_pages(spark, tmp_path / "other folder"), expected)


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    # A synthetic payload and URL that contain WARC header syntax.
    warc_like_payload = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    cases = [
        (
            (-1, "http://x/\r\nWARC-Type: revisit", warc_like_payload),
            ("response", None),
        ),
        ((2, None, warc_like_payload), ("revisit", -1)),
        ((None, None, warc_like_payload), ("response", None)),
        ((3, "", None), ("response", None)),
        ((4, "", ""), ("revisit", 3)),
        ((5, "http://x/long", LONG_TEXT), ("response", None)),
        ((5, "http://x/long", LONG_TEXT), ("revisit", 5)),
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, *(page for page, _ in cases))
    write_archive(
        pages_df.selectExpr("*", "0 AS payload", "0 AS shard"),
        str(tmp_path),
        SMALL_FILE_LAYOUT,
    )
    expected = [
        (page_id, html or "", *metadata) for (page_id, _, html), metadata in cases
    ]
    assert_same_rows(read_archived_pages(spark, tmp_path), expected)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        *((n, "", html) for n, html in enumerate(["abc", "ab"] * 2)),
    )
    write_archive(
        pages_df, str(tmp_path), ArchiveLayout(min_revisit_bytes=3, min_shards=1)
    )
    assert [row[3] for row in sorted(read_archived_pages(spark, tmp_path))] == [
        None,
        None,
        0,
        None,
    ]


def test_manifest_is_the_commit_point_and_truncation_is_detected(spark, tmp_path):
    pages_df = make_df(spark, PAGES_SCHEMA, *PAGES[:20])
    with dying_in(Location, "move_to"):
        write_archive(pages_df, str(tmp_path), SMALL_FILE_LAYOUT)
    assert not (tmp_path / "manifest").exists()
    write_archive(pages_df, str(tmp_path), SMALL_FILE_LAYOUT)
    assert read_archive(spark, str(tmp_path)).count() == 20
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path))

    name, data = read_archive_bytes(tmp_path).popitem()
    (tmp_path / name).write_bytes(data[:-9])
    with pytest.raises(Exception, match="size that the manifest gives"):
        read_archive(spark, str(tmp_path)).collect()


def test_round_trip_handles_empty_input(spark, tmp_path):
    assert write_archive(make_df(spark, PAGES_SCHEMA), str(tmp_path)).collect() == []
    assert read_archived_pages(spark, tmp_path) == []


def test_warc_round_trip_query_returns_a_digest_for_every_page(spark, small):
    first_id_by_html, expected = {}, []
    for page_id, _, html in sorted(read_stored_rows(small, "pages")):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        metadata = (
            ("revisit", first_id_by_html[html])
            if html in first_id_by_html
            else ("response", None)
        )
        expected.append((page_id, len(html.encode()), digest, *metadata))
        first_id_by_html.setdefault(html, page_id)
    assert_same_rows(queries.warc_round_trip(spark, small).drop("file_name"), expected)
