"""Write pages to a sharded, deduplicated WARC archive and read them back.

Output is byte-for-byte deterministic regardless of Spark partitioning: shards are ``page_id``
ranges derived only from the data, and no header contains wall-clock time or random values. Each
file is written under a temporary name and renamed when complete, so task retries are idempotent.
The manifest is renamed into place last and commits the archive; readers open only the files that it
lists.

Tasks access the folder through Arrow file systems: local or mounted disks, HDFS, S3, GCS or Azure.
"""

import datetime as dt
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    isnull,
    lit,
    octet_length,
    pmod,
    sha2,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ratewright.filesystem import Location
from ratewright.llm import warc_records
from ratewright.llm.arrays import slice_batches
from ratewright.llm.documents import to_utf8_bytes
from ratewright.llm.warc_records import (
    Capture,
    CorruptArchiveError,
    WarcRecord,
    record_id,
)
from ratewright.llm.workspace import Workspace
from ratewright.operators.frames import join_aggregate, union_all

MANIFEST_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_record_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "file_name": pa.string(),
    }
)

_PAGE_ID_HEADER = "Page-ID"
_SLICE_BYTES = 4 << 20
_TYPICAL_HEADER_BYTES = 500
# These two limit the size of the id sample collected to the driver to compute shard boundaries.
_MAX_SHARDS = 1 << 15
_SAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, deduplication, compression and timestamp settings for an archive.

    A shard holds about ``shard_bytes`` of pages, or less if needed to reach ``min_shards``. It
    rolls over to a new file before the compressed size would exceed ``max_file_bytes``; only a
    single-record file may be larger. Payloads of at least ``min_revisit_bytes`` are deduplicated.
    ``captured_at`` is in UTC.
    """

    captured_at: dt.datetime = dt.datetime(1970, 1, 1)
    min_revisit_bytes: int = 0
    min_shards: int = 16
    shard_bytes: int = 4 << 30
    max_file_bytes: int = 10**9
    compression_level: int = 3

    @property
    def date(self) -> str:
        return self.captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")


def write_archive(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Among pages with identical payloads, the lowest ``page_id`` is written as a response and the
    rest as revisits of it. Raises ``FileExistsError`` if the folder already has a manifest; a
    partial archive left by a failed run is completed.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. A duplicate
    row is a revisit of its first occurrence, and a row with a null ``page_id`` is always a
    response. Other columns are ignored. Empty input produces an empty manifest.
    """
    target = Location(pages.sparkSession, folder)
    if (target / "manifest").exists():
        raise FileExistsError(f"{folder} already holds an archive")
    pages = pages.select(
        col("page_id").cast("long"), "url", to_utf8_bytes(col("html")).alias("payload")
    )
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))

    with Workspace() as workspace:
        index_df = pages.withColumn("size", octet_length("payload")).drop("payload")
        index_df = workspace.store(index_df.where("page_id IS NOT NULL"), "pages")
        shard_id, num_shards = _assign_page_shards(index_df, layout)
        # A revisit marker sorts just before its page, so payloads are shuffled once, never joined.
        sorted_df = (
            union_all([pages, _find_revisits(index_df, layout)])
            .withColumn("shard", shard_id)
            .repartitionById(num_shards, "shard")
            .sortWithinPartitions(
                "shard", "page_id", "content", isnull("original"), "url"
            )
        )
        manifest_df = sorted_df.mapInArrow(
            _ShardWriter(target.uri(), layout), from_arrow_schema(MANIFEST_SCHEMA)
        )
        temp_manifest = target / f"manifest.{uuid.uuid4().hex}.tmp"
        manifest_df.write.json(temp_manifest.path)
    temp_manifest.move_to(target / "manifest")
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).json(
        f"{folder}/manifest"
    )


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a committed archive's page records as ``RECORDS_SCHEMA`` rows, streaming each file.

    Revisits have a null payload and size; see ``resolve_revisits``. The read fails if a record does
    not match its digests, or if a file's size or record count differs from the manifest.
    """
    uri = Location(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for row in _read_file(uri, entry):
                rows.append(row if payloads else row | {"payload": None})
                buffered_bytes += (row["payload_bytes"] or 0) + _TYPICAL_HEADER_BYTES
                if buffered_bytes >= _SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)

    manifest_df = read_manifest(spark, folder)
    partitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return partitioned_df.mapInArrow(read_partition, from_arrow_schema(RECORDS_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload and size from its original response.

    The original's ``page_id`` is added as ``refers_to``. ``records`` is scanned three times, so
    materialise it first.
    """
    responses = records.where("record_type = 'response'")
    originals = responses.select(
        col("record_id").alias("original_record_id"),
        col("page_id").alias("refers_to"),
        *("payload", "payload_bytes"),
    )
    revisits = records.where("record_type = 'revisit'").drop("payload", "payload_bytes")
    return union_all(
        [responses, revisits.join(originals, "original_record_id", "left")]
    )


def _find_revisits(index_df: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return a revisit marker for each page with a duplicate payload, naming its ``original``."""
    eligible = index_df.where(col("size") >= layout.min_revisit_bytes)
    originals = eligible.groupBy("content").agg(
        F.min(struct("page_id", "url")).alias("original")
    )
    joined_df = join_aggregate(
        eligible.select("page_id", "content"), originals, ["content"]
    )
    return joined_df.where("page_id != original.page_id")


def _assign_page_shards(
    index_df: DataFrame, layout: ArchiveLayout
) -> tuple[Column, int]:
    """Return the shard id expression and the number of shards.

    Range boundaries come from a hash-based sample of pages, weighted by page size.
    """
    weight = col("size") + _TYPICAL_HEADER_BYTES
    total_bytes = index_df.agg(F.sum(weight)).first()[0] or 0
    num_shards = min(
        max(-(-total_bytes // layout.shard_bytes), layout.min_shards), _MAX_SHARDS
    )
    stride = total_bytes // (num_shards * _SAMPLES_PER_SHARD) + 1
    sample = index_df.where(pmod(xxhash64("page_id"), lit(stride)) < weight).select(
        "page_id"
    )
    page_ids = sorted(sample.distinct().toArrow()["page_id"].to_pylist())
    if not page_ids or num_shards == 1:
        return lit(0), 1
    bounds = sorted(
        {page_ids[len(page_ids) * i // num_shards] for i in range(1, num_shards)}
    )
    bounds_array = split(lit(" ".join(map(str, bounds))), " ").cast("array<long>")

    def bisect_step(shard_id: Column, step: Column) -> Column:
        at_or_above_bound = get(bounds_array, shard_id + step - 1) <= col("page_id")
        return when(at_or_above_bound, shard_id + step).otherwise(shard_id)

    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    return aggregate(lit(steps), lit(0), bisect_step), len(bounds) + 1


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


@dataclass(frozen=True)
class _ShardWriter:
    """Write sorted pages and revisit markers to WARC files, and yield their manifest entries."""

    uri: str
    layout: ArchiveLayout

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, "payload", _SLICE_BYTES)
        rows = (row for batch in slices for row in batch.to_pylist())
        for shard_id, shard_rows in groupby(rows, itemgetter("shard")):
            level = self.layout.compression_level
            members = (record.compressed(level) for record in self._records(shard_rows))
            yield pa.RecordBatch.from_pylist(
                list(self._write_files(shard_id, members)), MANIFEST_SCHEMA
            )

    def _records(self, rows: Iterator[dict]) -> Iterator[WarcRecord]:
        date = self.layout.date
        for (page_id, content_hash), group in groupby(
            rows, itemgetter("page_id", "content")
        ):
            original, sequence = None, count()
            for row in group:
                if marker := row["original"]:
                    original_id = record_id(marker["page_id"], content_hash.hex(), 0)
                    original = Capture(original_id, marker["url"], date)
                    continue
                capture_id = record_id(page_id, content_hash.hex(), next(sequence))
                capture = Capture(capture_id, row["url"], date)
                record = warc_records.build_response_record(
                    capture, row["payload"], original
                )
                if page_id is not None:
                    record.headers[_PAGE_ID_HEADER] = str(page_id)
                    if len(row["payload"]) >= self.layout.min_revisit_bytes:
                        original = original or capture
                yield record

    def _write_files(self, shard_id: int, members: Iterator[bytes]) -> Iterator[dict]:
        fs, folder = _resolve_filesystem(self.uri)
        member = next(members, None)
        part_numbers = count()
        while member is not None:
            name = f"pages-{shard_id:05d}-{next(part_numbers):05d}.warc.gz"
            temp_path = f"{folder}/{name}.{uuid.uuid4().hex}.tmp"
            warcinfo = warc_records.build_warcinfo_record(name, self.layout.date)
            warcinfo_bytes = warcinfo.compressed(self.layout.compression_level)
            checksum = hashlib.sha256(warcinfo_bytes)
            written = 0
            with fs.open_output_stream(temp_path, None, buffer_size=1 << 20) as file:
                size = file.write(warcinfo_bytes)
                while member and (
                    not written or size + len(member) <= self.layout.max_file_bytes
                ):
                    checksum.update(member)
                    size, written = size + file.write(member), written + 1
                    member = next(members, None)
            fs.move(temp_path, f"{folder}/{name}")
            yield dict(
                zip(MANIFEST_SCHEMA.names, (name, written, size, checksum.hexdigest()))
            )


def _read_file(uri: str, entry: dict) -> Iterator[dict]:
    fs, folder = _resolve_filesystem(uri)
    path = f"{folder}/{entry['file_name']}"
    num_records = 0
    if fs.get_file_info(path).size != entry["n_bytes"]:
        raise CorruptArchiveError(
            f"{path} does not have the size that the manifest gives"
        )
    with io.BufferedReader(fs.open_input_stream(path, "gzip"), 1 << 20) as stream:
        for record in warc_records.read_records(stream):
            if record.headers["WARC-Type"] != "warcinfo":
                num_records += 1
                yield _record_to_row(record) | {"file_name": entry["file_name"]}
    if num_records != entry["n_records"]:
        raise CorruptArchiveError(
            f"{path} has {num_records} of {entry['n_records']} records"
        )


def _record_to_row(record: WarcRecord) -> dict:
    headers = record.headers
    payload = record.payload if headers["WARC-Type"] == "response" else None
    if (
        payload is not None
        and warc_records.compute_digest(payload) != headers["WARC-Payload-Digest"]
    ):
        raise CorruptArchiveError(
            f"the payload of {headers['WARC-Record-ID']} fails its digest"
        )
    return {
        "page_id": (
            int(headers[_PAGE_ID_HEADER]) if _PAGE_ID_HEADER in headers else None
        ),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "original_record_id": headers.get("WARC-Refers-To"),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }
