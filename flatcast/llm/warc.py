"""Gzipped WARC archives: a writer that deduplicates payloads and a splittable reader for files of any size.

Each record is a separate gzip member. A read task scans its assigned byte range for the gzip
magic bytes, finds the first candidate that starts a valid record chain, and then reads every
record that starts inside the range, even if it ends past the range boundary.

Tasks access archives through Arrow filesystems: a shared disk, HDFS, S3, GCS or Azure.
"""

import base64
import datetime
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flatcast.llm.batches import CHUNK_BYTES, iter_chunk_slices, prepare_workers
from flatcast.operators.lookups import join_lookup
from flatcast.sources import files
from flatcast.sources.workspace import materialize

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)

# Constants defined by the WARC 1.1 and gzip specifications.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_MAX_STORED_BLOCK_BYTES = 65_535
_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSION_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n")

_DEFAULT_TARGET_URI = "about:blank"
_COMPRESSION_LEVEL = 4
_READ_BYTES = 1024 * 1024
_INFLATE_BYTES = 16 * 1024


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime.datetime | None = None,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new directory, one archive per task.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ID becomes a response record
    and the others become revisit records. Rows tied on that ID are all responses, and a null ID
    sorts lowest. A missing URL defaults to ``about:blank``. Other columns are ignored.

    Each archive is written to a temporary file and renamed on completion, so task retries do not
    create duplicates. Returns the ``path`` and ``n_records`` of each archive.
    """
    spark = pages.sparkSession
    if files.glob_exists(spark, f"{output_dir}/*"):
        raise FileExistsError(f"The folder {output_dir} isn't empty.")
    output_uri = files.make_folder(spark, output_dir)
    date = f"{(captured_at or datetime.datetime.now()).astimezone(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"
    prepare_workers(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():05}.warc.gz"
        filesystem, dir_path = _resolve_filesystem(output_uri)
        temp_path = f"{dir_path}/.{filename}.{uuid.uuid4().hex}"
        n_records = 0
        with filesystem.open_output_stream(temp_path, compression=None) as archive:
            for batch in chain([first_batch], batches):
                for chunk in iter_chunk_slices(batch["payload"]):
                    archive.write(
                        b"".join(
                            _build_gzip_member(date, **page)
                            for page in batch[chunk].to_pylist()
                        )
                    )
                n_records += len(batch)
        filesystem.move(temp_path, f"{dir_path}/{filename}")
        yield pa.record_batch(
            {"path": [f"{output_uri}/{filename}"], "n_records": [n_records]}
        )

    return materialize(
        _with_original_ids(pages, min_revisit_bytes).mapInArrow(
            write_partition, "path string, n_records bigint"
        )
    )


def read_archives(
    spark: SparkSession, path: str, split_bytes: int | None = None, min_ranges: int = 1
) -> DataFrame:
    """Read each record in the ``*.warc.gz`` files at ``path`` exactly once, using ``RECORD_SCHEMA``.

    Each task reads about ``split_bytes`` (default: ``spark.sql.files.maxPartitionBytes``), or less
    if needed to split an archive into ``min_ranges`` roughly equal byte ranges. Header names are
    lowercased. ``payload_digest`` is the base32 SHA-1 of the payload as read; revisit records have
    no payload and use their declared digest. Corrupt archives raise an error instead of silently dropping records.
    """
    split_bytes = (
        split_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    prepare_workers(spark)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row in _read_range(
                split["path"], split["start"], split["start"] + split["step"]
            ):
                rows.append(row)
                n_bytes += len(row["payload"]) + row["length"]
                if n_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    archive_files = (
        spark.read.format("binaryFile")
        .load(path, pathGlobFilter="*.warc.gz")
        .where("length > 0")
    )
    split_size = least(lit(split_bytes), ceil(col("length") / min_ranges))
    start_offsets = sequence(lit(0), col("length") - 1, split_size)
    splits = archive_files.select(
        "path", split_size.alias("step"), explode(start_offsets).alias("start")
    )
    partitioned_splits = splits.repartitionByRange(
        max(splits.count(), 1), "path", "start"
    )
    return partitioned_splits.mapInArrow(read_splits, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit record's ``payload`` from a response with the same digest, or null if none matches.

    The input is scanned several times, so it should be materialized. Only revisited responses are
    aggregated, and payloads for hot keys are broadcast to avoid a skewed shuffle.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload")
    revisit_digests = materialize(revisits.select("payload_digest").distinct())
    responses = records.where(col("record_type") == "response").select(
        "payload_digest", "payload"
    )
    responses_by_digest = join_lookup(
        responses, revisit_digests, "payload_digest", "inner"
    ).groupBy("payload_digest")
    payloads = materialize(
        responses_by_digest.agg(any_value("payload").alias("payload"))
    )
    return records.where(~is_revisit).unionByName(
        join_lookup(revisits, payloads, "payload_digest")
    )


def summarize_archived_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from records written by ``write_archives``. Size and digest describe the full payload."""
    is_revisit = col("record_type") == "revisit"
    declared_bytes = col("http_headers")["content-length"].try_cast("bigint")
    return records.select(
        col("headers")["page-id"].try_cast("bigint").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(octet_length("payload"))
        .alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("headers")["refers-to-page-id"].try_cast("bigint").alias("refers_to"),
    )


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the page ID of the response each page revisits, if any. Aggregates only digests, never payloads."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", make_valid_utf8("url"), payload, sha2(payload, 256)
    )
    hashed_pages = hashed_pages.toDF("page_id", "url", "payload", "content")
    # Also count payloads below the revisit threshold so the join can detect every hot key.
    eligible_id = when(octet_length("payload") >= min_revisit_bytes, col("page_id"))
    groups = hashed_pages.groupBy("content").agg(
        F.max(eligible_id).alias("original"), count("*").alias("n_pages")
    )
    duplicate_groups = groups.where("n_pages > 1")
    original_id = when(~col("original").eqNullSafe(col("page_id")), col("original"))
    joined = join_lookup(
        hashed_pages, materialize(duplicate_groups), "content", uses="n_pages"
    )
    return joined.select("page_id", "url", "payload", original_id.alias("original"))


def _build_gzip_member(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = _digest(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = (
        http_header.encode()
        + _HEADER_TERMINATOR
        + (payload if original is None else b"")
    )
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            url or _DEFAULT_TARGET_URI, safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, digest)
        headers["Refers-To-Page-ID"] = original
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        warc_header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class _Record(NamedTuple):
    headers: dict[str, str]
    block: bytes
    end: int


class _ArchiveReader:
    """Buffered random-access reader for the records in an open archive."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.size = source.size()
        self._source = source
        self._buffer, self._buffer_start = b"", 0

    def first_record(self, start: int, end: int) -> int | None:
        """Return the offset of the first record starting in ``[start, end)``, or None if there is none."""
        for offset in range(start, end, _INFLATE_BYTES):
            window = self._read(
                offset, min(_INFLATE_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            for match in re.finditer(re.escape(_GZIP_MAGIC), window):
                if self.starts_chain(offset + match.start()):
                    return offset + match.start()
        return None

    def starts_chain(self, offset: int) -> bool:
        """Check that valid records run contiguously from ``offset`` to EOF or past the maximum stored block size.

        A payload may be a nested archive, which DEFLATE stores verbatim. Its records are valid
        individually, but the enclosing stored block boundaries interrupt the chain.
        """
        scan_end = min(self.size, offset + _MAX_STORED_BLOCK_BYTES + 1)
        while offset < scan_end:
            if (record := self.record_at(offset)) is None:
                return False
            offset = record.end
        return True

    def record_at(self, offset: int) -> _Record | None:
        """Parse the gzip member at ``offset`` as a record. Return None on an invalid checksum, header or length."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        while not decompressor.eof:
            compressed = self._read(offset, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(content[:5]):
                return None
            offset += len(compressed) - len(decompressor.unused_data)
        headers, body = _parse_message(bytes(content))
        length = headers.get("content-length", "")
        if not (
            _VERSION_PATTERN.match(content)
            and length.isdecimal()
            and "warc-type" in headers
        ):
            return None
        block = body[: int(length)]
        trailer = body[int(length) :]
        return (
            _Record(headers, block, offset)
            if len(block) == int(length) and not trailer.strip()
            else None
        )

    def _read(self, offset: int, n_bytes: int) -> bytes:
        end = min(offset + n_bytes, self.size)
        if offset < self._buffer_start or end > self._buffer_start + len(self._buffer):
            self._buffer = self._source.read_at(
                min(_READ_BYTES, self.size - offset), offset
            )
            self._buffer_start = offset
        return self._buffer[offset - self._buffer_start : end - self._buffer_start]


def _read_range(path: str, start: int, end: int) -> Iterator[dict]:
    filesystem, file_path = _resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as source:
        reader = _ArchiveReader(source)
        end = min(end, reader.size)
        if (offset := reader.first_record(start, end) if start else 0) is None:
            return
        while offset < end and (record := reader.record_at(offset)):
            yield _record_to_row(path, offset, record)
            offset = record.end
        # Report corruption here, because the next task would silently skip data that fails this check.
        if not reader.starts_chain(offset):
            raise ValueError(
                f"From about byte {offset} on, {path} is damaged or not gzipped record by record."
            )


def _record_to_row(path: str, offset: int, record: _Record) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _parse_message(record.block) if is_http else ({}, record.block)
    )
    declared_digest = headers.get("warc-payload-digest", "").partition(":")[2] or None
    return {
        "path": path,
        "offset": offset,
        "length": record.end - offset,
        "record_type": headers["warc-type"],
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
        "payload_digest": (
            declared_digest if headers["warc-type"] == "revisit" else _digest(payload)
        ),
    }


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into headers and body, skipping the start line."""
    raw_headers, _, body = message.partition(_HEADER_TERMINATOR)
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }, body


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve an unescaped Hadoop URI to an Arrow filesystem and path, percent-encoding it as Arrow expects."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@")
    )
