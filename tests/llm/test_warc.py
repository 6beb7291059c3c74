"""WARC round-trip tests across a range of split sizes."""

import base64
import gzip
import hashlib
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from flatcast.llm.warc import (
    summarize_archived_pages,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpus import PAGE_SCHEMA, create_df, generate_text, collect_records

PAGES = [
    *(
        (n, f"https://site.example/{n}", f"<p>{generate_text(n, lang='fr')}</p>")
        for n in range(30)
    ),
    *((n, "https://copy.example/", "<p>same</p>") for n in range(30, 60)),
    (60, None, None),
    (61, "https://odd.example/a b\r\nWARC-Type: metadata", ""),
    (
        62,
        "https://odd.example/ü",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b\x08",
    ),
    (63, "https://long.example/", generate_text("long", 400_000)),
    (64, "https://twice.example/", "twice"),
    (64, "https://twice.example/", "twice"),
    (None, "https://no-id.example/", "twice"),
    (None, "https://no-id.example/", "alone"),
]


def expected_pages(min_bytes):
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = max(
            (
                n
                for n, _, other_html in PAGES
                if (other_html or "") == (html or "") and n is not None
            ),
            default=None,
        )
        is_revisit = original_id != page_id and len(payload) >= min_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, "revisit" if is_revisit else "response", (
            original_id if is_revisit else None
        )


def make_resource_record(target_uri, block, level=9):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {target_uri}\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def test_round_trip_preserves_pages_and_payloads(spark, tmp_path):
    archive_dir = tmp_path / "with space"
    manifest = write_archives(
        create_df(spark, PAGES, PAGE_SCHEMA), str(archive_dir)
    ).collect()
    assert sum(archive.n_records for archive in manifest) == len(PAGES)
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in archive_dir.iterdir()
    )

    records_df = read_archives(spark, str(archive_dir), split_bytes=100_000).cache()
    assert Counter(
        map(tuple, summarize_archived_pages(records_df).collect())
    ) == Counter(expected_pages(0))
    rows = [row | dict(row["headers"]) for row in collect_records(records_df)]
    payloads = {
        row["warc-record-id"]: row["payload"].decode()
        for row in rows
        if row["record_type"] == "response"
    }
    resolved_payloads = (
        payloads[row.get("warc-refers-to", row["warc-record-id"])] for row in rows
    )
    assert Counter(resolved_payloads) == Counter(html or "" for _, _, html in PAGES)
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, PAGES, PAGE_SCHEMA), str(archive_dir))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark, tmp_path, as_if_large
):
    write_archives(
        create_df(spark, PAGES, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=6
    )
    pages_df = summarize_archived_pages(read_archives(spark, str(tmp_path)))
    assert Counter(map(tuple, pages_df.collect())) == Counter(expected_pages(6))


def test_revisits_resolve_to_response_payload_when_present(
    spark, tmp_path, as_if_large
):
    write_archives(create_df(spark, PAGES, PAGE_SCHEMA), str(tmp_path))
    records_df = (
        read_archives(spark, str(tmp_path))
        .filter("NOT headers['page-id'] <=> '61'")
        .cache()
    )
    resolved_rows = (
        resolve_revisits(records_df)
        .selectExpr("bigint(headers['page-id'])", "string(payload)")
        .collect()
    )
    # Page 60 is a revisit of page 61's empty payload. Page 61 is filtered out, so page 60 resolves to null.
    assert Counter(map(tuple, resolved_rows)) == Counter(
        (page_id, html) for page_id, _, html in PAGES if page_id != 61
    )


@pytest.mark.parametrize(
    "split_bytes", [6_001, 50_000, "first record", "inside the magic"]
)
def test_splits_read_each_record_once_and_ignore_nested_archives(
    spark, tmp_path, split_bytes
):
    rng = random.Random(1)
    nested_archive = b"".join(
        make_resource_record("inner", rng.randbytes(500)) for _ in range(150)
    )
    blocks = [
        rng.randbytes(20_000),
        nested_archive,
        b"\x1f\x8b\x08" * 3_000,
        gzip.compress(b"other"),
        b"",
        nested_archive[:30_000],
    ]
    members = [
        make_resource_record(f"outer{n}", block, level=0)
        for n, block in enumerate(blocks)
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    named_sizes = {
        "first record": len(members[0]),
        "inside the magic": len(members[0]) + 1,
    }
    split_bytes = named_sizes.get(split_bytes, split_bytes)
    rows = sorted(
        collect_records(read_archives(spark, str(tmp_path), split_bytes)),
        key=lambda row: row["offset"],
    )
    assert [(row["target_uri"], row["payload"]) for row in rows] == [
        (f"outer{n}", b) for n, b in enumerate(blocks)
    ]


def test_corrupt_archive_raises(spark, tmp_path):
    # The second record is deliberately truncated.
    (tmp_path / "a.warc.gz").write_bytes(
        make_resource_record("a", b"first")
        + make_resource_record("b", b"second")[:-9]
        + make_resource_record("c", b"x")
    )
    with pytest.raises(PythonException, match="damaged"):
        read_archives(spark, str(tmp_path), split_bytes=64).collect()


def test_frequent_payload_below_min_revisit_bytes_does_not_cause_skew(
    spark, tmp_path, without_skew_handling
):
    pages_df = create_df(
        spark,
        [(n, None, "" if n < 600 else "twice") for n in range(602)],
        PAGE_SCHEMA,
        partitions=20,
    )
    manifest = write_archives(pages_df, str(tmp_path), min_revisit_bytes=1).collect()
    assert max(archive.n_records for archive in manifest) < 400
    type_counts_df = read_archives(spark, str(tmp_path)).groupBy("record_type").count()
    assert dict(type_counts_df.collect()) == {"response": 601, "revisit": 1}
