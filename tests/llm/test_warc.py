import base64
import hashlib
import struct
from collections import Counter
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tastemill.llm import jobs, warc
from tests.llm.corpus import pages, prose, with_colliding_columns

# The payload of page 7 deliberately mimics the start of another WARC record.
EDGE_CASE_PAGES = [
    (1, "http://a.example/1", "<p>samé</p>"),
    (3, "http://a.example/3", "<p>samé</p>"),
    (None, "http://a.example/none", "<p>samé</p>"),
    (4, None, None),
    (5, "http://a.example/\r\nWARC-Type: revisit", ""),
    (6, "http://a.example/6", "twice"),
    (6, "http://a.example/6", "twice"),
    (7, "http://é.example/ 7", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
    (8, "http://a.example/8", prose(0, 200_000)),
]
SMALL_BUNDLE_SETTINGS = warc.BundleSettings(frame_bytes=4000, bundle_bytes=6000)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def small_archive(spark, archive_dir):
    rows = [(n, f"http://a.example/{n}", prose(n % 70)) for n in range(90)]
    captured_at = datetime(2025, 1, 2, 12, tzinfo=timezone.utc)
    warc.write_archive(
        pages(spark, rows),
        str(archive_dir),
        captured_at=captured_at,
        settings=SMALL_BUNDLE_SETTINGS,
    )
    return archive_dir


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return small_archive(spark, tmp_path_factory.mktemp("warc") / "an archive")


def test_archive_job_handles_edge_case_pages(spark, tmp_path, either_join):
    with_colliding_columns(pages(spark, EDGE_CASE_PAGES)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    revisit_targets = {1: 3, None: 3, 4: 5}
    expected = [
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            record_type,
            revisit_targets.get(page_id),
        )
        for page_id, _, html in EDGE_CASE_PAGES
        for record_type in ["revisit" if page_id in revisit_targets else "response"]
    ]
    actual = jobs.archived_pages(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_round_trip_with_min_revisit_bytes(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    warc.write_archive(pages(spark, EDGE_CASE_PAGES), archive_dir, min_revisit_bytes=1)
    rows = warc.resolve_revisits(warc.read_archive(spark, archive_dir)).collect()
    expected = [
        (n, url and url.replace("\r\n", "%0D%0A"), h or "")
        for n, url, h in EDGE_CASE_PAGES
    ]
    assert Counter((r.page_id, r.url, r.payload.decode()) for r in rows) == Counter(
        expected
    )
    assert all(row.payload_digest == digest(row.payload.decode()) for row in rows)
    assert {row.page_id for row in rows if row.record_type == "revisit"} == {1, None}


def test_bundles_are_seekable_zstd_with_valid_index_offsets(spark, archive):
    index = warc.read_index(spark, str(archive)).collect()
    files = sorted((archive / "bundles").iterdir())
    assert len(index) == 90 and len(files) > 3 and max(row.frame for row in index) > 1
    for file in files:
        data = file.read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", data[-9:])
        assert magic == 0x8F92EAB1
        frames, start = [], 0
        for compressed_size, decompressed_size in struct.iter_unpack(
            "<II", data[-9 - 8 * num_frames : -9]
        ):
            frames.append(zstandard.decompress(data[start : start + compressed_size]))
            start += compressed_size
            assert len(frames[-1]) == decompressed_size
        assert struct.unpack_from("<II", data, start) == (
            0x184D2A5E,
            8 * num_frames + 9,
        )
        stream = zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        )
        entries = sorted(
            (row for row in index if row.bundle == file.name), key=lambda r: r[2:]
        )
        records = [frames[row.frame][row.offset :][: row.length] for row in entries]
        assert stream.read() == b"".join(records)
        for row, record in zip(entries, records):
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            assert (
                f"ID: {row.record_id}\r\nWARC-Date: 2025-01-02T12:00:00Z".encode()
                in record
            )


def test_bundle_names_are_deterministic_and_lookup_reads_only_target_frame(
    spark, archive, tmp_path
):
    second_archive = small_archive(spark, tmp_path / "again")
    names = [
        {file.name for file in (path / "bundles").iterdir()}
        for path in (archive, second_archive)
    ]
    assert names[0] == names[1]
    index_df = warc.read_index(spark, str(second_archive))
    entry = index_df.where("frame = 1 AND offset > 0").first()
    bundle = second_archive / "bundles" / entry.bundle
    # The first frame is deliberately corrupted.
    bundle.write_bytes(b"\x00" * 20 + bundle.read_bytes()[20:])
    lookup_df = index_df.where(col("record_id") == entry.record_id)
    fetched = warc.read_archive(spark, str(second_archive), lookup_df).collect()
    assert [row.record_id for row in fetched] == [entry.record_id]
    with pytest.raises(PythonException, match="Zstd"):
        warc.read_archive(spark, str(second_archive)).collect()


def test_writes_empty_archive_and_rejects_overwrite(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    warc.write_archive(pages(spark, []), archive_dir)
    assert warc.read_archive(spark, archive_dir).collect() == []
    with pytest.raises(FileExistsError):
        warc.write_archive(pages(spark, []), archive_dir)
