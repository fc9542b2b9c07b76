"""Read and write WARC archives as seekable Zstandard bundles with a record index.

An archive is a folder. ``bundles/`` holds WARC 1.1 files whose records are grouped into frames, and
``index/`` is a Parquet table mapping each record id to its bundle, frame and offset in the frame.
Spark commits the index and readers rely on it, so they never see files left by failed tasks.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    md5,
    nullif,
    regexp_replace,
    replace,
    sort_array,
    split_part,
    struct,
    substring_index,
    to_json,
    translate,
    when,
)

from tastemill.llm.bundles import BundleReader, BundleWriter
from tastemill.llm.columns import (
    LookupTable,
    get_shuffle_partitions,
    unique_column_name,
    apply_corpus_defaults,
)
from tastemill.operators.joins import splittable
from tastemill.sources.paths import ClusterPath

INDEX_SCHEMA = "record_id string, bundle string, frame long, offset long, length long"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length: (\d+)")


@dataclass(frozen=True)
class BundleSettings:
    """Size limits and compression level. Frame bytes are uncompressed, bundle bytes compressed."""

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 1 << 30
    bundle_records: int = 250_000
    level: int = 3


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    settings: BundleSettings = BundleSettings(),
) -> None:
    """Write one record per page to a new ``folder``, which must be accessible to all executors.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a ``response`` and
    the others are ``revisit`` records without a payload. Null ids sort lowest, and all pages tied
    for the largest id are responses. The record id is derived from the page id, URL and payload, so
    duplicate rows produce identical records. The header for a null id or URL is omitted, and line
    breaks in URLs are percent-encoded. Records are never split, regardless of size. Other columns
    are ignored, and an empty input produces an empty archive.

    Only digests are aggregated. Payloads are shuffled only if the lookup table of duplicates is too
    large to broadcast.
    """
    spark = pages.sparkSession
    root = ClusterPath(spark, folder).create_folder()
    payload = coalesce(col(html).cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col(page_id).cast("long").alias("page_id"),
        col(url).alias("url"),
        payload.alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    records = hashed_pages.withColumn(
        "id", md5(to_json(struct("page_id", "url", "sha1")))
    )
    duplicates = (
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy(col("sha1").alias("key"))
        .agg(F.max(struct("page_id", "id")).alias("page"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .select("key", "page.*")
    )
    joined = LookupTable(duplicates, values_per_row=20).attach(
        records, col("sha1"), "original"
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    serialized = joined.select(
        _md5_to_urn("id").alias("record_id"), _build_record(date).alias("record")
    )
    write_partition = partial(_write_bundles, (root / "bundles").uri(), settings)
    serialized.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        str(root / "index")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records, optionally only those whose ``record_id`` is in ``record_ids``.

    Columns: ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest``, ``payload``,
    and for revisits ``refers_to_id`` and ``refers_to``, the response's record id and page id.
    Frames are distributed across tasks, and only those containing a requested record are fetched.
    A corrupt bundle raises an error.
    """
    apply_corpus_defaults(spark)
    index = read_index(spark, folder)
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")
    frames = (
        index.repartition(get_shuffle_partitions(spark), "bundle", "frame")
        .groupBy("bundle", "frame")
        .agg(sort_array(collect_list("offset")).alias("offsets"))
        .sortWithinPartitions("bundle", "frame")
    )
    read_partition = partial(
        _read_frames, ClusterPath(spark, f"{folder}/bundles").uri()
    )
    return frames.mapInArrow(read_partition, "head binary, payload binary").select(
        _extract_header("WARC-Record-ID").alias("record_id"),
        _extract_header("WARC-Type").alias("record_type"),
        _extract_header("Page-ID").cast("long").alias("page_id"),
        _extract_header("WARC-Target-URI").alias("url"),
        substring_index(_extract_header("WARC-Payload-Digest"), ":", -1).alias(
            "payload_digest"
        ),
        "payload",
        _extract_header("WARC-Refers-To").alias("refers_to_id"),
        _extract_header("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, or with null if it is not in ``records``."""
    struct_name, columns = unique_column_name(records, "response"), list(columns)
    referenced_ids = records.select(col("refers_to_id").alias("record_id")).distinct()
    responses = records.join(referenced_ids, "record_id", "left_semi").dropDuplicates(
        ["record_id"]
    )
    lookup = splittable(
        responses.select(struct("record_id", *columns).alias(struct_name))
    )
    is_revisit = col("record_type") == "revisit"
    revisits = records.where(is_revisit).join(
        lookup, col("refers_to_id") == col(struct_name)["record_id"], "left"
    )
    resolved = revisits.withColumns({c: col(struct_name)[c] for c in columns}).drop(
        struct_name
    )
    return records.where(~is_revisit).unionByName(resolved)


def sha1_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to a Base32 WARC digest, mapping each ten hex digits to eight characters."""
    chunks = [
        lpad(conv(sha1.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    ]
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return translate(concat(*chunks), digits, alphabet)


def _md5_to_urn(md5_col: str) -> Column:
    """Format a hex MD5 as a name-based UUID URN."""
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5_col, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_headers(start_line: str, headers: dict[str, Column | str]) -> Column:
    """Serialize a header block, omitting headers with null values."""
    values = {name: lit(value).cast("string") for name, value in headers.items()}
    lines = [concat(lit(f"{name}: "), value) for name, value in values.items()]
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n")).cast("binary")


def _build_record(date: str) -> Column:
    is_original = col("page_id").eqNullSafe(col("original.page_id"))
    is_revisit = col("original").isNotNull() & ~is_original
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    uri = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    warc_headers = _format_headers(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _md5_to_urn("id"),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Payload-Digest": concat(lit("sha1:"), sha1_to_base32(col("sha1"))),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _md5_to_urn("original.id")),
            "WARC-Truncated": when(is_revisit, "length"),
            "Page-ID": col("page_id"),
            "Refers-To-Page-ID": when(is_revisit, col("original.page_id")),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": length(http_headers) + length(body),
        },
    )
    return concat(warc_headers, http_headers, body, lit(_BLANK_LINE))


def _extract_header(name: str) -> Column:
    remainder = split_part(col("head").cast("string"), lit(f"\r\n{name}: "), lit(2))
    return nullif(substring_index(remainder, "\r\n", 1), lit(""))


def _write_bundles(
    folder_uri: str, settings: BundleSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records, yielding each bundle's index entries once it is finalized."""
    frames = _group_into_frames(batches, settings.frame_bytes)
    for bundle_no, first_frame in enumerate(frames):
        writer = BundleWriter(folder_uri, settings.level)
        index_entries = []
        for records in chain([first_frame], frames):
            frame = writer.add_frame(b"".join(record for _, record in records))
            offset = 0
            for record_id, record in records:
                index_entries.append((record_id, frame, offset, len(record)))
                offset += len(record)
            if (
                writer.size >= settings.bundle_bytes
                or len(index_entries) >= settings.bundle_records
            ):
                break
        name = writer.finish(
            f"part-{TaskContext.get().partitionId():05}-{bundle_no:03}", ".warc.zst"
        )
        ids, *positions = map(pa.array, zip(*index_entries))
        columns = [ids, pa.repeat(name, len(ids)), *positions]
        yield pa.record_batch(
            columns, ["record_id", "bundle", "frame", "offset", "length"]
        )


def _group_into_frames(
    batches: Iterator[pa.RecordBatch], frame_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    records, size = [], 0
    for batch in batches:
        for record_id, record in zip(
            batch["record_id"].to_pylist(), batch["record"].to_pylist()
        ):
            records.append((record_id, record))
            size += len(record)
            if size >= frame_bytes:
                yield records
                records, size = [], 0
    if records:
        yield records


def _read_frames(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    requested_frames = (row for batch in batches for row in batch.to_pylist())
    for bundle, frames in groupby(requested_frames, itemgetter("bundle")):
        with closing(BundleReader(f"{folder_uri}/{bundle}")) as reader:
            for frame in frames:
                content = reader.frame(frame["frame"])
                columns = zip(
                    *(_parse_record(content, offset) for offset in frame["offsets"])
                )
                yield pa.record_batch(list(map(pa.array, columns)), ["head", "payload"])


def _parse_record(content: bytes, offset: int) -> tuple[bytes, bytes]:
    block_start = content.index(_BLANK_LINE, offset) + len(_BLANK_LINE)
    headers = content[offset:block_start]
    block_end = block_start + int(_CONTENT_LENGTH.search(headers)[1])
    if not headers.startswith(b"WARC/") or not content.startswith(
        _BLANK_LINE, block_end
    ):
        raise ValueError(f"no whole WARC record at offset {offset} of its frame")
    return (
        headers,
        content[content.index(_BLANK_LINE, block_start) + len(_BLANK_LINE) : block_end],
    )
