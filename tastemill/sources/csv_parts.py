"""Read CSV files of any size in parallel, as parts that each contain only complete records.

Spark splits text files at line breaks, but a line break may fall inside a quoted field, and record
numbers depend on all preceding data. The first pass therefore summarises each split of a large
file for both possible start states: outside quotes and inside quotes. Chaining the summaries gives
each split's actual start state, which the second pass uses to cut at record boundaries. Only the
lines of records that span splits are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, collect_list, sort_array, struct

from tastemill.operators.arrays import Batches, as_numpy
from tastemill.session import apply_default_settings

# (file id, starting byte offset of the split)
Split = tuple[int, int]

# Patterns for lines that end inside quotes, one per start state (outside, inside). As in
# functions.csv_text, an opening quote is only recognized at the start of a field.
_QUOTED_TEXT = r'(?:[^"]|"")*'
_REST_OF_FIELD = r'(?:[^,"][^,]*)?,'
_UNCLOSED_QUOTE = rf'(?:(?:"{_QUOTED_TEXT}")?{_REST_OF_FIELD})*"{_QUOTED_TEXT}'
_ENDS_INSIDE_QUOTES = (
    f"^{_UNCLOSED_QUOTE}$",
    f'^{_QUOTED_TEXT}(?:"{_REST_OF_FIELD}{_UNCLOSED_QUOTE})?$',
)

_PARTS_SCHEMA = (
    "file_id bigint, split bigint, records_before bigint, whole boolean, content binary"
)


def build_record_parts(text_df: DataFrame, file_id: Column) -> DataFrame:
    """Convert a text scan into parts with ``file_id``, ``content`` and a ``records_before`` count."""
    spark = text_df.sparkSession
    # Both passes must see the same splits, even if the executor count changes between them.
    apply_default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )
    start = col("_metadata.file_block_start")
    length = col("_metadata.file_block_length")
    columns = [file_id, start.alias("split"), col("value").cast("binary").alias("line")]
    summaries = (
        text_df.where(length < col("_metadata.file_size"))
        .select(columns)
        .mapInArrow(
            _summarise_splits,
            "file_id long, split long, records array<long>, inside array<long>",
        )
    )
    # Safe to collect: one row per split is less than the driver already holds to plan the scan.
    entries: dict[Split, tuple[int, int]] = {}
    for _, file_summaries in groupby(
        sorted(summaries.collect()), attrgetter("file_id")
    ):
        num_records = in_quotes = 0
        for summary in file_summaries:
            entries[summary.file_id, summary.split] = num_records, in_quotes
            num_records, in_quotes = (
                num_records + summary.records[in_quotes],
                summary.inside[in_quotes],
            )

    parts = text_df.select(columns).mapInArrow(
        partial(_split_into_parts, entries), _PARTS_SCHEMA
    )
    parts = parts.withColumn("content", col("content").cast("string"))
    if not any(in_quotes for _, in_quotes in entries.values()):
        return parts.drop("split", "whole")
    sorted_content = sort_array(collect_list(struct("split", "content")))["content"]
    fragments = parts.where("NOT whole").groupBy("file_id", "records_before")
    reassembled = fragments.agg(array_join(sorted_content, "").alias("content"))
    return parts.where("whole").drop("split", "whole").unionByName(reassembled)


def _group_by_split(batches: Batches) -> Iterator[tuple[Split, Iterator[pa.Array]]]:
    """Yield each split in a task with an iterator over chunks of its lines."""

    def iter_chunks() -> Iterator[tuple[Split, pa.Array]]:
        for batch in batches:
            file_ids = as_numpy(batch["file_id"])
            splits = as_numpy(batch["split"])
            boundaries = (
                np.flatnonzero(
                    (file_ids[1:] != file_ids[:-1]) | (splits[1:] != splits[:-1])
                )
                + 1
            )
            for start, end in zip([0, *boundaries], [*boundaries, len(file_ids)]):
                yield (int(file_ids[start]), int(splits[start])), batch["line"][
                    start:end
                ]

    for split, group in groupby(iter_chunks(), lambda chunk: chunk[0]):
        yield split, (lines for _, lines in group)


def _scan_quote_state(lines: pa.Array, in_quotes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the quote state and count of records started, before each line and after the last."""
    quoted_indices = np.flatnonzero(pc.match_substring(lines, '"'))
    matches = [
        pc.match_substring_regex(lines.take(quoted_indices), pattern)
        for pattern in _ENDS_INSIDE_QUOTES
    ]
    transitions = zip(*(as_numpy(mask).tolist() for mask in matches))
    states = list(
        accumulate(
            transitions,
            lambda state, transition: transition[state],
            initial=bool(in_quotes),
        )
    )
    is_open = np.repeat(states, np.diff(quoted_indices, prepend=-1, append=len(lines)))
    is_blank = as_numpy(pc.or_(pc.equal(lines, b""), pc.equal(lines, b"\r")))
    return is_open, np.concatenate([[0], np.cumsum(~is_open[:-1] & ~is_blank)])


def _summarise_splits(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each split's count of records started and final quote state, for both start states."""
    for (file_id, split), chunks in _group_by_split(batches):
        num_records, in_quotes = [0, 0], [0, 1]
        for lines in chunks:
            for state in (0, 1):
                is_open, num_started = _scan_quote_state(lines, in_quotes[state])
                num_records[state], in_quotes[state] = num_records[state] + int(
                    num_started[-1]
                ), int(is_open[-1])
        summary = {
            "file_id": file_id,
            "split": split,
            "records": num_records,
            "inside": in_quotes,
        }
        yield pa.RecordBatch.from_pylist([summary])


def _split_into_parts(
    entries: dict[Split, tuple[int, int]], batches: Batches
) -> Iterator[pa.RecordBatch]:
    for split, chunks in _group_by_split(batches):
        num_records, in_quotes = entries[split] if split[1] else (0, 0)
        # Buffered lines of the current incomplete record, and whether it started in this split.
        pending, started_in_split = [], not in_quotes
        for lines in chunks:
            is_open, num_started = _scan_quote_state(lines, in_quotes)
            boundaries = np.flatnonzero(~is_open)
            if len(boundaries):
                first, last = boundaries[0], boundaries[-1]
                if in_quotes:
                    yield _build_part_batch(
                        split,
                        num_records - 1,
                        started_in_split,
                        [*pending, lines[:first]],
                    )
                yield _build_part_batch(split, num_records, True, [lines[first:last]])
                pending = []
                started_in_split = True
                lines = lines[last:]
            pending.append(lines)
            num_records = num_records + int(num_started[-1])
            in_quotes = is_open[-1]
        if in_quotes:
            yield _build_part_batch(split, num_records - 1, False, pending)


def _build_part_batch(
    split: Split, records_before: int, is_complete: bool, lines: list[pa.Array]
) -> pa.RecordBatch:
    terminated_lines = pa.concat_arrays([*lines, pa.array([b""], lines[0].type)])
    list_array = pa.ListArray.from_arrays([0, len(terminated_lines)], terminated_lines)
    content = pc.binary_join(list_array, pa.scalar(b"\n", terminated_lines.type))
    columns = [*([value] for value in (*split, records_before, is_complete)), content]
    return pa.record_batch(
        columns, ["file_id", "split", "records_before", "whole", "content"]
    )
