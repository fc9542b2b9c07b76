"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from importlib import import_module
from importlib.util import find_spec
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tastemill.jobs import JOBS
from tastemill.sources.outputs import MARKER
from tastemill.sources.paths import ClusterPath
from tastemill.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset: float) -> datetime:
    """Return midnight UTC on 2025-01-06, offset by the given ``timedelta`` arguments."""
    return datetime(2025, 1, 6, tzinfo=timezone.utc) + timedelta(**offset)


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    columns = dict(column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[sql_type] for column, sql_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def add_file(data_dir: Path | str, name: str, rows: Iterable[tuple]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every input table to ``data_dir``. Tables not provided are written empty."""
    for name in SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def get_job_sql(name: str) -> str | None:
    """Return a job's reference SQL from its sibling ``_sql`` module, or None if undefined."""
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with nulls first."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return (
            value is not None,
            round(value, 5) if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    for row, expected_row in zip(actual, expected):
        assert all(map(values_match, row, expected_row)) and len(row) == len(
            expected_row
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for actual_type, expected_type in zip(actual.schema.types, expected.schema.types):
        assert getattr(actual_type, "value_type", actual_type) == getattr(
            expected_type, "value_type", expected_type
        )
    assert_same_rows(to_sorted_rows(actual), to_sorted_rows(expected))


def read_folder_text(folder: Path | str, pattern: str = "part-*") -> str:
    """Concatenate the text of the files matching ``pattern``, sorted by name."""
    return "".join(
        file.read_bytes().decode() for file in sorted(Path(folder).glob(pattern))
    )


@contextmanager
def stop_before_commit(output: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between writing and committing a version of ``output``.

    The first ``after`` commits of that output succeed. The block must raise the injected error.
    """
    create_text = ClusterPath.create_text
    allowed_commits = iter(range(after))

    def fail_or_commit(path: ClusterPath, text: str) -> None:
        if (
            Path(str(path)).match(f"{output}/*/{MARKER}")
            and next(allowed_commits, None) is None
        ):
            raise RuntimeError("stopped on purpose")
        create_text(path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(ClusterPath, "create_text", fail_or_commit)
        yield
