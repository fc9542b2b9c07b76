"""Atomic, versioned outputs, so that readers never see a partial write.

An output is a directory of numbered versions. A run writes its datasets to a new version and then
commits it with a small marker file; readers use the latest committed version. A rerun therefore
replaces an output without modifying files from earlier runs, and an interrupted write has no
effect. Concurrent writes to the same output are not supported.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from tastemill.session import run_concurrently, new_scratch_path
from tastemill.sources.buckets import Buckets
from tastemill.sources.paths import ClusterPath, OwnedFolder

log = logging.getLogger(__name__)

# A DataFrame to write as Parquet, or a function that writes files to a given path.
Dataset = DataFrame | Callable[[str], None]

MARKER = "_COMMITTED.json"
_VERSION_NAME = re.compile(r"v[0-9]{8}")

# A long-running job deletes its own superseded versions, but retains this many for slow readers.
KEPT_VERSIONS = 10

# Once a table has this many change sets, they are compacted into one. The whole table is
# rewritten only if their size has also reached this fraction of the base data.
MAX_CHANGE_SETS = 16
REWRITE_SHARE = 0.25

# Two-level compaction: this many appends are merged into one, and this many of those are merged
# again. This avoids the small files problem for tables with frequent appends.
APPENDS_PER_MERGE = 16

DELETED = "_deleted"


@dataclass(frozen=True)
class Version:
    """A committed snapshot of an output.

    ``uses`` lists the earlier versions whose files it still references, and ``notes`` holds
    commit metadata that the writer needs to resume.
    """

    spark: SparkSession
    root: str
    name: str
    schemas: Mapping[str, Any]
    uses: Sequence[str]
    notes: Mapping[str, Any]

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    def read(self, dataset: str, versions: Sequence[str] | None = None) -> DataFrame:
        """Read a Parquet dataset from this version, or from ``versions`` if given."""
        paths = [f"{self.root}/{name}/{dataset}" for name in versions or [self.name]]
        schema = StructType.fromJson(self.schemas[dataset])
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)


class VersionedFolder:
    """An output whose datasets are replaced in a single atomic commit."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = ClusterPath(spark, root)
        self._created: dict[str, OwnedFolder] = {}
        self._recent: list[Version] = []
        names = self._version_names()
        self._last_number = int(names[-1][1:]) if names else 0
        self.latest: Version | None = self._newest_committed(names)

    def publish(
        self,
        datasets: Mapping[str, Dataset],
        notes: Mapping[str, Any] | None = None,
        *,
        uses: Sequence[str] = (),
        partition_by: Mapping[str, Sequence[str]] | None = None,
        buckets: Buckets | None = None,
    ) -> Version:
        """Write the datasets concurrently and commit them as the latest version.

        ``partition_by`` maps each dataset to its partition columns. If ``buckets`` is given,
        the data is bucketed instead.
        """
        self._last_number += 1
        name = f"v{self._last_number:08d}"
        folder = self._created[name] = (self._root / name).create_folder()
        schemas = dict(self.latest.schemas) if uses else {}
        write_tasks = []
        for dataset_name, dataset in datasets.items():
            if isinstance(dataset, DataFrame):
                schemas[dataset_name] = dataset.schema.toNullable().jsonValue()
                write_parquet = dataset.write.partitionBy(
                    *(partition_by or {}).get(dataset_name, ())
                ).parquet
                dataset = partial(buckets.write, dataset) if buckets else write_parquet
            write_tasks.append(partial(dataset, f"{folder}/{dataset_name}"))
        run_concurrently(self._spark, write_tasks)

        marker = json.dumps(
            {"schemas": schemas, "uses": list(uses), "notes": notes or {}}
        )
        (folder / MARKER).create_text(marker)
        self.latest = self._version(name, marker)
        log.info("published %s in %s", ", ".join(datasets), folder)
        self._clear_own_superseded()
        return self.latest

    def size_of(self, versions: Sequence[str]) -> int:
        """Return the total size of the given versions in bytes."""
        return sum((self._root / name).size() for name in versions)

    def superseded(self) -> list[str]:
        """Return the paths of older, unreferenced versions that their owner can expire."""
        if not self.latest:
            return []
        older_versions = [
            name for name in self._version_names() if name < self.latest.name
        ]
        return [
            f"{self._root}/{name}"
            for name in older_versions
            if name not in self.latest.uses
        ]

    def _version_names(self) -> list[str]:
        return sorted(filter(_VERSION_NAME.fullmatch, self._root.child_names()))

    def _version(self, name: str, marker: str) -> Version:
        return Version(self._spark, str(self._root), name, **json.loads(marker))

    def _newest_committed(self, names: Sequence[str]) -> Version | None:
        for name in reversed(names):
            marker_path = self._root / f"{name}/{MARKER}"
            if marker_path.exists():
                return self._version(name, marker_path.read_text())
        return None

    def _clear_own_superseded(self) -> None:
        self._recent = [*self._recent, self.latest][-KEPT_VERSIONS:]
        retained = {
            name for version in self._recent for name in (version.name, *version.uses)
        }
        for name in self._created.keys() - retained:
            self._created.pop(name).remove()


class StoredTable:
    """A Parquet table with atomic overwrite, append and upsert.

    Appends and upserts write only the incoming rows, so their cost scales with the change rather
    than the table. Upserts are merged on read. For a large table, set ``bucket_by`` to its key so
    that the merge shuffles only the changes.
    """

    def __init__(self, spark: SparkSession, root: str, bucket_by: Sequence[str] = ()):
        self._folder = VersionedFolder(spark, root)
        self._bucket_by = bucket_by

    @property
    def exists(self) -> bool:
        return self._folder.latest is not None

    @property
    def notes(self) -> Mapping[str, Any]:
        """The metadata of the latest commit."""
        return self._folder.latest.notes if self.exists else {}

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        if not self.exists:
            raise FileNotFoundError("nothing has been written to this table yet")
        base_versions, upsert_versions = self._layers()
        rows = self._folder.latest.read("rows", base_versions)
        if bucket_spec := self.notes.get("buckets"):
            path = f"{self._folder.latest.root}/{base_versions[0]}/rows"
            rows = Buckets(**bucket_spec).read(rows.sparkSession, path, rows.schema)
        return apply_change_sets(
            rows, self._change_sets(upsert_versions), self.notes.get("key")
        )

    def parts(self) -> dict[str, DataFrame]:
        """Return the table as disjoint, immutable parts, keyed by path.

        An append adds a part and may compact recent parts into it. Any other write results in a
        single new part.
        """
        latest, (base_versions, upsert_versions) = self._folder.latest, self._layers()
        if upsert_versions:
            return {latest.path: self.read()}
        return {
            f"{latest.root}/{name}": latest.read("rows", [name])
            for name in base_versions
        }

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        if self._bucket_by:
            buckets = Buckets.for_rows(rows, self._bucket_by)
            notes = {**notes, "buckets": asdict(buckets)}
            self._folder.publish({"rows": rows}, notes, buckets=buckets)
        else:
            self._folder.publish(
                {"rows": rows}, notes, partition_by={"rows": partition_by}
            )
        return self.read()

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` to the table, periodically compacting recent appends."""
        base_versions, upsert_versions = self._layers()
        if upsert_versions:
            self.replace(self.read().unionByName(rows), **notes)
            return
        num_appends = self.notes.get("appends", 0) + 1
        for period in (APPENDS_PER_MERGE, APPENDS_PER_MERGE**2):
            if num_appends % period == 0:
                base_versions, to_compact = (
                    base_versions[: 1 - APPENDS_PER_MERGE],
                    base_versions[1 - APPENDS_PER_MERGE :],
                )
                rows = self._folder.latest.read("rows", to_compact).unionByName(rows)
        self._folder.publish(
            {"rows": rows}, {**notes, "appends": num_appends}, uses=base_versions
        )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        deleted: Column | None = None,
        **notes: Any,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with the same non-null ``key``.

        Rows matching ``deleted`` are tombstones: they delete the stored rows and insert nothing.
        """
        changes = rows.withColumn(DELETED, lit(False) if deleted is None else deleted)
        if not self.exists:
            self.replace(changes.where(~col(DELETED)).drop(DELETED), **notes)
            return
        base_versions, upsert_versions = self._layers()
        if len(upsert_versions) >= MAX_CHANGE_SETS:
            if self._folder.size_of(
                upsert_versions
            ) >= REWRITE_SHARE * self._folder.size_of(base_versions):
                self.replace(apply_change_sets(self.read(), [changes], key), **notes)
                return
            changes = _get_latest_changes(
                [*self._change_sets(upsert_versions), changes], key
            )
            upsert_versions = []
        notes = {**notes, "key": list(key), "change_sets": len(upsert_versions) + 1}
        notes["buckets"] = self.notes.get("buckets")
        self._folder.publish(
            {"changes": changes}, notes, uses=[*base_versions, *upsert_versions]
        )

    def _layers(self) -> tuple[list[str], list[str]]:
        """Return the names of the base versions and the upsert versions, oldest first."""
        version = self._folder.latest
        names = [*version.uses, version.name] if version else []
        num_base = len(names) - self.notes.get("change_sets", 0)
        return names[:num_base], names[num_base:]

    def _change_sets(self, versions: Sequence[str]) -> list[DataFrame]:
        return [self._folder.latest.read("changes", [name]) for name in versions]


def apply_change_sets(
    base: DataFrame, change_sets: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Merge ``change_sets`` into ``base``, using the latest change set for each changed key."""
    if not change_sets:
        return base
    changed_keys = reduce(
        DataFrame.unionByName, (df.select(*key) for df in change_sets)
    )
    unchanged = base.join(changed_keys, list(key), "left_anti").select(base.columns)
    changed = _get_latest_changes(change_sets, key).where(~col(DELETED))
    return unchanged.unionByName(changed.select(base.columns))


def _get_latest_changes(
    change_sets: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    if len(change_sets) == 1:
        return change_sets[0]
    indexed_sets = (
        df.withColumn("_set", lit(index)) for index, df in enumerate(change_sets)
    )
    recency_rank = rank().over(Window.partitionBy(*key).orderBy(desc("_set")))
    changes = reduce(DataFrame.unionByName, indexed_sets).withColumn(
        "_age", recency_rank
    )
    return changes.where("_age = 1").drop("_set", "_age")


class Outputs:
    """A job's output directory. Defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None):
        self._spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)

    def folder(self, name: str) -> VersionedFolder:
        """Return the named output as a group of datasets that are committed together."""
        return VersionedFolder(self._spark, f"{self.root}/{name}")

    def table(self, name: str, bucket_by: Sequence[str] = ()) -> StoredTable:
        """Return the named output as a single table."""
        return StoredTable(self._spark, f"{self.root}/{name}", bucket_by)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/checkpoints/{stream_name}"
