"""Versioned Parquet tables with atomic multi-table commits.

Data files are immutable. An update writes new folders and then commits a small JSON manifest that
lists the files of every table, along with scalar metadata (``facts``) such as a job's clock. An update
that fails before the commit has no effect, so it is safe to retry. Concurrent writers are not supported.
"""

from __future__ import annotations

import copy
import json
import os
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.types import StructType

from ebbtide.storage.folder import HadoopFolder
from ebbtide.storage.scratch import SMALL_ROW_GROUP_OPTIONS

_MANIFESTS = "versions"
_VERSIONS_LEFT_FOR_READERS = 3
_CONCURRENT_WRITES = 8

# Tiered compaction limits a table's file count: this many appends are merged into one part, as are this many merges.
_APPENDS_PER_MERGE = 16


@dataclass(frozen=True)
class Version:
    """A snapshot of the tables and metadata after one commit. ``number`` is None before the first commit."""

    spark: SparkSession
    folder: HadoopFolder
    number: int | None = None
    facts: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)

    def parts(self, name: str) -> list[str]:
        """Return the folders and files that make up a table, oldest first."""
        return self.tables[name]["parts"] if name in self.tables else []

    def read(self, name: str, parts: Sequence[str] | None = None) -> DataFrame | None:
        """Read a table, or only the given parts. Return None if there is nothing to read."""
        parts = self.parts(name) if parts is None else parts
        if not parts:
            return None
        schema = StructType.fromJson(self.tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(*map(self.folder.child, parts))

    def plus(self, name: str, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with a table, if it exists. Columns missing from either side are filled with nulls."""
        stored_df = self.read(name)
        return (
            rows
            if stored_df is None
            else rows.unionByName(stored_df, allowMissingColumns=True)
        )


class PendingVersion:
    """An uncommitted version. Its writes run concurrently, and all of them finish before it is committed."""

    def __init__(
        self,
        base_version: Version,
        number: int,
        pool: ThreadPoolExecutor,
        cleanup: ExitStack,
    ) -> None:
        self.saved = base_version
        self.number = number
        self.facts = copy.deepcopy(base_version.facts)
        self.tables = dict(base_version.tables)
        self.written: set[str] = set()
        self._pool = pool
        self._cleanup = cleanup
        self._writes: list[Future] = []

    def replace(self, name: str, rows: DataFrame, keeping: Sequence[str] = ()) -> None:
        """Overwrite a table with ``rows``, retaining the existing parts listed in ``keeping``."""
        part = f"{name}-{self.number}-{uuid.uuid4().hex[:12]}"
        self.tables[name] = {
            "schema": rows.schema.jsonValue(),
            "parts": [*keeping, part],
        }
        self.written.add(part)
        self.submit(
            lambda: rows.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(
                self.saved.folder.child(part)
            )
        )

    def append(
        self, name: str, rows: DataFrame, compact_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append ``rows`` to a table. The latest parts are periodically merged and passed through ``compact_fn``."""
        parts = self.saved.parts(name)
        retained_count = len(parts)
        append_count = self.tables.get(name, {}).get("appends", 0) + 1
        tier_counter = append_count
        while tier_counter % _APPENDS_PER_MERGE == 0:
            retained_count = retained_count - (_APPENDS_PER_MERGE - 1)
            tier_counter = tier_counter // _APPENDS_PER_MERGE
        if retained_count < len(parts):
            rows = compact_fn(
                rows.unionByName(
                    self.saved.read(name, parts[retained_count:]),
                    allowMissingColumns=True,
                )
            )
        self.replace(name, rows, keeping=parts[:retained_count])
        self.tables[name]["appends"] = append_count

    def upsert(self, name: str, changes_df: DataFrame, key: str) -> None:
        """Insert or replace rows by ``key``, rewriting only the files that contain a matching key.

        ``changes_df`` is read several times, so it should be cached or materialized. New files are clustered by
        key, so later upserts of neighbouring keys touch few files.
        """
        touched_files, untouched_files = self._files_with_keys(name, changes_df, key)
        rows = changes_df.withColumn("_is_change", lit(True))
        if touched_files:
            rows = rows.unionByName(
                self.saved.read(name, touched_files).withColumn(
                    "_is_change", lit(False)
                )
            )
        # Range partitioning also colocates each change with the row it replaces, so one shuffle is enough.
        row_number = F.row_number().over(
            Window.partitionBy(key).orderBy(desc("_is_change"))
        )
        merged_df = (
            rows.repartitionByRange(key)
            .withColumn("_place", row_number)
            .filter("_place = 1")
        )
        self.replace(
            name, merged_df.drop("_is_change", "_place"), keeping=untouched_files
        )

    def cache(self, rows: DataFrame) -> DataFrame:
        """Cache ``rows`` until the update ends."""
        self._cleanup.callback(rows.unpersist)
        return rows.persist()

    def submit(self, write_fn: Callable[[], None]) -> None:
        """Start a background write that must succeed for the version to commit. It is cancelled along with its caller."""
        self._writes.append(
            self._pool.submit(inheritable_thread_target(self.saved.spark)(write_fn))
        )

    def wait(self) -> None:
        """Wait for all writes, and raise the error of the first that failed."""
        for future in self._writes:
            future.result()

    def _files_with_keys(
        self, name: str, changes_df: DataFrame, key: str
    ) -> tuple[list[str], list[str]]:
        """Split a table's committed files into those that contain a key from ``changes_df`` and those that don't."""
        stored_df = self.saved.read(name)
        if stored_df is None:
            return [], []
        key_files_df = stored_df.select(
            key, expr("substring_index(_metadata.file_path, '/', -2) AS file")
        )
        touched_files = {
            file
            for (file,) in key_files_df.join(changes_df, key, "left_semi")
            .select("file")
            .distinct()
            .collect()
        }
        return sorted(touched_files), sorted(
            {"/".join(path.split("/")[-2:]) for path in stored_df.inputFiles()}
            - touched_files
        )


class VersionedTables:
    """A folder of tables and their versions.

    Unless ``keep_history`` is set, files written by this instance are deleted once none of the last few
    versions references them. Files from earlier runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str | os.PathLike, keep_history: bool = False
    ) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._keep_history = keep_history
        self._published: deque[tuple[str, set[str]]] = deque()
        self._written: set[str] = set()

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted({number for number, _ in self._manifests()})

    def latest(self, before: int | None = None) -> Version:
        """Return the latest version, or the latest with a number below ``before``."""
        candidates = [
            manifest
            for manifest in self._manifests()
            if before is None or manifest[0] < before
        ]
        if not candidates:
            return Version(self._spark, self._folder)
        number, attempt = max(candidates)
        content = json.loads(
            self._folder.read_text(_get_manifest_path(number, attempt))
        )
        return Version(self._spark, self._folder, number, **content)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table, raising ``FileNotFoundError`` if it doesn't exist."""
        df = self.latest().read(name)
        if df is None:
            raise FileNotFoundError(
                f"no table {name!r} has been written to {self._folder.path}"
            )
        return df

    @contextmanager
    def update(self, number: int | None = None) -> Iterator[PendingVersion]:
        """Build the next version, or (re)build version ``number`` from its predecessor. Commit it on success."""
        base_version = self.latest(before=number)
        attempt = (
            0
            if number is None
            else sum(
                existing_number == number for existing_number, _ in self._manifests()
            )
        )
        if number is None:
            number = 0 if base_version.number is None else base_version.number + 1
        with ExitStack() as cleanup, ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            pending = PendingVersion(base_version, number, pool, cleanup)
            yield pending
            pending.wait()
        manifest_path = _get_manifest_path(number, attempt)
        self._folder.publish_text(
            manifest_path,
            json.dumps({"facts": pending.facts, "tables": pending.tables}),
        )
        if not self._keep_history:
            self._remove_superseded(manifest_path, pending)

    def _manifests(self) -> list[tuple[int, int]]:
        split_names = (name.split(".") for name in self._folder.names(_MANIFESTS))
        return [(int(number), int(attempt)) for number, attempt, _ in split_names]

    def _remove_superseded(self, manifest_path: str, pending: PendingVersion) -> None:
        referenced_parts = {
            part.split("/")[0]
            for table in pending.tables.values()
            for part in table["parts"]
        }
        self._published.append((manifest_path, referenced_parts))
        self._written |= pending.written
        if len(self._published) > _VERSIONS_LEFT_FOR_READERS:
            self._folder.remove(self._published.popleft()[0])
            for part in self._written.difference(
                *(parts for _, parts in self._published)
            ):
                self._folder.remove(part)
                self._written.remove(part)


def _get_manifest_path(number: int, attempt: int) -> str:
    return f"{_MANIFESTS}/{number}.{attempt}.json"
