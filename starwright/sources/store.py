"""Publish multiple tables atomically, so readers see all of a run's output or none of it.

Each run writes standard Spark output to its own directories and then adds a single commit marker
that lists the active paths::

    <location>/fact_orders/run=3-9f2c41d07a/order_year=2024/.../part-....parquet
    <location>/_ready/0000000003.json

A run that fails before writing its marker is invisible to readers. Nothing is overwritten or
deleted; ``Snapshot.unused_paths`` lists what a retention job can remove. Each location supports
only one writer at a time.

Updates are merge-on-read: new row versions are appended, and the keys of the old versions are written
to a tombstone table that filters them out on read. ``compact`` applies tombstones and merges appends.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.operators.concurrency import run_concurrently
from starwright.operators.sizing import prepare_join_inputs, get_sort_partition_count
from starwright.sources.files import create_text, list_names, read_text

_COMMIT_MARKER_DIR = "_ready"
_RUN_COLUMN = "run"
_RUN_FOLDER_PATTERN = re.compile(rf"{_RUN_COLUMN}=(?P<version>[0-9]+)-[0-9a-f]{{10}}")
_ROUTE_COLUMN = "routed_to"
_REVISION_COLUMN = "_revision"
_TOMBSTONE_COLUMN = "_withdrawn"


@dataclass(frozen=True)
class TableLayout:
    """Storage settings for a table. ``defaults`` supplies values for columns missing from older files."""

    format: str = "parquet"
    partition_by: Sequence[str] = ()
    options: dict[str, str] = field(default_factory=dict)
    sort_by: Sequence[str] = ()
    defaults: dict[str, bool | int | str] = field(default_factory=dict)


def range_partitioned_layout(*columns: str) -> TableLayout:
    """Return a layout range-partitioned by ``columns``, so lookups on the first column skip most of the data."""
    return TableLayout(options=SMALL_PAGE_OPTIONS, sort_by=columns)


PARQUET = TableLayout()
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}
JSON_RECORDS = TableLayout(
    "json",
    options={
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
)


class NotPublishedError(LookupError):
    """Raised when no committed run has published the requested table or document."""


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of a location as of one committed run.

    It holds tables, text documents and notes (metadata that a job saves for its next run).
    """

    spark: SparkSession
    location: str
    version: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    documents: dict[str, str] = field(default_factory=dict)
    notes: dict[str, int | str] = field(default_factory=dict)

    def paths(self, name: str) -> list[str]:
        """Return a table's data directories for external tools. They include tombstoned rows until compaction."""
        return [
            f"{self.location}/{path}" for path in self._find(self.tables, name)["paths"]
        ]

    def schema(self, name: str) -> StructType:
        """Return the schema that a table was written with."""
        return StructType.fromJson(self._find(self.tables, name)["schema"])

    def layout(self, name: str) -> TableLayout:
        """Return the layout that a table was written with."""
        return TableLayout(**self._find(self.tables, name)["layout"])

    def read(self, name: str) -> DataFrame:
        """Read a table, excluding tombstoned rows and applying column defaults."""
        layout = self.layout(name)
        schema = self.schema(name)
        if name + _TOMBSTONE_COLUMN in self.tables:
            df = self._join_withdrawn(
                name, self._load_with_revision(name), "left_anti"
            ).drop(_REVISION_COLUMN)
        else:
            df = self._load(name, layout, schema)
        defaults = {
            column: value
            for column, value in layout.defaults.items()
            if column in schema.names
        }
        return df.fillna(defaults) if defaults else df

    def read_or(self, name: str, like: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``like`` if it does not exist yet."""
        return self.read(name) if name in self.tables else like.limit(0)

    def document_path(self, name: str) -> str:
        """Return the full path of a text document."""
        return f"{self.location}/{self._find(self.documents, name)}"

    def unused_paths(self) -> list[str]:
        """List directories from superseded or failed runs that this snapshot does not reference."""
        used_paths = {
            path for table in self.tables.values() for path in table["paths"]
        } | set(self.documents.values())
        ancestor_paths = {
            str(folder) for path in used_paths for folder in PurePosixPath(path).parents
        }

        def find_unused(path: str) -> Iterator[str]:
            if path in ancestor_paths:
                for name in list_names(self.spark, f"{self.location}/{path}"):
                    yield from find_unused(f"{path}/{name}")
            elif path not in used_paths:
                yield f"{self.location}/{path}"

        return [
            path
            for name in list_names(self.spark, self.location)
            for run in list_names(self.spark, f"{self.location}/{name}")
            if (match := _RUN_FOLDER_PATTERN.fullmatch(run))
            and int(match["version"]) <= self.version
            for path in find_unused(f"{name}/{run}")
        ]

    def split_by_change(self, name: str) -> tuple[list[str], DataFrame | None]:
        """Return the paths of partitions that need no compaction, and the rows of those that do (or None).

        A partition needs compaction if it spans multiple directories or contains tombstoned or revised rows.
        """
        depth = len(self.layout(name).partition_by)

        def iter_leaf_dirs(path: str) -> Iterator[str]:
            if path.removeprefix(f"{name}/").count("/") == depth:
                yield path
            else:
                for child in list_names(self.spark, f"{self.location}/{path}"):
                    yield from iter_leaf_dirs(f"{path}/{child}")

        paths_by_partition = defaultdict(list)
        for path in self.tables[name]["paths"]:
            for leaf in iter_leaf_dirs(path):
                paths_by_partition["/".join(leaf.split("/")[-depth:])].append(leaf)
        revised_partitions = self._revised_partitions(name, depth)
        unchanged_paths = []
        changed_paths = []
        for partition, paths in paths_by_partition.items():
            (
                changed_paths
                if len(paths) > 1 or partition in revised_partitions
                else unchanged_paths
            ).extend(paths)
        changed_snapshot = replace(
            self,
            tables={**self.tables, name: {**self.tables[name], "paths": changed_paths}},
        )
        return unchanged_paths, changed_snapshot.read(name) if changed_paths else None

    def _revised_partitions(self, name: str, depth: int) -> set[str]:
        """Find revised partitions, scanning only the key and revision columns and collecting one name per partition."""
        if name + _TOMBSTONE_COLUMN not in self.tables or not self.paths(name):
            return set()
        partition = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -depth - 1), "/", depth
        )
        df = self._load_with_revision(name).withColumn("_partition", partition)
        revised_df = self._join_withdrawn(name, df, "left_semi").union(
            df.filter(F.col(_REVISION_COLUMN) > 0)
        )
        return {
            unquote(row[0])
            for row in revised_df.select("_partition").distinct().collect()
        }

    def _join_withdrawn(self, name: str, rows: DataFrame, how: str) -> DataFrame:
        tombstones = self.read(name + _TOMBSTONE_COLUMN)
        rows, tombstones = prepare_join_inputs(rows, tombstones, tombstones.columns[:1])
        predates_tombstone = F.coalesce(_REVISION_COLUMN, F.lit(0)) < F.col(
            "_withdrawn_in"
        )
        is_tombstoned = (
            F.col(tombstones.columns[0]) == F.col("_key")
        ) & predates_tombstone
        return rows.join(tombstones.toDF("_key", "_withdrawn_in"), is_tombstoned, how)

    def _load_with_revision(self, name: str) -> DataFrame:
        return self._load(
            name, self.layout(name), self.schema(name).add(_REVISION_COLUMN, "integer")
        )

    def _load(self, name: str, layout: TableLayout, schema: StructType) -> DataFrame:
        reader = self.spark.read.format(layout.format).schema(schema)
        paths = self.paths(name)
        if layout.partition_by and paths:
            return reader.load(
                paths, basePath=f"{self.location}/{name}", **layout.options
            ).drop(_RUN_COLUMN)
        return reader.load(paths, **layout.options)

    def _find(self, entries: dict, name: str):
        if name not in entries:
            raise NotPublishedError(
                f"No finished run has published {name} at {self.location}"
            )
        return entries[name]


class Publication:
    """The staged output of one run. Multiple threads may call its methods as long as they target different tables.

    For sorted layouts, an approximate ``row_count`` limits the number of rows that each task sorts.
    """

    def __init__(self, start: Snapshot):
        self._spark = start.spark
        self._location = start.location
        self._version = start.version + 1
        self._tables = dict(start.tables)
        self._documents = dict(start.documents)
        self.notes = dict(start.notes)

    @property
    def current(self) -> Snapshot:
        """A snapshot that includes everything this run has written so far."""
        contents = dict(self._tables), dict(self._documents), dict(self.notes)
        return Snapshot(self._spark, self._location, self._version, *contents)

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        layout: TableLayout = PARQUET,
        row_count: int = 0,
    ) -> None:
        """Replace the table's contents with ``df``."""
        self._record(name, df, layout, [self._write(name, df, layout, row_count)])
        self.withdraw(name + _TOMBSTONE_COLUMN)

    def replace_tables(
        self, tables: Mapping[str, DataFrame], layout: TableLayout = PARQUET
    ) -> None:
        """Replace multiple tables, writing them concurrently."""
        run_concurrently(
            self._spark,
            (
                partial(self.replace_table, name, df, layout)
                for name, df in tables.items()
            ),
        )

    def append_rows(
        self,
        name: str,
        df: DataFrame,
        layout: TableLayout = PARQUET,
        row_count: int = 0,
    ) -> None:
        """Append rows without rewriting existing files. New columns read as null in older files."""
        revision = len(self._paths(name + _TOMBSTONE_COLUMN))
        versioned_df = (
            df.withColumn(_REVISION_COLUMN, F.lit(revision)) if revision else df
        )
        self._record(
            name,
            df,
            layout,
            [*self._paths(name), self._write(name, versioned_df, layout, row_count)],
        )

    def revise_rows(
        self,
        name: str,
        stale_keys: DataFrame,
        df: DataFrame,
        layout: TableLayout = PARQUET,
        row_count: int = 0,
    ) -> None:
        """Tombstone rows matching the single-column ``stale_keys``, then append ``df``. Both are evaluated twice."""
        if name in self._tables and not stale_keys.isEmpty():
            tombstone_paths = self._paths(name + _TOMBSTONE_COLUMN)
            tombstones = stale_keys.withColumn(
                _REVISION_COLUMN, F.lit(len(tombstone_paths) + 1)
            )
            self._record(
                name + _TOMBSTONE_COLUMN,
                tombstones,
                PARQUET,
                [
                    *tombstone_paths,
                    self._write(name + _TOMBSTONE_COLUMN, tombstones, PARQUET),
                ],
            )
        if df.isEmpty():
            self._record(name, df, layout, self._paths(name))
        else:
            self.append_rows(name, df, layout, row_count)

    def compact_tables(self) -> None:
        """Compact tables with appends or tombstones. In partitioned tables, only affected partitions are rewritten."""
        snapshot = self.current
        for name in snapshot.tables:
            if name.endswith(_TOMBSTONE_COLUMN) or (
                len(self._paths(name)) < 2
                and name + _TOMBSTONE_COLUMN not in snapshot.tables
            ):
                continue
            layout = snapshot.layout(name)
            unchanged_paths, changed_df = (
                snapshot.split_by_change(name)
                if layout.partition_by
                else ([], snapshot.read(name))
            )
            if changed_df is not None:
                self._record(
                    name,
                    changed_df,
                    layout,
                    [*unchanged_paths, self._write(name, changed_df, layout)],
                )
            self.withdraw(name + _TOMBSTONE_COLUMN)

    def split_into_tables(
        self, df: DataFrame, route: Column, tables: Mapping[str, Sequence[str]]
    ) -> None:
        """Replace multiple tables in one pass. ``route`` picks each row's table; ``tables`` maps names to columns."""
        folder = self._write(
            "-".join(tables),
            df.withColumn(_ROUTE_COLUMN, route),
            TableLayout(partition_by=[_ROUTE_COLUMN]),
        )
        partitions = list_names(self._spark, f"{self._location}/{folder}")
        for name, columns in tables.items():
            paths = [
                f"{folder}/{partition}"
                for partition in partitions
                if partition == f"{_ROUTE_COLUMN}={name}"
            ]
            self._record(name, df.select(*columns), PARQUET, paths)

    def write_document(self, name: str, text: str) -> None:
        """Create or replace a small text document, such as a report."""
        self._documents[name] = f"{self._new_folder('documents')}/{name}"
        create_text(self._spark, f"{self._location}/{self._documents[name]}", text)

    def withdraw(self, *names: str) -> None:
        """Unpublish the named tables, documents or notes, ignoring any that do not exist."""
        for entries in (self._tables, self._documents, self.notes):
            for name in names:
                entries.pop(name, None)

    def _paths(self, name: str) -> list[str]:
        return self._tables[name]["paths"] if name in self._tables else []

    def _new_folder(self, name: str) -> str:
        return f"{name}/{_RUN_COLUMN}={self._version}-{uuid.uuid4().hex[:10]}"

    def _write(
        self, name: str, df: DataFrame, layout: TableLayout, row_count: int = 0
    ) -> str:
        folder = self._new_folder(name)
        if layout.sort_by:
            num_partitions = get_sort_partition_count(self._spark, row_count)
            partitioned_df = (
                df.repartitionByRange(num_partitions, *layout.sort_by)
                if num_partitions
                else df.repartitionByRange(*layout.sort_by)
            )
            df = partitioned_df.sortWithinPartitions(*layout.sort_by)
        writer = (
            df.write.partitionBy(*layout.partition_by)
            if layout.partition_by
            else df.write
        )
        writer.save(f"{self._location}/{folder}", layout.format, **layout.options)
        return folder

    def _record(
        self, name: str, df: DataFrame, layout: TableLayout, paths: list[str]
    ) -> None:
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "layout": asdict(layout),
            "paths": paths,
        }


def open_snapshot(spark: SparkSession, location: str) -> Snapshot:
    """Return the latest committed snapshot of a location, or an empty one with version 0 if there is none."""
    location = location.rstrip("/")
    markers = list_names(spark, f"{location}/{_COMMIT_MARKER_DIR}")
    if not markers:
        return Snapshot(spark, location)
    return Snapshot(
        spark,
        location,
        **json.loads(
            read_text(spark, f"{location}/{_COMMIT_MARKER_DIR}/{markers[-1]}")
        ),
    )


@contextmanager
def publish(spark: SparkSession, location: str) -> Iterator[Publication]:
    """Atomically commit everything written in the ``with`` block, unless the block raises.

    Anything that earlier runs published under other names is carried over to the new snapshot.
    """
    publication = Publication(open_snapshot(spark, location))
    yield publication
    snapshot = publication.current
    marker = {
        "version": snapshot.version,
        "tables": snapshot.tables,
        "documents": snapshot.documents,
        "notes": snapshot.notes,
    }
    create_text(
        spark,
        f"{snapshot.location}/{_COMMIT_MARKER_DIR}/{snapshot.version:010d}.json",
        json.dumps(marker, indent=1),
    )


def compact(spark: SparkSession, location: str) -> Snapshot:
    """Compact a location's tables by merging appends and applying tombstones. Query results are unchanged."""
    with publish(spark, location) as publication:
        publication.compact_tables()
    return publication.current
