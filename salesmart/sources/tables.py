"""Write-audit-publish for plain Parquet.

Spark stages new rows in a separate folder, where they can be validated. Publishing then adds a
small manifest that lists the folders making up the table. Readers see either the old manifest or
the new one, never a partially written table, and no file is ever modified or deleted:

    <table>/data/write_id=<id>/[<partition column>=<value>/]part-*.parquet
    <table>/versions/<number>.json
"""

import json
import logging
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from salesmart.schemas import INTEGER, TEXT
from salesmart.sources.files import Folder

_log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Another job published a new version of the table after this job read it."""


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: an integer partition column and a clustering order.

    With `many_partitions`, unclustered rows are also shuffled, to avoid each task writing a small
    file to every partition. The partition column is exposed in SQL only if `public` is set.
    """

    partition_column: str | None = None
    partition_value: Callable[[], Column] | None = None
    cluster_by: tuple[str, ...] = ()
    many_partitions: bool = False
    public: bool = False

    @property
    def partition_by(self) -> list[str]:
        return [self.partition_column] if self.partition_column else []

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Add the partition column, then repartition and sort `rows` for writing."""
        if self.partition_column:
            rows = rows.withColumn(self.partition_column, self.partition_value())
        if not self.cluster_by:
            return (
                rows.hint("rebalance", self.partition_column)
                if self.many_partitions
                else rows
            )
        # Range partitioning gives each file a narrow key range and splits large partitions across
        # tasks. The input partition ID is the last range key, so even a single skewed key is split.
        sort_columns = [*self.partition_by, *self.cluster_by]
        return (
            rows.withColumn("_source", F.spark_partition_id())
            .repartitionByRange(*sort_columns, "_source")
            .drop("_source")
            .sortWithinPartitions(*sort_columns)
        )

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of `rows`, collecting only one per partition."""
        return {
            row[0] for row in rows.select(self.partition_value()).distinct().collect()
        }


@dataclass(frozen=True)
class Version:
    """A published table snapshot. `marks` record progress, such as the last load or micro-batch."""

    number: int = 0
    schema: StructType | None = None
    folders: Sequence[str] = ()
    marks: dict = field(default_factory=dict)


def _version_file_path(number: int) -> str:
    return f"versions/{number:010d}.json"


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


class Table:
    """A versioned, single-writer Parquet table. `schema` defaults to that of the written data."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        layout: Layout = Layout(),
        on_publish: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.layout = layout
        self._folder = Folder(spark, path)
        self.name = self._folder.uri.rpartition("/")[2]
        self.data_uri = f"{self._folder.uri}/data"
        self._declared = schema
        self._on_publish = on_publish
        self._seen = Version(schema=schema)
        self._last_scan: tuple[list[str], DataFrame | None] = [], None

    def current(self) -> Version:
        """Return the latest version published by any writer."""
        latest = self._seen
        number = latest.number
        if not number:
            manifest_names = [
                name
                for name in self._folder.names_in("versions")
                if name.endswith(".json")
            ]
            number = max(
                (int(name.removesuffix(".json")) for name in manifest_names), default=0
            )
        while self._folder.has(_version_file_path(number + 1)):
            number += 1
        if number != latest.number:
            latest = self._seen = self.version(number)
        return latest

    def version(self, number: int) -> Version:
        """Load a version by number. Version 0 is the empty state before the first publish."""
        if not number:
            return Version(schema=self._declared)
        manifest = json.loads(self._folder.read_text(_version_file_path(number)))
        schema = StructType.fromJson(manifest["schema"])
        return Version(number, schema, manifest["folders"], manifest["marks"])

    def exists(self) -> bool:
        return self.current().number > 0

    def mark(self, name: str):
        """Return the progress marker last published under `name`, or None."""
        return self.current().marks.get(name)

    def partitions(self) -> Counter[int]:
        """Return the number of writes that make up each published partition."""
        return Counter(map(_parse_partition_value, self.current().folders))

    def scan(
        self, partitions: Collection[int] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a snapshot, including the partition column. Later publishes do not affect it."""
        version = version or self.current()
        if version.schema is None:
            raise FileNotFoundError(
                f"no table has been published at {self._folder.uri}"
            )
        folders = version.folders
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        return self._scan(version.schema, folders)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Like `scan`, but return only the declared columns."""
        return self.scan(partitions).drop(*self.layout.partition_by)

    def folders_with(
        self, partitions: Collection[int], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Return the folders that contain rows selected by `filter_fn`.

        `partitions` must be those known to contain a match, so only the ones that span multiple
        writes need to be scanned.
        """
        version = self.current()
        write_counts = self.partitions()
        folders = [
            folder
            for folder in version.folders
            if _parse_partition_value(folder) in partitions
        ]
        folders_to_scan = [
            folder
            for folder in folders
            if write_counts[_parse_partition_value(folder)] > 1
        ]
        if not folders_to_scan:
            return folders
        partition_column = self.layout.partition_column
        matched_df = filter_fn(
            self._scan_writes(version.schema, folders_to_scan)
        ).select("write_id", partition_column)
        matched_folders = {
            f"write_id={write_id}/{partition_column}={value}"
            for write_id, value in matched_df.distinct().collect()
        }
        return [
            folder
            for folder in folders
            if folder in matched_folders or folder not in folders_to_scan
        ]

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Like `read`, but limited to the given published folders."""
        return self._scan(self.current().schema, folders).drop(
            *self.layout.partition_by
        )

    def stage(self, rows: DataFrame) -> "Draft":
        """Write `rows` as a draft that is not visible to readers until it is published."""
        schema = self._declared or rows.schema
        rows = rows.select(schema.names)
        if rows.schema.simpleString() != schema.simpleString():
            raise TypeError(
                f"expected {schema.simpleString()}, got {rows.schema.simpleString()}"
            )
        base_version = self.current()
        write_folder = f"write_id=w{uuid.uuid4().hex[:16]}"
        self.layout.arrange(rows).write.parquet(
            f"{self.data_uri}/{write_folder}", partitionBy=self.layout.partition_by
        )
        return Draft(self, base_version, schema, self._folders_of(write_folder))

    def replace(self, rows: DataFrame, **marks) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self.stage(rows).replace_table(**marks)

    def append(self, rows: DataFrame, **marks) -> None:
        """Append `rows` without reading or rewriting existing data."""
        self.stage(rows).append(**marks)

    def compact(
        self,
        combine_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        max_writes: int = 24,
    ) -> None:
        """Compact each partition that spans more than `max_writes` writes into a single write.

        This limits small files from repeated appends. `combine_fn` can aggregate the rewritten rows.
        """
        base_version = self.current()
        folders_by_partition = defaultdict(list)
        folders_to_compact = []
        for folder in base_version.folders:
            folders_by_partition[folder.partition("/")[2]].append(folder)
        for folders in folders_by_partition.values():
            if len(folders) > max_writes:
                folders_to_compact += folders
        if folders_to_compact:
            rows = combine_fn(self._scan(base_version.schema, folders_to_compact))
            if not (self.layout.cluster_by or self.layout.many_partitions):
                rows = rows.hint("rebalance", *self.layout.partition_by)
            draft = Draft(
                self, base_version, base_version.schema, self.stage(rows).folders
            )
            draft.replace_folders(set(folders_to_compact))

    def clear(self) -> None:
        """Publish an empty version with the declared schema and no progress markers."""
        latest = self.current()
        self._publish(Version(latest.number + 1, self._declared or latest.schema))

    def create_if_missing(self) -> None:
        if not self.exists():
            self.clear()

    def unused_folders(self) -> list[str]:
        """List superseded or unpublished data folders for a retention job to delete."""
        active_folders = set(self.current().folders)
        return [
            f"{self.data_uri}/{folder}"
            for write_folder in self._folder.names_in("data")
            for folder in self._folders_of(write_folder) or [write_folder]
            if folder not in active_folders
        ]

    def _folders_of(self, write_folder: str) -> list[str]:
        if not self.layout.partition_column:
            return [write_folder]
        return [
            f"{write_folder}/{name}"
            for name in self._folder.names_in(f"data/{write_folder}")
            if "=" in name
        ]

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self._scan_writes(schema, folders).drop("write_id")

    def _scan_writes(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        partition_columns = [
            StructField(name, INTEGER) for name in self.layout.partition_by
        ]
        columns = [*schema, *partition_columns, StructField("write_id", TEXT)]
        if not folders:
            null_columns = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in columns
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        paths = [f"{self.data_uri}/{folder}" for folder in folders]
        # Data folders are immutable, so the previous file listing can be reused.
        cached_paths, df = self._last_scan
        if cached_paths != paths:
            reader = self.spark.read.schema(StructType(columns))
            df = reader.option("basePath", self.data_uri).parquet(*paths)
            self._last_scan = paths, df
        return df

    def _publish(self, version: Version) -> None:
        manifest = {
            "schema": version.schema.jsonValue(),
            "folders": list(version.folders),
            "marks": version.marks,
        }
        try:
            self._folder.write_new(
                _version_file_path(version.number), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self._folder.uri} changed during the write"
            ) from error
        self._seen = version
        _log.info("published version %d of %s", version.number, self._folder.uri)
        self._on_publish()


@dataclass(frozen=True)
class Draft:
    """A staged, unpublished write. `marks` are published atomically with its data."""

    table: Table
    base: Version
    schema: StructType
    folders: Sequence[str]

    def read(self) -> DataFrame:
        """Read back the staged rows for validation before publishing."""
        return self.table._scan(self.schema, self.folders).select(self.schema.names)

    def replace_table(self, **marks) -> None:
        """Publish the draft, overwriting the entire table."""
        self._publish_beside([], marks)

    def append(self, **marks) -> None:
        """Publish the draft, appending to the existing data."""
        self._publish_beside(self.base.folders, marks)

    def replace_partitions(
        self, partitions: Collection[int] | None = None, **marks
    ) -> None:
        """Overwrite `partitions` (by default, those in the draft) and append any other rows."""
        if partitions is None:
            partitions = set(map(_parse_partition_value, self.folders))
        retained_folders = [
            folder
            for folder in self.base.folders
            if _parse_partition_value(folder) not in partitions
        ]
        self._publish_beside(retained_folders, marks)

    def replace_folders(self, folders: Collection[str], **marks) -> None:
        """Publish the draft, replacing the given folders."""
        retained_folders = [
            folder for folder in self.base.folders if folder not in folders
        ]
        self._publish_beside(retained_folders, marks)

    def _publish_beside(self, retained_folders: Sequence[str], marks: dict) -> None:
        folders = [*retained_folders, *self.folders]
        self.table._publish(
            Version(
                self.base.number + 1, self.schema, folders, {**self.base.marks, **marks}
            )
        )
