"""Named Parquet tables under one root directory, updated using write-audit-publish.

Overwriting a Parquet directory destroys the old data before the new data is validated. Instead,
every write goes to a new directory, and a small JSON manifest lists the directories of each table.
Writing the next manifest commits any number of tables atomically; a job that fails or is stopped
before then leaves no changes visible to readers. Files are never deleted, since readers may still
be scanning an earlier snapshot.
"""

import hashlib
import json
import threading
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from balcao.operators.joins import clear_hot_key_metadata
from balcao.session import default_setting
from balcao.sources.folder import Folder
from balcao.sources.partitions import Dates
from balcao.sources.scratch import HIGH_COMPRESSION_CODEC, new_scratch_dir

_POINTERS = "_published"
_PUBLISH_LOCK = threading.Lock()
_SCAN_CACHE_SIZE = 64

# By default, Spark uses one listing task per date partition but writes all small ones in one task.
_LISTING_TASKS = ("spark.sql.sources.parallelPartitionDiscovery.parallelism", "16")
_MIN_BYTES_PER_TASK = ("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")


class MissingTableError(LookupError):
    """Raised when a table has not been published."""


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry. `notes` holds metadata saved by its writers for later runs."""

    schema: dict
    partitioned_by: str | None
    folders: list[str]
    notes: dict


class Snapshot:
    """A point-in-time view of the tables, isolated from later commits."""

    def __init__(self, warehouse: "Warehouse", tables: Mapping[str, StoredTable]):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.tables = dict(tables)

    def entry(self, name: str) -> StoredTable:
        """Return a table's manifest entry, or raise `MissingTableError`."""
        if name not in self.tables:
            raise MissingTableError(f"No table {name} in {self.warehouse.root.uri}")
        return self.tables[name]

    def schema(self, name: str) -> StructType:
        """Return a table's schema, including column comments."""
        return StructType.fromJson(self.entry(name).schema)

    def location(self, name: str) -> str:
        """Return the URI of a table's base directory."""
        return self.warehouse.root.uri_of(name.replace(".", "/"))

    def read(self, name: str) -> DataFrame:
        """Scan a table such as `silver.sales`. Spark finds and prunes its partitions."""
        table = self.entry(name)
        return self.warehouse.scan(
            self.location(name),
            tuple(table.folders),
            self.schema(name),
            table.partitioned_by,
        )

    def read_or_empty(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read a table or, if it is missing, return an empty DataFrame like `template_df`."""
        return self.read(name) if name in self.tables else template_df.limit(0)

    def is_current(self, name: str) -> bool:
        """Return whether a table exists and its recorded source versions are still current."""
        source_versions = (
            self.tables[name].notes.get("sources") if name in self.tables else None
        )
        return bool(source_versions) and source_versions == self._versions(
            source_versions
        )

    def _versions(self, names: Collection[str]) -> dict[str, str]:
        listings = {name: " ".join(self.entry(name).folders) for name in names}
        return {
            name: hashlib.sha256(text.encode()).hexdigest()
            for name, text in listings.items()
        }


class Release(Snapshot):
    """A multi-table transaction whose changes are committed atomically by `publish`.

    As a context manager, a release is published if its block exits without an exception. Reads
    include its own uncommitted changes; `base` is the snapshot it started from. Different tables
    may be written from different threads.
    """

    def __init__(self, base: Snapshot, notes: Mapping):
        super().__init__(base.warehouse, base.tables)
        self.base = base
        self.notes = dict(notes)

    def __enter__(self) -> "Release":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.publish()

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_col: str | None = None,
        observe_args: Sequence[Observation | Column] = (),
        prepartitioned: bool = False,
    ) -> None:
        """Create or overwrite a table. `observe_args` is passed to `DataFrame.observe`.

        Rows are rebalanced by date unless `prepartitioned`, i.e. each date is already in few tasks.
        """
        df = clear_hot_key_metadata(df)
        folders = self._write_files(
            name, df, partition_col, prepartitioned, observe_args
        )
        schema = df.schema.toNullable().jsonValue()
        self.tables[name] = StoredTable(schema, partition_col, folders, self.notes)

    def append(
        self, name: str, df: DataFrame, partition_col: str | None = None
    ) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self._add(name, df, partition_col, lambda folder: False)

    def replace_dates(
        self, name: str, df: DataFrame, dates: Dates, prepartitioned: bool = False
    ) -> None:
        """Drop the given date partitions and append `df`. Other partitions keep their files."""
        self._add(name, df, dates.column, dates.cover, prepartitioned)

    def note(self, name: str, **notes: object) -> None:
        """Merge the release's metadata and `notes` into a table's entry, even without a write."""
        table = self.tables[name]
        self.tables[name] = replace(table, notes=table.notes | self.notes | notes)

    def note_sources(self, name: str, sources: Collection[str]) -> None:
        """Record the current versions of a table's source tables. See `is_current`."""
        self.note(name, sources=self._versions(sources))

    def publish(self) -> None:
        """Commit all changes atomically."""
        base_tables = self.base.tables
        changed = {
            name: new
            for name, new in self.tables.items()
            if new != base_tables.get(name)
        }
        if changed:
            self.warehouse.switch(changed)

    def _add(
        self,
        name: str,
        df: DataFrame,
        partition_col: str | None,
        should_drop: Callable[[str], bool],
        prepartitioned: bool = False,
    ) -> None:
        if name not in self.tables:
            self.write(name, df, partition_col, (), prepartitioned)
            return
        table = self.tables[name]
        if table.partitioned_by != partition_col:
            raise ValueError(f"{name} is partitioned by {table.partitioned_by}")
        retained = [folder for folder in table.folders if not should_drop(folder)]
        df = clear_hot_key_metadata(df).to(self.schema(name))
        added = self._write_files(name, df, partition_col, prepartitioned)
        self.tables[name] = replace(
            table, folders=retained + added, notes=table.notes | self.notes
        )

    def _write_files(
        self,
        name: str,
        df: DataFrame,
        partition_col: str | None,
        prepartitioned: bool,
        observe_args: Sequence = (),
    ) -> list[str]:
        # Use a Hive-style partition name so Spark reads multiple write directories as one table.
        table_dir = Folder(self.spark, self.location(name))
        write_dir = f"write=w{uuid.uuid4().hex}"
        if partition_col and not prepartitioned:
            # Rebalance to write few files per date and split skewed dates across tasks.
            df = df.hint("rebalance", partition_col)
        if observe_args:
            df = df.observe(*observe_args)
        target = table_dir.uri_of(write_dir)
        file_format = self.warehouse.file_format
        options = (
            {"compression": HIGH_COMPRESSION_CODEC} if file_format == "parquet" else {}
        )
        if not partition_col:
            df.write.save(target, file_format, **options)
            return [write_dir]
        with default_setting(self.spark, *_MIN_BYTES_PER_TASK):
            df.write.save(target, file_format, partitionBy=partition_col, **options)
        return [f"{write_dir}/{partition}" for partition in table_dir.names(write_dir)]


class Warehouse:
    """A namespace of tables, named `layer.table`, on any file system.

    Jobs in one application may publish different tables concurrently; separate applications should
    not. `on_publish` is called with each new snapshot and the names of the changed tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        on_publish: Callable[[Snapshot, Collection[str]], object] | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.file_format = file_format
        self._on_publish = on_publish
        # Written directories are immutable, so snapshots can share cached file listings.
        self.scan = lru_cache(_SCAN_CACHE_SIZE)(self._scan)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_dir(spark, "warehouse"))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the published tables for consistent reads."""
        return Snapshot(self, self._latest_pointer()[1])

    def read(self, name: str) -> DataFrame:
        """Scan the published version of a table such as `gold.sales_by_time`."""
        return self.snapshot().read(name)

    def begin(self, notes: Mapping | None = None) -> Release:
        """Begin a transaction. `notes` is stored as metadata on every table that it changes."""
        return Release(self.snapshot(), notes or {})

    def switch(self, changed_tables: Mapping[str, StoredTable]) -> None:
        """Commit new versions of the given tables by writing the next manifest."""
        with _PUBLISH_LOCK:
            version, tables = self._latest_pointer()
            tables |= changed_tables
            # Nest manifests 1,000 per directory to bound the listing size when finding the latest.
            path = f"{version + 1:011,}".replace(",", "/")
            manifest = {name: asdict(table) for name, table in tables.items()}
            self.root.create_text(f"{_POINTERS}/{path}", json.dumps(manifest))
            if self._on_publish:
                self._on_publish(Snapshot(self, tables), changed_tables.keys())

    def _scan(
        self,
        location: str,
        folders: Sequence[str],
        schema: StructType,
        partition_col: str | None,
    ) -> DataFrame:
        paths = [f"{location}/{folder}" for folder in folders]
        options = {"basePath": location} if paths and partition_col else {}
        with default_setting(self.spark, *_LISTING_TASKS):
            df = self.spark.read.load(paths, self.file_format, schema, **options)
        if not partition_col:
            return df
        return df.select(
            *(col(c.name).alias(c.name, metadata=c.metadata) for c in schema)
        )

    def _latest_pointer(self) -> tuple[int, dict[str, StoredTable]]:
        path = self.root.last_file(_POINTERS)
        if path is None:
            return 0, {}
        manifest = json.loads(self.root.read_text(path))
        version = int(path.removeprefix(_POINTERS).replace("/", ""))
        return version, {name: StoredTable(**entry) for name, entry in manifest.items()}
