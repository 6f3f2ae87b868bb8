"""Target tables stored as Parquet parts listed in numbered per-table manifests.

Appending writes a new part folder and then commits a manifest version that adds it; replacing commits a version
holding only the new part. A version is written under a temporary name and renamed into place, so readers see
either the previous version or the next one, and a job stopped midway leaves the previous version readable: a
part folder that no manifest lists is simply never read. Nothing is updated in place, so a job may read a table
and write its next version in the same plan. One job commits to a given target at a time.

Manifests go through Hadoop's FileSystem API, so the root can be any folder the cluster shares (HDFS, an object
store, a shared mount). Tasks lost mid-write are retried by Spark's output committer; only committed parts become
visible.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from omoplift.schemas import DEPENDANTS, TARGET_SCHEMAS
from omoplift.sources.fs import Store
from omoplift.sources.tables import conform

# Folder of a table's manifest versions, named by zero-padded version number.
MANIFESTS = "_manifests"


class Warehouse:
    """A set of target tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas or TARGET_SCHEMAS)
        self.store = Store(spark)
        # Part folders written through this object and not removed since, with their table.
        self._written: dict[str, str] = {}
        self.store.mkdirs(self.root)

    # ------------------------------------------------------------ manifest

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[int]:
        folder = f"{self._table_dir(name)}/{MANIFESTS}"
        return sorted(int(entry[:-5]) for entry, _ in self.store.listing(folder)
                      if entry.endswith(".json") and entry[:-5].isdigit())

    def _manifest(self, name: str) -> dict | None:
        versions = self._versions(name)
        if not versions:
            return None
        path = f"{self._table_dir(name)}/{MANIFESTS}/{versions[-1]:012d}.json"
        return json.loads(self.store.read_text(path))

    def parts(self, name: str) -> list[str] | None:
        """The committed part folders of a table, or None when it was never created."""
        manifest = self._manifest(name)
        return None if manifest is None else list(manifest["parts"])

    def tokens(self, name: str) -> set[str]:
        """Tokens of the idempotent appends committed to a table (see `append_once`)."""
        manifest = self._manifest(name) or {}
        return set(manifest.get("tokens", []))

    def _commit(self, name: str, parts: list[str], tokens: set[str] | None = None) -> None:
        folder = f"{self._table_dir(name)}/{MANIFESTS}"
        self.store.mkdirs(folder)
        versions = self._versions(name)
        version = versions[-1] + 1 if versions else 1
        body = {"parts": parts, "tokens": sorted(tokens if tokens is not None else self.tokens(name))}
        tmp = f"{folder}/.pending-{uuid.uuid4().hex}"
        self.store.create_text(tmp, json.dumps(body))
        if not self.store.rename(tmp, f"{folder}/{version:012d}.json"):
            self.store.delete(tmp)
            raise RuntimeError(f"table {name}: another job committed version {version} first")

    # ------------------------------------------------------------ reads

    def schema(self, name: str) -> StructType:
        return self.schemas[name]

    def table(self, name: str) -> DataFrame:
        """Current rows of a table; an absent or emptied table reads as an empty frame."""
        schema = self.schemas[name]
        parts = self.parts(name) or []
        if not parts:
            return self.spark.createDataFrame([], schema)
        return conform(self.spark.read.schema(schema).parquet(*parts), schema)

    def row_count(self, name: str) -> int:
        return self.table(name).count()

    # ------------------------------------------------------------ writes

    def _write_part(self, name: str, df: DataFrame) -> str:
        part = f"{self._table_dir(name)}/part-{uuid.uuid4().hex}"
        self._written[part] = name
        conform(df, self.schemas[name]).write.option("compression", "zstd").parquet(part)
        return part

    def remove_replaced_parts(self, sharing: list["Warehouse"] | None = None) -> None:
        """Delete the part folders that this object wrote and that no table lists any more.

        Name in `sharing` every store that took over tables of this one; parts they still list stay. Frames returned
        by loads read the parts they wrote, so call this when none of a replaced version is in use.
        """
        listed = {part for store in [self, *(sharing or [])] for name in store.schemas for part in store.parts(name) or []}
        for part in [p for p in self._written if p not in listed]:
            self.store.delete_folder(part)
            del self._written[part]

    def share_from(self, other: "Warehouse", names: list[str] | None = None) -> None:
        """Start tables from another store's current versions. Parts are never changed, so they can be shared."""
        for name in names or list(self.schemas):
            parts = other.parts(name)
            if parts is not None:
                self._commit(name, parts)

    def attach(self, name: str, path: str) -> None:
        """Make existing Parquet data the first version of a table, without copying it (preloaded terminology)."""
        if self.parts(name) is None:
            self._commit(name, [path])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows; returns the rows written, read back from storage."""
        part = self._write_part(name, df)
        self._commit(name, (self.parts(name) or []) + [part])
        return self._read_part(name, part)

    def append_once(self, name: str, df: DataFrame, token: str) -> bool:
        """Append unless an append with the same token was already committed; True when rows were appended.

        Streaming sinks use the micro-batch id as token, so a batch replayed after a restart is not written twice.
        """
        if token in self.tokens(name):
            return False
        part = self._write_part(name, df)
        self._commit(name, (self.parts(name) or []) + [part], self.tokens(name) | {token})
        return True

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's rows; returns them, read back from storage."""
        part = self._write_part(name, df)
        self._commit(name, [part])
        return self._read_part(name, part)

    def empty(self, name: str) -> None:
        self._commit(name, [])

    def reload(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table and empty the tables that depend on it.

        The new rows are written first and become the table last, so a run stopped in between never leaves dependants
        that point at rows of another version.
        """
        part = self._write_part(name, df)
        for dependant in DEPENDANTS.get(name, []):
            self.empty(dependant)
        self._commit(name, [part])
        return self._read_part(name, part)

    def _read_part(self, name: str, part: str) -> DataFrame:
        schema = self.schemas[name]
        return conform(self.spark.read.schema(schema).parquet(part), schema)

    def row_counts(self, names: list[str] | None = None) -> DataFrame:
        """One row per table with its current row count."""
        names = names or list(self.schemas)
        rows = [(name, self.row_count(name)) for name in names]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")
