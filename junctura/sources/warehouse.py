"""Transactional result tables that jobs can overwrite and update while others read them.

Data is only ever written to new folders. A commit then adds a small manifest listing the folders of each table, so
multi-table updates are atomic and a failed job leaves the previous state readable. A merge writes only the changed
rows. Only one application may write to a warehouse at a time.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from junctura.functions.sql import to_ddl
from junctura.operators.sieve import bloom_filter_join
from junctura.session import run_concurrently
from junctura.sources.files import HadoopFileSystem, ManagedFolder
from junctura.sources.parquet import read_lots, write_bucketed, write_table
from junctura.sources.scratch import resolve_output_folder

# Merge-on-read: readers apply each pending merge with an anti join. Beyond this limit, the table is compacted.
MAX_PENDING_MERGES = 4
# Number of appended folders in the same tier that are compacted into one.
FOLDERS_PER_MERGE = 4


class Warehouse:
    """The tables at a location, as of the latest commit found on opening or since made through this instance."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = resolve_output_folder(spark, location)
        self.files = HadoopFileSystem(spark, self.location)
        self._lock = threading.Lock()
        self._last_used: dict[ManagedFolder, int] = {}
        commits = [
            name
            for name in self.files.names(f"{self.location}/_commits")
            if name.endswith(".json")
        ]
        self._version = int(commits[-1].removesuffix(".json")) if commits else 0
        self._tables = (
            json.loads(self.files.read_text(self._commit_path(self._version)))
            if commits
            else {}
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/_commits/{version:010d}.json"

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def notes(self, name: str) -> dict[str, Any]:
        """Return the metadata recorded by a table's last writer, or an empty dict if the table does not exist."""
        return self._tables.get(name, {}).get("notes", {})

    def version(self, name: str) -> int:
        """Return the version of the commit that last modified a table."""
        return self._tables[name]["version"]

    def folder(self, name: str) -> str:
        """Return the folder from the table's last full write."""
        return f"{self.location}/{self._tables[name]['folders'][0]}"

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"{self.location} has no table {name}")
        entry = self._tables[name]
        df = self.spark.read.schema(entry["schema"]).parquet(
            *(f"{self.location}/{f}" for f in entry["folders"])
        )
        # Combine consecutive merges on the same key first, so that the large base table is joined once per group.
        for merge_key, merges in groupby(entry["merges"], itemgetter(1)):
            reader = self.spark.read.schema(f"{entry['schema']}, _stale boolean")
            delta_dfs = [
                reader.parquet(f"{self.location}/{folder}") for folder, _ in merges
            ]
            stale_key_dfs = [
                delta_df.filter("_stale").select(*merge_key) for delta_df in delta_dfs
            ]
            upserts_df = delta_dfs[0].filter("NOT _stale")
            for delta_df, keys_df in zip(delta_dfs[1:], stale_key_dfs[1:]):
                upserts_df = upserts_df.join(
                    keys_df, merge_key, "left_anti"
                ).unionByName(delta_df.filter("NOT _stale"))
            df = _upsert_by_key(df, reduce(DataFrame.union, stale_key_dfs), upserts_df)
        return df

    def read_lots(self, name: str) -> DataFrame:
        """Like ``read``, but preserve bucketing if the table is unchanged since ``replace_lots``."""
        entry = self._tables.get(name, {})
        if "n_buckets" not in entry or entry["merges"] or entry.get("appends"):
            return self.read(name)
        return read_lots(
            self.spark, self.folder(name), entry["schema"], entry["n_buckets"]
        )

    def _in_use(self) -> set[str]:
        folders = (
            entry["folders"] + [folder for folder, _ in entry["merges"]]
            for entry in self._tables.values()
        )
        return {f"{self.location}/{folder}" for folder in chain.from_iterable(folders)}

    def superseded(self) -> list[str]:
        """List folders the current commit does not reference, for a retention policy to expire once they have no readers."""
        table_roots = [f"{self.location}/{name}" for name in self.names()]
        all_folders = {
            f"{root}/{child}"
            for root in table_roots
            for child in self.files.names(root)
        }
        return sorted(all_folders - self._in_use())

    def expire_own(self, retention_commits: int) -> None:
        """Delete folders written by this instance that have been unreferenced for more than ``retention_commits`` commits."""
        with self._lock:
            for folder in [
                f
                for f, version in self._last_used.items()
                if version < self._version - retention_commits
            ]:
                folder.remove()
                del self._last_used[folder]

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[Transaction]:
        """Commit all writes in the block atomically, or roll them back if it raises."""
        txn = Transaction(self, notes)
        try:
            yield txn
        except Exception:
            txn.discard()
            raise
        with self._lock:
            version = self._version + 1
            manifest = self._tables | {
                name: {**entry, "version": version}
                for name, entry in txn.tables.items()
            }
            self.files.create_text(
                self._commit_path(version), json.dumps(manifest, indent=1)
            )
            self._tables, self._version = manifest, version
            referenced_paths = self._in_use()
            self._last_used |= {
                folder: version
                for folder in (*self._last_used, *txn.made)
                if folder.path in referenced_paths
            }

    def declare(self, name: str, schema: str) -> None:
        """Create an empty table if it does not exist, so that it can be read before the first write."""
        if name not in self:
            with self.commit() as txn:
                txn.tables[name] = {
                    "folders": [],
                    "merges": [],
                    "notes": {},
                    "schema": schema,
                }

    def replace(self, name: str, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite a table and read it back. ``df`` may be derived from the table being overwritten."""
        with self.commit(**notes) as txn:
            txn.replace(name, df)
        return self.read(name)


class Transaction:
    """The writes staged for one commit, at most one per table."""

    def __init__(self, warehouse: Warehouse, notes: dict[str, Any]) -> None:
        self._warehouse = warehouse
        self.made: list[ManagedFolder] = []
        self.notes = notes
        self.tables: dict[str, dict] = {}

    def _new_folder(self, name: str) -> tuple[str, str]:
        folder = self._warehouse.files.new_folder(f"{self._warehouse.location}/{name}")
        self.made.append(folder)
        return folder.path, f"{name}/{folder.name}"

    def replace_folder(self, name: str) -> str:
        """Return a new folder that replaces ``name`` on commit. The caller may write files of any format to it."""
        path, relative_path = self._new_folder(name)
        self.tables[name] = {
            "folders": [relative_path],
            "merges": [],
            "notes": self.notes,
        }
        return path

    def replace(self, name: str, df: DataFrame) -> None:
        write_table(df, self.replace_folder(name))
        self.tables[name]["schema"] = to_ddl(dict(df.dtypes))

    def replace_lots(self, name: str, df: DataFrame, expected_rows: int) -> None:
        """Like ``replace``, but bucket the table with ``write_bucketed``."""
        n_buckets = write_bucketed(df, self.replace_folder(name), expected_rows)
        self.tables[name] |= {"schema": to_ddl(dict(df.dtypes)), "n_buckets": n_buckets}

    def replace_all(self, **tables: DataFrame) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self._warehouse.spark,
            *(partial(self.replace, name, df) for name, df in tables.items()),
        )

    def _stored_like(self, name: str, df: DataFrame) -> dict | None:
        """Return a table's manifest entry if it has data. ``df`` must match its columns, or they would read back as NULL."""
        entry = self._warehouse._tables.get(name)
        if not (entry and entry["folders"]):
            return None
        if mismatched_columns := set(StructType.fromDDL(entry["schema"]).names) ^ set(
            df.columns
        ):
            raise ValueError(
                f"the new rows and the stored {name} differ in the columns {sorted(mismatched_columns)}"
            )
        return entry

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed.

        Tiered compaction merges the newest folders whenever a tier fills up, so both the folder count and write
        amplification grow only logarithmically with the number of appends.
        """
        entry = self._stored_like(name, df)
        if not entry:
            self.replace(name, df)
        elif entry["merges"]:
            self.replace(name, self._warehouse.read(name).unionByName(df))
        else:
            folders = list(entry["folders"])
            n_appends = entry.get("appends", 1) + 1
            n_tier_writes = n_appends
            reader = self._warehouse.spark.read.schema(entry["schema"])
            while n_tier_writes % FOLDERS_PER_MERGE == 0:
                paths_to_compact = [
                    f"{self._warehouse.location}/{folders.pop()}"
                    for _ in range(FOLDERS_PER_MERGE - 1)
                ]
                df = df.unionByName(reader.parquet(*paths_to_compact))
                n_tier_writes = n_tier_writes // FOLDERS_PER_MERGE
            path, relative_path = self._new_folder(name)
            write_table(df, path)
            self.tables[name] = {
                **entry,
                "folders": [*folders, relative_path],
                "appends": n_appends,
                "notes": self.notes,
            }

    def merge(self, name: str, stale_keys: DataFrame, df: DataFrame) -> None:
        """Delete the existing rows that match ``stale_keys`` and insert ``df``, creating the table if needed."""
        entry = self._stored_like(name, df)
        if not entry:
            self.replace(name, df)
        elif len(entry["merges"]) >= MAX_PENDING_MERGES:
            self.replace(
                name, _upsert_by_key(self._warehouse.read(name), stale_keys, df)
            )
        else:
            path, relative_path = self._new_folder(name)
            tombstones_df = stale_keys.selectExpr("*", "true AS _stale")
            delta_df = df.selectExpr("*", "false AS _stale").unionByName(
                tombstones_df, allowMissingColumns=True
            )
            write_table(delta_df, path)
            merges = [*entry["merges"], [relative_path, stale_keys.columns]]
            self.tables[name] = {**entry, "merges": merges, "notes": self.notes}

    def merge_all(self, stale_keys: DataFrame, **tables: DataFrame) -> None:
        """Merge concurrently into several tables that share a merge key."""
        merges = [
            partial(self.merge, name, stale_keys, df) for name, df in tables.items()
        ]
        run_concurrently(self._warehouse.spark, *merges)

    def discard(self) -> None:
        for folder in self.made:
            folder.remove()


def publish_table(df: DataFrame, output: str | None, name: str) -> DataFrame:
    """Overwrite a table at an output location and read it back."""
    return Warehouse(df.sparkSession, output).replace(name, df)


def _upsert_by_key(
    target_df: DataFrame, stale_keys: DataFrame, upserts_df: DataFrame
) -> DataFrame:
    unchanged_df = bloom_filter_join(
        target_df, stale_keys, stale_keys.columns, "left_anti"
    )
    return unchanged_df.select(*target_df.columns).union(
        upserts_df.select(*target_df.columns)
    )
