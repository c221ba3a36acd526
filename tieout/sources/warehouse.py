"""Write-audit-publish (WAP) storage with atomic commits across tables.

A job writes to new folders, ``data/<name>/write_id=<id>[/batch_id=<cycle>]``, and can validate the
staged data. It then publishes by creating a manifest, ``_releases/<number>.json``, that lists each
output's current folders. Readers use the latest release. Data is never overwritten or deleted, so
a job can fail at any point and be safely rerun. Only one writer at a time is supported.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from hashlib import sha256
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tieout.model import CYCLE_COLUMN
from tieout.operators.skew import join_lookup
from tieout.runtime.files import Folder, parquet_writer, read_parquet
from tieout.runtime.scratch import materialize, resolve_output_folder

DATA_DIR = "data"
RELEASES_DIR = "_releases"
WRITE_ID = "write_id"
# Compaction threshold: the maximum number of folders per cycle partition or unpartitioned table.
MAX_FOLDERS = 12


class MissingTableError(LookupError):
    """Raised when a table has not been published."""


def _release_file(release_number: int) -> str:
    return f"{RELEASES_DIR}/{release_number:010d}.json"


def _parse_cycle_partition(folder: str) -> str | None:
    _, is_partition, cycle = folder.partition(f"/{CYCLE_COLUMN}=")
    return unquote(cycle.partition("/")[0]) if is_partition else None


class Release:
    """A snapshot of the warehouse's tables. ``marks`` tracks which input has already been processed."""

    def __init__(self, warehouse: "Warehouse", number: int, tables: dict, marks: dict):
        self.warehouse = warehouse
        self.number = number
        self.tables = tables
        self.marks = marks

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def cycles(self, name: str) -> set[str]:
        """Return the partition values of a table partitioned by cycle."""
        return {_parse_cycle_partition(folder) for folder in self.folders(name)} - {
            None
        }

    def read(
        self,
        name: str,
        cycles: Collection[str] | None = None,
        with_write_id: bool = False,
    ) -> DataFrame:
        """Read a table, optionally pruned to the ``cycles`` partitions. Pruned partitions are never listed."""
        return self._read(name, self.locations(name, cycles), with_write_id)

    def locations(self, name: str, cycles: Collection[str] | None = None) -> list[str]:
        """Return the full paths of an output's folders, for tools that read the files directly."""
        base_path = self._base(name)
        return [
            f"{base_path}/{folder}"
            for folder in self.folders(name)
            if cycles is None or _parse_cycle_partition(folder) in cycles
        ]

    def version(self, names: Sequence[str]) -> str:
        """Return a hash that changes whenever any of the named outputs changes."""
        return sha256(
            json.dumps([sorted(self.folders(name)) for name in names]).encode()
        ).hexdigest()

    def folders(self, name: str) -> list[str]:
        return self.tables[name]["folders"] if name in self else []

    def _read(
        self, name: str, paths: Sequence[str], with_write_id: bool = False
    ) -> DataFrame:
        spark = self.warehouse.spark
        schema = StructType.fromJson(self.tables[name]["schema"])
        if with_write_id:
            schema.add(WRITE_ID, "string")
        if not paths:
            return spark.range(0).select(
                *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        return read_parquet(spark, schema, *paths, basePath=self._base(name))

    def _base(self, name: str) -> str:
        if name not in self:
            raise MissingTableError(
                f"{self.warehouse.root.path} has no published {name}"
            )
        return f"{self.warehouse.root.path}/{DATA_DIR}/{name}"


@dataclass(frozen=True)
class ChangeSet:
    """The scope of an update: affected ``cycles``, those already stored (``revised``), and their changed ``keys``.

    Most rows in an extract belong to a new cycle and need no join; only late-arriving keys are looked up.
    """

    cycles: list[str]
    revised: list[str]
    keys: DataFrame | None

    def select_from(self, history_df: DataFrame) -> DataFrame:
        """Return all rows for the changed keys, scanning only the affected cycle partitions."""
        new_cycles_df = history_df.filter(
            col(CYCLE_COLUMN).isin(
                [cycle for cycle in self.cycles if cycle not in self.revised]
            )
        )
        return (
            new_cycles_df.unionByName(self.in_revised(history_df, "semi"))
            if self.revised
            else new_cycles_df
        )

    def in_revised(self, df: DataFrame, how: str) -> DataFrame:
        """Return the rows in revised cycles whose keys are changed (``semi``) or unchanged (``anti``)."""
        return join_lookup(
            df.filter(col(CYCLE_COLUMN).isin(self.revised)),
            self.keys,
            self.keys.columns,
            how,
        )


class Draft(Release):
    """The next, uncommitted release. Until published, its changes are visible only through its own :meth:`read`.

    Each table can be written once per draft.
    """

    def __init__(self, base: Release):
        super().__init__(
            base.warehouse, base.number + 1, deepcopy(base.tables), deepcopy(base.marks)
        )
        self.base = base
        self.write_id = f"w{uuid4().hex}"

    def new_folder(self, name: str) -> str:
        """Register a folder that replaces ``name`` and return its path. It can hold any format, such as a model."""
        self.tables[name] = {"folders": [f"{WRITE_ID}={self.write_id}"]}
        return self.locations(name)[0]

    def divide(self, name: str, partitions: Sequence[str]) -> None:
        """Register a :meth:`new_folder` as separately replaceable ``partitions``, each under ``batch_id=<cycle>``."""
        self.tables[name]["folders"] = [
            f"{WRITE_ID}={self.write_id}/{partition}" for partition in partitions
        ]

    def replace(
        self, name: str, df: DataFrame, by_cycle: bool = False, clustered: bool = False
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows read back from storage.

        If ``df`` is already ``clustered`` (few cycles per task), it is partitioned by cycle without a shuffle.
        """
        folders = self._write(name, df, by_cycle, self.write_id, clustered)
        self.tables[name] = {"folders": folders, "schema": df.schema.jsonValue()}
        return self.read(name)

    def append(self, name: str, df: DataFrame, by_cycle: bool = False) -> DataFrame:
        """Append ``df`` to the table and return only the appended rows, read back from storage."""
        existing_folders = self._compacted(name, by_cycle)
        appended_df = self.replace(name, df, by_cycle)
        self.folders(name).extend(existing_folders)
        return appended_df

    def withdraw(self, *names: str) -> None:
        """Remove stale outputs from the manifest."""
        for name in names:
            self.tables.pop(name, None)

    def keep_other_cycles(self, name: str, replaced_cycles: Collection[str]) -> None:
        """Carry over the table's other published partitions after writing only ``replaced_cycles``."""
        retained_folders = [
            folder
            for folder in self.base.folders(name)
            if _parse_cycle_partition(folder) not in replaced_cycles
        ]
        if not all(map(_parse_cycle_partition, retained_folders)):
            raise ValueError(f"{name} is not divided by cycle")
        self.folders(name).extend(retained_folders)

    def changes(
        self,
        incoming_df: DataFrame,
        keys: Sequence[str],
        tables: Sequence[str],
        full_refresh_cycles: Collection[str] = (),
    ) -> ChangeSet:
        """Build the change set for ``tables`` from ``incoming_df`` and ``full_refresh_cycles``.

        ``keys`` must include the cycle column.
        """
        cycles = sorted({*collect_cycles(incoming_df), *full_refresh_cycles})
        existing_cycles = set().union(*map(self.base.cycles, tables))
        revised_cycles = [
            cycle
            for cycle in cycles
            if cycle in existing_cycles and cycle not in full_refresh_cycles
        ]
        late_keys_df = (
            incoming_df.filter(col(CYCLE_COLUMN).isin(revised_cycles))
            .select(*keys)
            .distinct()
        )
        return ChangeSet(
            cycles,
            revised_cycles,
            materialize(late_keys_df) if revised_cycles else None,
        )

    def upsert(
        self, name: str, df: DataFrame, changes: ChangeSet, clustered: bool = False
    ) -> None:
        """Replace the stored rows for the changed keys with ``df``. Unaffected partitions are not rewritten."""
        if changes.revised:
            df = df.unionByName(
                changes.in_revised(self.read(name, changes.revised), "anti")
            )
        self.replace(
            name, df, by_cycle=True, clustered=clustered and not changes.revised
        )
        self.keep_other_cycles(name, changes.cycles)

    def publish(self, only: Collection[str] | None = None) -> None:
        """Atomically commit all changes, or ``only`` the given tables. Fails if a concurrent job published first."""
        manifest = {"tables": self.tables, "marks": self.marks}
        if only is not None:
            tables = {**self.base.tables, **{name: self.tables[name] for name in only}}
            manifest = {"tables": tables, "marks": self.base.marks}
        self.warehouse.root.create_text(
            _release_file(self.number), json.dumps(manifest)
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        by_cycle: bool,
        write_id: str,
        clustered: bool = False,
    ) -> list[str]:
        folder = f"{WRITE_ID}={write_id}"
        writer = parquet_writer(df, [CYCLE_COLUMN] if by_cycle else [], clustered)
        writer.save(f"{self.warehouse.root.path}/{DATA_DIR}/{name}/{folder}")
        if not by_cycle:
            return [folder]
        entries = self.warehouse.root.names(f"{DATA_DIR}/{name}/{folder}")
        return [
            f"{folder}/{entry}" for entry in entries if entry.startswith(CYCLE_COLUMN)
        ]

    def _compacted(self, name: str, by_cycle: bool) -> list[str]:
        """Compact small folders in partitions that have reached ``MAX_FOLDERS`` and return the table's folders.

        To limit write amplification, a folder more than twice the combined size of all smaller ones is skipped.
        """
        folders_by_cycle, small_folders = defaultdict(list), []
        for folder in self.base.folders(name):
            folders_by_cycle[_parse_cycle_partition(folder)].append(folder)
        for cycle_folders in (
            folders
            for folders in folders_by_cycle.values()
            if len(folders) >= MAX_FOLDERS
        ):
            sizes, folders = zip(
                *sorted(
                    (self.warehouse.root.size(f"{DATA_DIR}/{name}/{path}"), path)
                    for path in cycle_folders
                )
            )
            small_folders += folders[
                : next(
                    (n for n in range(2, len(sizes)) if sizes[n] > 2 * sum(sizes[:n])),
                    None,
                )
            ]
        active_folders = [
            folder for folder in self.base.folders(name) if folder not in small_folders
        ]
        if small_folders:
            df = self.base._read(
                name, [f"{self.base._base(name)}/{folder}" for folder in small_folders]
            )
            active_folders += self._write(
                name,
                df if by_cycle else df.hint("rebalance"),
                by_cycle,
                f"{self.write_id}c",
            )
        return active_folders


class Warehouse:
    """A folder of published tables. Defaults to scratch space, for trial runs, when no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = Folder(spark, resolve_output_folder(spark, path))

    def release(self, release_number: int) -> Release:
        """Load a release by number. Release 0 is the empty warehouse."""
        if release_number == 0:
            return Release(self, 0, {}, {})
        return Release(
            self,
            release_number,
            **json.loads(self.root.read_text(_release_file(release_number))),
        )

    def current(self) -> Release:
        return self.release(max(self._numbers(), default=0))

    def draft(self) -> Draft:
        return Draft(self.current())

    @contextmanager
    def publishing(self) -> Iterator[Draft]:
        """Yield a draft and publish it if the block exits without an exception."""
        draft = self.draft()
        yield draft
        draft.publish()

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    def expired_folders(self, keep_releases: int = 2) -> list[str]:
        """List write folders not referenced by the latest releases, for a retention job to delete between runs."""
        referenced_folders = {
            f"{name}/{folder.partition('/')[0]}"
            for release_number in self._numbers()[-keep_releases:]
            for name, table in self.release(release_number).tables.items()
            for folder in table["folders"]
        }
        all_folders = [
            f"{name}/{folder}"
            for name in self.root.names(DATA_DIR)
            for folder in self.root.names(f"{DATA_DIR}/{name}")
            if folder.startswith(WRITE_ID)
        ]
        return [
            f"{self.root.path}/{DATA_DIR}/{folder}"
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _numbers(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self.root.names(RELEASES_DIR)
            if name.endswith(".json")
        ]


def get_current_release(spark: SparkSession, path: str) -> Release:
    """Return the latest release at ``path``, or an empty release if the path is not a warehouse."""
    return Warehouse(spark, path).current()


def publish_table(
    df: DataFrame,
    dest: str | None,
    name: str,
    by_cycle: bool = False,
    clustered: bool = False,
) -> DataFrame:
    """Publish a single table at ``dest``, replacing any previous version, and return the stored rows."""
    with Warehouse(df.sparkSession, dest).publishing() as draft:
        return draft.replace(name, df, by_cycle, clustered)


def collect_cycles(df: DataFrame) -> list[str]:
    """Collect the sorted distinct cycles in ``df``. Their cardinality grows with time, not with data volume."""
    return sorted(cycle for (cycle,) in df.select(CYCLE_COLUMN).distinct().collect())
