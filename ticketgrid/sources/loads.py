"""Tables built from named incremental loads, each stored as a directory of plain files.

A load is committed once Spark writes its success marker, and is immutable from then on. As a
result, an interrupted write leaves the table unchanged, writes are idempotent by load name, and
write cost scales with the size of the load rather than the table.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketgrid.operators.relational import latest_per_key, lookup_join
from ticketgrid.schemas import READING_CACHE, DatasetSchema
from ticketgrid.sources import files
from ticketgrid.sources.csv_files import read_materialized_csv, save_csv
from ticketgrid.sources.files import SUCCESS_MARKER_OPTIONS
from ticketgrid.sources.shelves import Load, LoadStore

# Stores the schema and merge settings that readers need to merge a keyed table's loads.
_METADATA_FILE = "_keyed_table.json"


def _create_empty_df(spark: SparkSession, schema: DatasetSchema) -> DataFrame:
    columns = [
        F.lit(None).cast(dtype).alias(name) for name, dtype in schema.columns.items()
    ]
    return spark.range(0).select(*columns).limit(0)


def _read_parquet(
    spark: SparkSession, loads: Sequence[Load], schema: DatasetSchema
) -> DataFrame:
    if not loads:
        return _create_empty_df(spark, schema)
    return spark.read.schema(schema.ddl).parquet(*[load.path for load in loads])


@dataclass(frozen=True)
class AppendTable:
    """An append-only table: the union of its loads, stored as Parquet or CSV with a header."""

    spark: SparkSession
    path: str
    layout: DatasetSchema
    format: Literal["parquet", "csv"] = "parquet"

    @cached_property
    def shelves(self) -> LoadStore:
        """The store that manages this table's loads."""
        return LoadStore(self.spark, self.path)

    def append(self, load_name: str, df: DataFrame) -> bool:
        """Append rows as a named load unless it already exists. Return whether it was written."""
        load = self.shelves.begin(load_name)
        if load is None:
            return False
        df = df.select(*self.layout.columns)
        if self.format == "csv":
            # Streams read CSV logs file by file, so stage the write to hide partial loads.
            staging_path = files.new_staging_path(f"{self.path}/load")
            save_csv(
                df.withColumnsRenamed(self.layout.csv_headers),
                staging_path,
                mode="error",
            )
            files.make_folder(self.spark, load.path.rpartition("/")[0])
            files.publish(self.spark, staging_path, load.path)
        else:
            df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(load.path)
        return True

    def has(self, load_name: str) -> bool:
        """Return whether a load with this name has been committed."""
        return bool(self.shelves.complete(load_name))

    def read(self, load_pattern: str | None = None) -> DataFrame:
        """Read all loads, or only those whose name matches a pattern with ``*`` wildcards."""
        loads = (
            self.shelves.live()
            if load_pattern is None
            else self.shelves.complete(load_pattern)
        )
        if loads and self.format == "csv":
            return read_materialized_csv(
                self.spark, [load.path for load in loads], self.layout
            )
        return _read_parquet(self.spark, loads, self.layout)

    def consolidate(self, load_name: str) -> None:
        """Compact the loads before the named one, when due, to keep Parquet reads fast.

        Compaction copies rows, so it must not be used on a table that is a streaming source.
        """
        if loads_to_compact := self.shelves.due_for_merging(
            *self.shelves.complete(load_name)
        ):
            df = _read_parquet(self.spark, loads_to_compact, self.layout)
            df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                self.shelves.begin_merged(loads_to_compact).path
            )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    Keys must be unique within a load. The current row comes from the latest load or, if `version`
    columns are set, is the row with the highest version regardless of load order. A key is omitted
    if its current row's `deleted` column is true. Loads are compacted on disk as they accumulate.
    """

    spark: SparkSession
    path: str
    layout: DatasetSchema
    keys: Sequence[str]
    version: Sequence[str] = ()
    deleted: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self | None:
        """Open the keyed table at a path, or return ``None`` if the path is not a keyed table."""
        if not files.exists(spark, f"{path}/{_METADATA_FILE}"):
            return None
        metadata = json.loads(files.read_text(spark, f"{path}/{_METADATA_FILE}"))
        return cls(
            spark, path, DatasetSchema(path, metadata.pop("columns")), **metadata
        )

    @cached_property
    def shelves(self) -> LoadStore:
        """The store that manages this table's loads."""
        return LoadStore(self.spark, self.path)

    def upsert(self, load_name: str, df: DataFrame) -> bool:
        """Upsert rows as a named load unless it already exists. Return whether it was written."""
        load = self.shelves.begin(load_name)
        if load is None:
            return False
        # Create the directory first so that other writers see this load number as reserved.
        files.make_folder(self.spark, load.path)
        self._describe()
        self._write(load, df)
        self._merge(self.shelves.due_for_merging(load))
        return True

    def is_empty(self) -> bool:
        """Return whether the table has no committed loads."""
        return not self.shelves.live()

    def read(self) -> DataFrame:
        """Return the current row for each key, excluding deleted keys."""
        merged_df = self._merged(self.shelves.live())
        return (
            merged_df.filter(~F.col(self.deleted)).drop(self.deleted)
            if self.deleted
            else merged_df
        )

    def read_changes(self, load_name: str) -> DataFrame:
        """Return a snapshot as of the named load, with the change that load made to each row.

        ``change`` is 'untouched', 'inserted', 'unchanged' (rewritten with identical values) or
        'updated'. Only last-write-wins tables, without `version` columns, are supported.
        """
        if self.version:
            raise ValueError(
                "changes follow the order of loads, which a versioned table ignores"
            )
        matching_loads = self.shelves.complete(load_name)
        if not matching_loads:
            raise ValueError(f"{self.path} has no complete load named {load_name!r}")
        value_cols = [
            column for column in self.layout.columns if column not in self.keys
        ]
        load_number = F.col("load_number")
        prior_load_number = F.when(load_number < matching_loads[0].number, load_number)
        old_values = [
            F.max_by(column, prior_load_number).alias(column) for column in value_cols
        ]
        new_values = [
            F.max_by(column, load_number).alias(column) for column in value_cols
        ]
        change_type = (
            F.when(F.max(load_number) < matching_loads[0].number, "untouched")
            .when(F.max(prior_load_number).isNull(), "inserted")
            .when(F.struct(*old_values) == F.struct(*new_values), "unchanged")
            .otherwise("updated")
        )
        history_df = self._numbered_rows(
            [*self.shelves.live(below=matching_loads[0].number), matching_loads[0]]
        )
        merged_df = history_df.groupBy(*self.keys).agg(
            *new_values, change_type.alias("change")
        )
        return merged_df.select(*self.layout.columns, "change")

    def compact(self) -> None:
        """Compact all loads into a single base load for subsequent reads.

        The compacted load reuses the last included load number, so a single writer can keep
        running. Stop multiple writers first, since one could commit a lower-numbered load
        afterwards. The original loads are retained.
        """
        self._merge(self.shelves.live())

    def _describe(self) -> None:
        metadata_path = f"{self.path}/{_METADATA_FILE}"
        if not files.exists(self.spark, metadata_path):
            merge_config = {
                "keys": self.keys,
                "version": self.version,
                "deleted": self.deleted,
            }
            metadata = {"columns": self.layout.columns} | merge_config
            files.write_text(self.spark, metadata_path, json.dumps(metadata))

    def _merge(self, loads: Sequence[Load]) -> None:
        if len(loads) > 1:
            self._write(self.shelves.begin_merged(loads), self._merged(loads))

    def _merged(self, loads: Sequence[Load]) -> DataFrame:
        if len(loads) <= 1:
            return _read_parquet(self.spark, loads, self.layout)
        # The base load holds most of the data and is not shuffled as long as the updates are small.
        base_df = self._numbered_rows(loads[:1])
        updates_df = self._numbered_rows(loads[1:])
        updated_keys_df = updates_df.select(*self.keys)
        untouched_df = lookup_join(base_df, updated_keys_df, self.keys, "left_anti")
        if self.version:
            updates_df = updates_df.unionByName(
                lookup_join(base_df, updated_keys_df, self.keys, "left_semi")
            )
        if self.version or len(loads) > 2:
            updates_df = latest_per_key(
                updates_df, self.keys, self.version or ["load_number"]
            )
        return untouched_df.unionByName(updates_df).select(*self.layout.columns)

    def _write(self, load: Load, df: DataFrame) -> None:
        load_number = F.lit(load.number).cast("bigint").alias("load_number")
        output_df = df.select(*self.layout.columns, load_number)
        output_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            load.path, mode="append"
        )

    def _numbered_rows(self, loads: Sequence[Load]) -> DataFrame:
        storage_schema = replace(
            self.layout, columns={**self.layout.columns, "load_number": "bigint"}
        )
        return _read_parquet(self.spark, loads, storage_schema)


def open_reading_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the key-value store of readings, with last-write-wins semantics and no expiry."""
    return KeyedTable(spark, path, READING_CACHE, ["key"])
