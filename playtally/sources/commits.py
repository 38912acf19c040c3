"""A directory of versioned Parquet tables with atomic multi-table commits.

    <location>/data/<table>/store_layer=<random>/   immutable Parquet output
    <location>/commits/<version>.json               manifest listing each table's data directories

Readers use the latest manifest, which a writer creates last. A job that fails partway leaves only
unreferenced directories behind, and earlier versions stay readable. This module never deletes
anything; `TableFolder.unused_paths` lists what can be expired.

A table is a base layer plus the patches written since, so an hourly job writes only its changes.
Patches are merged on read with a single join, which shuffles only the patches if the base is
bucketed. They are compacted as they accumulate.
Only one writer should run at a time: a commit fails if another writer has committed first.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from playtally.model import SECTIONS, TEXT
from playtally.operators.joins import (
    TOMBSTONE_COLUMN,
    build_key_filter,
    drop_tombstones,
    split_by_key_bitmap,
    union_all,
)
from playtally.session import materialize, run_concurrently, get_shuffle_partitions
from playtally.sources.buckets import read_bucketed, union_bucketed, write_bucketed
from playtally.sources.filesystem import HadoopFiles, escape_glob
from playtally.sources.tables import estimate_source_bytes

MAX_PATCHES = 8

# Up to this size, a full table scan is cheaper than running an extra job to avoid one.
SMALL_TABLE_BYTES = 16 * 1024 * 1024

# Accumulated patches are compacted into the base once they reach this fraction of its size. Below
# it they are only compacted into a single patch.
_COMPACTION_RATIO = 0.25

# A base gets one bucket per core, or more if buckets would exceed these target sizes: Parquet
# bytes, or uncompressed bytes when no file size is known. One task sorts and writes each bucket.
_BUCKET_BYTES = 16 * 1024 * 1024
_BUCKET_VALUE_BYTES = 128 * 1024 * 1024
_MAX_BUCKETS = 100_000

# Commit metadata entry that maps sections beyond the nine built-in ones to their keys in `stats`.
ADDED_SECTIONS = "added_sections"

# Partition columns: the layer created by one write and, in tables partitioned by section, the
# section name or a catch-all value for rows in untracked sections.
_LAYER = "store_layer"
_GROUP = "section_group"
_OTHER = "other"


@dataclass(frozen=True)
class Table:
    """A table's definition and storage layout.

    A patch replaces all stored rows with the same non-null `key`; without a key, it only appends.
    `schema` is used until the table exists. `by_section` partitions the files by section.
    A `bucketed` table's base is bucketed by the first key column. Files are sorted by `order`.
    """

    name: str
    schema: StructType | str
    key: tuple[str, ...] = ()
    by_section: bool = False
    bucketed: bool = False
    order: tuple[str, ...] = ()


def _patch_schema(schema: StructType) -> StructType:
    return StructType([*schema, StructField(TOMBSTONE_COLUMN, BooleanType())])


def _bloom_filter_options(column: str) -> dict[str, bool]:
    """Return writer options that enable a Bloom filter so lookups on `column` skip row groups."""
    flags = f"enabled#{column}", "adaptive.enabled"
    return {f"parquet.bloom.filter.{flag}": True for flag in flags}


def _sum_layer_bytes(layers: Sequence[Mapping]) -> int:
    return sum(layer["bytes"] for layer in layers)


def _estimate_data_bytes(df: DataFrame) -> int:
    """Estimate uncompressed size, counting strings by byte length and other values as 8 bytes."""
    sizes = (
        F.octet_length(name) if dtype == "string" else F.lit(8)
        for name, dtype in df.dtypes
    )
    return sum(total or 0 for total in df.agg(*map(F.sum, sizes)).first())


class Commit:
    """A snapshot of the tables at one version, isolated from later commits."""

    def __init__(self, folder: TableFolder, manifest: Mapping) -> None:
        self.folder = folder
        self.spark = folder.spark
        self.version: int = manifest["version"]
        self.notes = dict(manifest["notes"])
        self._tables = dict(manifest["tables"])

    def schema(self, table: Table) -> StructType | None:
        """Return the table's stored schema, or None if the table does not exist."""
        entry = self._tables.get(table.name)
        return StructType.fromJson(entry["schema"]) if entry else None

    def paths(self) -> set[str]:
        """Return the data directories referenced by this version."""
        return {
            self._path(layer)
            for entry in self._tables.values()
            for layer in entry["layers"]
        }

    def sections(self) -> tuple[str, ...]:
        """Return the tracked sections: the nine built-in ones plus any added by a rebuild."""
        return (*SECTIONS, *self.notes.get(ADDED_SECTIONS, ()))

    def pieces(self, table: Table) -> int:
        """Return the partition count that keeps each partition within the target bucket size."""
        return _sum_layer_bytes(self._layers(table)) // _BUCKET_BYTES + 1

    def read(
        self, table: Table, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist.

        `key_filter` filters rows by key. It is applied to each layer's scan before the merge.
        """
        schema = self.schema(table)
        key_filter = key_filter or (lambda df: df)
        if schema is None:
            return self.spark.createDataFrame([], table.schema).limit(0)
        base, *patches = self._layers(table)
        base_df = key_filter(self._scan(table, [base], schema)).drop(_LAYER)
        if not patches:
            return base_df
        patch_df = key_filter(self._scan(table, patches, _patch_schema(schema)))
        if "buckets" in base:
            patch_df = patch_df.repartition(base["buckets"], table.key[0])
        unchanged_df = self._not_replaced(table, base_df, patch_df)
        if "buckets" not in base and table.key and len(patches) > 1:
            patch_df = self._by_key(table, patch_df)
        dfs = [unchanged_df, drop_tombstones(self._youngest(table, patch_df))]
        return (
            union_bucketed(dfs, table.key[0]) if "buckets" in base else union_all(dfs)
        )

    def read_players(self, table: Table, players_df: DataFrame) -> DataFrame:
        """Read a superset of the rows for the uuids in `players_df`, for joining to that batch.

        A large table's layers are filtered during the scan, so none is shuffled in full.
        """
        if _sum_layer_bytes(self._layers(table)) <= SMALL_TABLE_BYTES:
            return self.read(table)
        return materialize(
            self.read(table, build_key_filter(players_df.select("uuid")))
        )

    def _layers(self, table: Table) -> list[dict]:
        return self._tables[table.name]["layers"] if table.name in self._tables else []

    def _path(self, layer: Mapping) -> str:
        return layer.get("adopted") or f"{self.folder.location}/{layer['path']}"

    def _scan(
        self, table: Table, layers: Sequence[Mapping], schema: StructType
    ) -> DataFrame:
        """Scan either a table's base layer or any number of its patch layers."""
        first = layers[0]
        paths = [escape_glob(self._path(layer)) for layer in layers]
        if "adopted" in first:
            return self.spark.read.schema(schema).parquet(*paths)
        fields = (
            [*schema, StructField(_GROUP, TEXT)]
            if first["by_section"]
            else list(schema)
        )
        if num_buckets := first.get("buckets"):
            layout = StructType(fields), table.key[0], num_buckets
            df = read_bucketed(self.spark, self._path(first), *layout)
        else:
            reader = self.spark.read.schema(
                StructType([*fields, StructField(_LAYER, TEXT)])
            )
            df = reader.option(
                "basePath", self._path(first).rpartition("/")[0]
            ).parquet(*paths)
        if not first["by_section"]:
            return df
        # Derive the section from the partition column so filters on it get partition pruning.
        sections_df = df.filter(F.col(_GROUP) != _OTHER).withColumn(
            "section", F.col(_GROUP)
        )
        if any(layer["has_other_sections"] for layer in layers):
            sections_df = sections_df.union(df.filter(F.col(_GROUP) == _OTHER))
        return sections_df.drop(_GROUP)

    def _by_key(self, table: Table, df: DataFrame) -> DataFrame:
        """Repartition by key if the table needs more shuffle partitions than the session uses."""
        num_partitions = self.pieces(table)
        is_large = num_partitions > get_shuffle_partitions(self.spark)
        return df.repartition(num_partitions, *table.key) if is_large else df

    def _youngest(self, table: Table, patch_df: DataFrame) -> DataFrame:
        """Return the patch rows that are not superseded by a later patch."""
        layers = self._layers(table)[1:]
        if table.key and len(layers) > 1:
            layer_ids = [layer["path"].rpartition("=")[2] for layer in layers]
            recency_rank = F.array_position(F.lit(layer_ids[::-1]), F.col(_LAYER))
            latest_rank = F.min(recency_rank).over(Window.partitionBy(*table.key))
            patch_df = patch_df.withColumn(_LAYER, recency_rank == latest_rank).filter(
                _LAYER
            )
        return patch_df.drop(_LAYER)

    def _not_replaced(
        self, table: Table, base_df: DataFrame, patch_df: DataFrame
    ) -> DataFrame:
        """Return the rows of `base_df` whose key is not in `patch_df` (an anti join)."""
        base, *patches = self._layers(table)
        if not table.key:
            return base_df
        if "buckets" not in base:
            keys_df = patch_df.select(*table.key).distinct()
            if _sum_layer_bytes(patches) <= SMALL_TABLE_BYTES:
                return base_df.join(F.broadcast(keys_df), list(table.key), "left_anti")
            candidate_df, unmatched_df = split_by_key_bitmap(
                base_df, patch_df, table.key[0]
            )
            retained_df = self._by_key(table, candidate_df).join(
                keys_df, list(table.key), "left_anti"
            )
            return union_all([retained_df, unmatched_df])
        bucket_col, *subkey_cols = table.key
        subkey = F.struct(*subkey_cols) if subkey_cols else F.lit(True)
        replaced_df = patch_df.groupBy(bucket_col).agg(
            F.collect_set(subkey).alias("_replaced")
        )
        joined_df = base_df.join(replaced_df.hint("shuffle_hash"), bucket_col, "left")
        is_unchanged = ~F.array_contains("_replaced", subkey).eqNullSafe(True)
        return joined_df.filter(is_unchanged).select(*base_df.columns)


class Draft(Commit):
    """An uncommitted version. It reads its own writes, which others see only after `commit`."""

    def _write(
        self, table: Table, df: DataFrame, num_buckets: int | None = None
    ) -> dict:
        layer = {
            "path": f"data/{table.name}/{_LAYER}={uuid.uuid4().hex}",
            "by_section": table.by_section,
        }
        path = self._path(layer)
        partition_cols = [_GROUP] if table.by_section else []
        if table.by_section:
            section = F.col("section")
            section_group = F.when(section.isin(*self.sections()), section).otherwise(
                _OTHER
            )
            df = df.withColumn(_GROUP, section_group)
        options = _bloom_filter_options(table.key[0]) if table.bucketed else {}
        if num_buckets:
            layer["buckets"], bucket_col = num_buckets, table.key[0]
            writer = df.repartition(num_buckets, bucket_col).write.partitionBy(
                *partition_cols
            )
            writer = writer.bucketBy(num_buckets, bucket_col).sortBy(
                *table.order or table.key
            )
            write_bucketed(self.spark, writer.options(**options), path)
        else:
            df = (
                df.sortWithinPartitions(*partition_cols, *table.order)
                if table.order
                else df
            )
            df.write.partitionBy(*partition_cols).options(**options).parquet(path)
        if table.by_section:
            layer["has_other_sections"] = self.folder.files.is_folder(
                f"{path}/{_GROUP}={_OTHER}"
            )
        return {**layer, "bytes": self.folder.files.size(path)}

    def _set_layers(self, table: Table, schema: StructType, layers: list[dict]) -> None:
        self._tables[table.name] = {
            "schema": schema.toNullable().jsonValue(),
            "layers": layers,
        }

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data as the table. The files are never copied or modified."""
        schema = self.spark.read.parquet(escape_glob(path)).schema
        fs = self.folder.files
        layer = {"adopted": fs.qualified(path), "bytes": fs.size(path)}
        self._set_layers(table, schema, [layer])

    def _bucket_count(self, table: Table, df: DataFrame) -> int:
        """Choose a bucket count from the stored size, or else the source file or data size."""
        if size := _sum_layer_bytes(self._layers(table)) or estimate_source_bytes(
            df, files_only=True
        ):
            num_buckets = size // _BUCKET_BYTES
        else:
            num_buckets = _estimate_data_bytes(df) // _BUCKET_VALUE_BYTES
        return min(
            max(self.spark.sparkContext.defaultParallelism, num_buckets), _MAX_BUCKETS
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        num_buckets = self._bucket_count(table, df) if table.bucketed else None
        layer = self._write(table, df, num_buckets)
        self._set_layers(table, df.schema, [layer])

    def patch(self, table: Table, df: DataFrame) -> None:
        """Upsert `df`, replacing all stored rows with the same keys; see `joins.apply_patch`."""
        schema = self.schema(table)
        if schema is None:
            self.replace(table, drop_tombstones(df))
            return
        layer = self._write(table, df.to(_patch_schema(schema)))
        self._set_layers(table, schema, [*self._layers(table), layer])
        self._fold_if_due(table, schema)

    def _fold_if_due(self, table: Table, schema: StructType) -> None:
        """Compact the patches when there are too many or they are larger than the base.

        A base registered with `adopt` is unbucketed until the first compaction of patches too large
        to broadcast, so a job that changes a small fraction of it avoids a full rewrite.
        """
        base, *patches = self._layers(table)
        patch_bytes = _sum_layer_bytes(patches)
        is_large = patch_bytes > SMALL_TABLE_BYTES
        exceeds_base = is_large and patch_bytes > base["bytes"]
        if len(patches) <= self.folder.max_patches and not exceeds_base:
            return
        needs_buckets = is_large and table.bucketed and "buckets" not in base
        if (
            exceeds_base
            or needs_buckets
            or len(patches) == 1
            or patch_bytes >= _COMPACTION_RATIO * base["bytes"]
        ):
            self.replace(table, self.read(table))
        else:
            compacted_df = self._youngest(
                table, self._scan(table, patches, _patch_schema(schema))
            )
            self._set_layers(table, schema, [base, self._write(table, compacted_df)])

    def write(
        self,
        replace: Mapping[Table, DataFrame] | None = None,
        patch: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Overwrite and patch multiple tables concurrently."""
        writes = [partial(self.replace, *item) for item in (replace or {}).items()]
        writes += [partial(self.patch, *item) for item in (patch or {}).items()]
        run_concurrently(self.spark, writes)

    def commit(self) -> Commit:
        """Commit all writes atomically. Raises FileExistsError if another writer committed first."""
        manifest = {
            "version": self.version,
            "notes": self.notes,
            "tables": self._tables,
        }
        self.folder.files.create_text(
            self.folder.commit_path(self.version), json.dumps(manifest)
        )
        return Commit(self.folder, manifest)


class TableFolder:
    """Versioned tables at `location`, which may be any file system URI and need not exist yet.

    With `max_patches=0` every write rewrites its table (copy-on-write), which minimizes read cost.
    """

    draft_type = Draft

    def __init__(
        self, spark: SparkSession, location: str, max_patches: int = MAX_PATCHES
    ) -> None:
        self.spark = spark
        self.files = HadoopFiles(spark)
        self.location = self.files.qualified(str(location))
        self.max_patches = max_patches

    def commit_path(self, version: int) -> str:
        """Return the path of a version's manifest."""
        return f"{self.location}/commits/{version:012d}.json"

    def _newest_path(self) -> str | None:
        """Find the latest manifest. Versions are contiguous, so probing avoids a full listing."""
        if not self.files.exists(self.commit_path(1)):
            return self.files.last(f"{escape_glob(self.location)}/commits/[0-9]*.json")
        version, step = 1, 1
        while step:
            if self.files.exists(self.commit_path(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        return self.commit_path(version)

    def _record(self, version: int | None = None) -> dict:
        path = self._newest_path() if version is None else self.commit_path(version)
        if path is None:
            return {"version": 0, "notes": {}, "tables": {}}
        return json.loads(self.files.read_bytes(path))

    def open(self, version: int | None = None) -> Commit:
        """Open a snapshot at `version`, defaulting to the latest."""
        return Commit(self, self._record(version))

    def begin(self) -> Draft:
        """Begin a transaction based on the latest version."""
        manifest = self._record()
        return self.draft_type(self, {**manifest, "version": manifest["version"] + 1})

    def unused_paths(self, keep_versions: int = 1) -> list[str]:
        """List the data directories not referenced by the latest `keep_versions` versions.

        Only call this while no writer is running.
        """
        latest_version = self.open().version
        retained_versions = range(
            max(latest_version - keep_versions, 0) + 1, latest_version + 1
        )
        used_paths = set().union(
            *(self.open(version).paths() for version in retained_versions)
        )
        all_paths = self.files.matching(f"{escape_glob(self.location)}/data/*/*")
        return [path for path in all_paths if path not in used_paths]
