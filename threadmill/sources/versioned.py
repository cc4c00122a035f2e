"""Versioned Parquet tables with atomic, idempotent commits, for writers that may fail or retry at any point.

Each version is a new folder that becomes visible only once its commit marker is written. Nothing is overwritten, so
an interrupted write leaves the previous version readable, and a version committed twice is stored once. A table
supports only one writer at a time.

Within a version, each partition (``part``), such as a site, has its own folder, so readers scan only the partitions
they request. A partition changed by ``snapshot_every`` versions is compacted into a snapshot, which bounds the work of
merging on read. Cleanup of folders superseded by a snapshot is left to the storage retention policy.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from threadmill.operators.ordering import top_n_per_group
from threadmill.session import batched_file_listing
from threadmill.sources.filesystem import create_file, escape_glob, glob
from threadmill.sources.tables import empty_table

_COMMIT_MARKER = "_COMMITTED"
_CHANGES, _SNAPSHOTS = "changes", "snapshots"


def site_partition_id(*subpartition_cols: Column) -> Column:
    """Return a row's partition ID as a hash of ``site`` and any additional columns."""
    return xxhash64("site", *subpartition_cols)


def bucket(column: str, num_buckets: int) -> Column:
    return pmod(xxhash64(column), lit(num_buckets))


def _parse_version(folder: str) -> int:
    return int(folder.rpartition("/")[2].partition("-")[0])


class AppendTable:
    """An append-only versioned table. ``part`` computes a row's numeric partition ID and must never be changed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part: Column | None = None,
        snapshot_every: float = math.inf,
    ) -> None:
        self.spark = spark
        self.path = path
        self.part = lit(0) if part is None else part
        self.snapshot_every = snapshot_every
        self._is_split = part is not None
        self._stored_schema = schema
        self._fields = StructType.fromDDL(schema).fields

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self._fields)
        )

    def _folders(self, kind: str = "*", version: int | None = None) -> list[str]:
        pattern = "*" if version is None else f"{version:010d}-*"
        return [
            marker.rpartition("/")[0]
            for marker in glob(
                self.spark, self.path, f"{kind}/{pattern}/{_COMMIT_MARKER}"
            )
        ]

    def _layers(
        self, before: float = math.inf, parts: Collection[int] | None = None
    ) -> dict[int, list[str]]:
        """Map each partition to its latest snapshot folder, if any, followed by its subsequent change folders."""
        committed, entries = set(self._folders()), []
        for path in glob(self.spark, self.path, "*/*/part=*"):
            folder, _, part = path.rpartition("/part=")
            if (
                folder in committed
                and _parse_version(folder) < before
                and (parts is None or int(part) in parts)
            ):
                entries.append(
                    (
                        _parse_version(folder),
                        folder.split("/")[-2] == _SNAPSHOTS,
                        int(part),
                        path,
                    )
                )
        layers = defaultdict(list)
        for _, is_snapshot, part, path in sorted(entries):
            layers[part] = [path] if is_snapshot else [*layers[part], path]
        return layers

    def _write(self, kind: str, df: DataFrame, version: int) -> bool:
        if self._folders(kind, version):
            return False
        folder = f"{self.path}/{kind}/{version:010d}-{uuid.uuid4().hex}"
        df = df.withColumn("part", self.part)
        (df.hint("rebalance", "part") if self._is_split else df).write.parquet(
            folder, partitionBy="part"
        )
        create_file(self.spark, f"{folder}/{_COMMIT_MARKER}")
        return True

    def _commit(self, changes: DataFrame, version: int) -> bool:
        written = self._write(_CHANGES, changes, version)
        if written and len(self.versions()) > self.snapshot_every:
            if parts_to_compact := {
                part
                for part, layers in self._layers().items()
                if len(layers) > self.snapshot_every
            }:
                self._write(_SNAPSHOTS, self.read(parts=parts_to_compact), version)
        return written

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema)
        with batched_file_listing(self.spark):
            return reader.parquet(*map(escape_glob, folders), recursiveFileLookup=True)

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return sorted(set(map(_parse_version, self._folders())))

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def parts_of(self, df: DataFrame) -> set[int]:
        """Collect the partition IDs in ``df``. The result is bounded by the table's existing and pending partitions."""
        return {part for (part,) in df.select(self.part).distinct().collect()}

    def commit(self, df: DataFrame, version: int) -> bool:
        """Commit ``df`` as ``version``. Returns False, without evaluating ``df``, if the version already exists."""
        return self._commit(self._conform(df), version)

    def read_version(self, version: int) -> DataFrame:
        """Read the rows written by a single version."""
        return self._conform(self._scan(self._folders(_CHANGES, version)))

    def read(
        self, before: float = math.inf, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to the partitions in ``parts`` and to versions earlier than ``before``."""
        return self._scan(
            [
                folder
                for layers in self._layers(before, parts).values()
                for folder in layers
            ]
        )


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, where each version stores its upserts and deletes.

    A key must always map to the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        part: Column | None = None,
        snapshot_every: int = 20,
    ) -> None:
        super().__init__(spark, path, schema, part, snapshot_every)
        self.key = list(key)
        self._stored_schema = f"{schema}, _deleted boolean"

    def commit(
        self, df: DataFrame, version: int, deleted: DataFrame | None = None
    ) -> bool:
        """Upsert ``df`` and delete the keys in ``deleted``. Keys must be unique across both DataFrames."""
        changes = self._conform(df)
        if deleted is not None:
            tombstones = deleted.select(*self.key, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._commit(changes, version)

    def read(
        self, before: float = math.inf, parts: Collection[int] | None = None
    ) -> DataFrame:
        layers = self._layers(before, parts).values()
        df = self._scan([base for base, *_ in layers])
        if change_folders := [folder for _, *deltas in layers for folder in deltas]:
            version = regexp_extract(
                "_metadata.file_path", r"/(\d+)-\w+/[^/]+/[^/]+$", 1
            ).cast("bigint")
            changes = self._scan(change_folders).withColumn("_version", version)
            latest = top_n_per_group(changes, self.key, [desc("_version")], 1, "_rank")
            df = df.join(changes.select(self.key), self.key, "left_anti").unionByName(
                latest.select(df.columns)
            )
        return self._conform(df.filter(col("_deleted").isNull()))
