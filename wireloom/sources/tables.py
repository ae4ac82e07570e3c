"""Versioned tables with atomic writes, so an interrupted job never exposes partial data.

Every write goes to a new numbered directory, such as ``000003-upsert-2025-07-09``, and is committed
only once Spark writes its ``_SUCCESS`` marker. Data files are never renamed, overwritten or
deleted, so writes are also atomic on object stores. A table supports one writer at a time.

A version may be partitioned by day or by a hash bucket of the key. A batch then reads and
compacts only the affected partitions.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wireloom.runtime import resolve_hadoop_path
from wireloom.schemas import Schema, conform_to_schema, to_ddl

# Bucket count for new keyed tables. Aim for a few gigabytes per bucket.
BUCKETS_SETTING = "spark.wireloom.table.buckets"
DEFAULT_BUCKETS = 8

# Buckets with more versions than this are compacted to bound read amplification.
MAX_PIECES = 16

_VERSION_NAME_PATTERN = re.compile(r"(\d{6,})-(replace|append|upsert|merge)-([\w.+-]+)")

# The directory name of a compacted partition also records the earliest version it covers.
_PARTITION_DIR_PATTERN = re.compile(r"_part=(-?\d+)(?:-since-(\d+))?")


class Version(NamedTuple):
    """A single write to a versioned folder. The tag identifies its batch or run."""

    number: int
    mode: str
    tag: str
    path: str


class PartitionVersion(NamedTuple):
    """One partition of a version, covering all changes from version ``since`` through its own."""

    since: int
    size: int
    path: str


def generate_tag() -> str:
    """Generate a unique write tag."""
    return uuid.uuid4().hex[:12]


def validate_or_generate_tag(tag: str | None) -> str:
    """Return ``tag`` after checking that it is safe in a file name, or generate one if missing."""
    if tag and not re.fullmatch(r"[\w.+-]+", tag):
        raise ValueError(
            f"A tag may hold only letters, digits and '_.+-', not {tag!r}."
        )
    return tag or generate_tag()


class VersionedFolder:
    """A directory of numbered versions in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files, _ = resolve_hadoop_path(spark, self.path)
        self._complete: set[Version] = set()

    def _names(self) -> list[str]:
        directory = self._hadoop_path(self.path)
        statuses = (
            self._files.listStatus(directory) if self._files.exists(directory) else []
        )
        return [status.getPath().getName() for status in statuses]

    def _attempts(self) -> list[Version]:
        matches = map(_VERSION_NAME_PATTERN.fullmatch, self._names())
        return sorted(
            Version(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}") for m in matches if m
        )

    def _is_complete(self, version: Version) -> bool:
        if version not in self._complete and self._exists(f"{version.path}/_SUCCESS"):
            self._complete.add(version)
        return version in self._complete

    def _exists(self, path: str) -> bool:
        return self._files.exists(self._hadoop_path(path))

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return [version for version in self._attempts() if self._is_complete(version)]

    def current(self) -> list[Version]:
        """Return the latest replace and all later commits. Only their data files are needed."""
        versions = []
        for version in filter(self._is_complete, reversed(self._attempts())):
            versions.append(version)
            if version.mode == "replace":
                break
        return versions[::-1]

    def tags(self) -> set[str]:
        """Return the tags of all committed batches and runs."""
        return {version.tag for version in self.history()}

    def holds(self, tag: str | None) -> bool:
        """Return whether a version with this tag has been committed."""
        return any(v.tag == tag and self._is_complete(v) for v in self._attempts())

    def publish(
        self, mode: str, write: Callable[[str], None], tag: str | None = None
    ) -> Version:
        """Call ``write`` with the next version's path, unless ``tag`` is already committed."""
        attempts = self._attempts()
        for version in attempts:
            if version.tag == tag and self._is_complete(version):
                return version
        next_number = attempts[-1].number + 1 if attempts else 1
        tag = validate_or_generate_tag(tag)
        version = Version(
            next_number, mode, tag, f"{self.path}/{next_number:06d}-{mode}-{tag}"
        )
        write(version.path)
        if not self._is_complete(version):
            raise RuntimeError(
                f"{version.path} has no _SUCCESS marker; do not disable markers."
            )
        return version


class Table(VersionedFolder):
    """A Parquet table that supports replace, append and, given a key, upsert.

    Writes with an already committed ``tag`` are skipped, so replaying a batch is idempotent.
    Every write returns the written rows, read back from storage. A table without a key may
    set ``part`` to partition by a non-null integer column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        key: Sequence[str] = (),
        part: str | None = None,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.key = list(key)
        self.part = part
        self.buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        self._written_schema = None
        self._listings: dict[Version, dict[int, PartitionVersion]] = {}
        self._load_layout()

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df``."""
        return self._write("replace", df, tag)

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``df`` without modifying existing rows."""
        return self._write("append", df, tag)

    def upsert(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Upsert ``df``, superseding all rows with matching keys. Only the delta is written."""
        if not self.key:
            raise ValueError(f"{self.path} needs a key to be upserted.")
        self._compact()
        return self._write("upsert", df, tag)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in ``matching``."""
        self._load_layout()
        if not self.key:
            return self._scan([version.path for version in self.current()])
        partitions = self.pieces()
        if matching is not None and partitions:
            keys_df = conform_to_schema(
                matching, {name: self.schema[name] for name in self.key}
            )
            buckets = [
                bucket
                for (bucket,) in keys_df.select(self._part()).distinct().collect()
            ]
            return self._newest(
                [v for bucket in buckets for v in partitions[bucket]], matching
            )
        # A bucket's oldest version usually holds most of its data, so anti-join it to avoid a sort.
        base_df = self._scan([versions[0].path for versions in partitions.values()])
        deltas = [
            version for versions in partitions.values() for version in versions[1:]
        ]
        if not deltas:
            return base_df
        updates_df = self._newest(deltas, None)
        return self._restrict(base_df, updates_df, "anti").union(updates_df)

    def read_parts(self, values: Collection[int]) -> DataFrame:
        """Read the rows whose partition column is in ``values``."""
        partitions = self.pieces()
        return self._scan(
            [version.path for value in set(values) for version in partitions[value]]
        )

    def read_tagged(self, tags: Collection[str]) -> DataFrame:
        """Read the rows committed under the given tags."""
        tagged = [version for version in self._attempts() if version.tag in tags]
        return self._scan(
            [version.path for version in tagged if self._is_complete(version)]
        )

    def pieces(self) -> dict[int, list[PartitionVersion]]:
        """Map each partition to the versions whose data files are still needed, oldest first."""
        partitions: dict[int, list[PartitionVersion]] = defaultdict(list)
        for version in self.current():
            for part, partition_version in self._list(version).items():
                while (
                    partitions[part]
                    and partitions[part][-1].since >= partition_version.since
                ):
                    partitions[part].pop()
                partitions[part].append(partition_version)
        return partitions

    def _list(self, version: Version) -> dict[int, PartitionVersion]:
        if version not in self._listings:
            listing = {}
            for status in self._files.listStatus(self._hadoop_path(version.path)):
                entry_path = status.getPath()
                if match := _PARTITION_DIR_PATTERN.fullmatch(
                    name := entry_path.getName()
                ):
                    size = self._files.getContentSummary(entry_path).getLength()
                    since = int(match[2] or version.number)
                    listing[int(match[1])] = PartitionVersion(
                        since, size, f"{version.path}/{name}"
                    )
                elif name.endswith(".parquet"):
                    raise ValueError(
                        f"{version.path} was written without this table's key."
                    )
            self._listings[version] = listing
        return self._listings[version]

    def _compact(self) -> None:
        """Compact each bucket that has more than ``MAX_PIECES`` versions.

        Merging starts at the first version that is no larger than all later ones combined, so a
        large version is rewritten only once its deltas have reached the same size.
        """
        partition_name_args, versions_to_merge = [], []
        for bucket, versions in self.pieces().items():
            if len(versions) > MAX_PIECES:
                while len(versions) > 2 and versions[0].size > sum(
                    v.size for v in versions[1:]
                ):
                    versions.pop(0)
                partition_name_args += [
                    F.lit(bucket),
                    F.lit(f"{bucket}-since-{versions[0].since}"),
                ]
                versions_to_merge += versions
        if versions_to_merge:
            partition_name = F.create_map(*partition_name_args)[self._part()]
            self.publish(
                "merge",
                _make_partitioned_writer(
                    self._newest(versions_to_merge, None), partition_name
                ),
            )

    def _part(self) -> Column:
        return (
            F.pmod(F.hash(*self.key), F.lit(self.buckets))
            if self.key
            else F.col(self.part)
        )

    def _newest(
        self, versions: Sequence[PartitionVersion], matching: DataFrame | None
    ) -> DataFrame:
        """Return each key's rows from the latest version that contains it."""
        version_expr = (
            "substring_index(substring_index(_metadata.file_path, '/', -3), '-', 1)"
        )
        df = self._scan([version.path for version in versions])
        if not versions:
            return df
        df = df.selectExpr("*", f"bigint({version_expr}) AS _version")
        version_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        ranked_df = self._restrict(df, matching).withColumn("_age", version_rank)
        return ranked_df.filter("_age = 1").drop("_version", "_age")

    def _restrict(
        self, df: DataFrame, keys_df: DataFrame | None, how: str = "semi"
    ) -> DataFrame:
        if keys_df is None:
            return df
        join_keys_df = keys_df.selectExpr(
            *(f"`{name}` AS `_{name}`" for name in self.key)
        )
        return df.join(
            join_keys_df, [F.expr(f"`{name}` <=> `_{name}`") for name in self.key], how
        )

    def _write(self, mode: str, df: DataFrame, tag: str | None) -> DataFrame:
        df = conform_to_schema(df, self.schema) if self.schema else df
        self._written_schema, write = df.schema, df.write.parquet
        if self.key or self.part:
            self._save_layout(dict(df.dtypes))
            write = _make_partitioned_writer(df, self._part())
        return self._scan([self.publish(mode, write, tag).path])

    def _save_layout(self, schema: Schema) -> None:
        """Persist the schema and partitioning on first write, so readers need not specify them."""
        self.schema, layout_path = schema, f"{self.path}/_layout.json"
        if not self._exists(layout_path):
            temp_path = self._hadoop_path(f"{layout_path}.{generate_tag()}")
            stream = self._files.create(temp_path)
            stream.writeBytes(json.dumps([schema, self.key, self.part, self.buckets]))
            stream.close()
            self._files.rename(temp_path, self._hadoop_path(layout_path))

    def _load_layout(self) -> None:
        if self._exists(path := f"{self.path}/_layout.json"):
            stream = self._files.open(self._hadoop_path(path))
            self.schema, self.key, self.part, self.buckets = json.loads(
                stream.readLine()
            )
            stream.close()

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if paths:
            schema = to_ddl(self.schema) if self.schema else self._written_schema
            return self.spark.read.load(
                list(paths), "parquet", schema, recursiveFileLookup=True
            )
        if not self.schema:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        null_df = self.spark.range(1).selectExpr(
            *(f"NULL `{name}`" for name in self.schema)
        )
        return conform_to_schema(null_df.limit(0), self.schema)


def _make_partitioned_writer(df: DataFrame, part: Column) -> Callable[[str], None]:
    """Return a partitioned Parquet writer. Spark splits large partitions across tasks."""
    rebalanced_df = df.withColumn("_part", part).hint("rebalance", "_part")
    return rebalanced_df.write.partitionBy("_part").parquet


def read_table(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a versioned table, falling back to plain Parquet if there are no committed versions."""
    table = Table(spark, path, schema)
    if table.current():
        return conform_to_schema(table.read(), schema) if schema else table.read()
    return (spark.read.schema(to_ddl(schema)) if schema else spark.read).parquet(path)
