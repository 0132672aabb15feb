"""A folder of numbered table versions with atomic commit markers.

A version's tables are written under ``v<version>/<name>``; the version becomes
visible only when its marker ``_commits/<version>`` appears, created by an
atomic rename. Readers take the highest committed version, so a writer that
dies midway leaves the previous version in force, and writing a version again
after a failure simply overwrites the uncommitted files. A store removes tables that
it wrote itself once ``keep`` newer versions replace them; logs, whose versions add up
to one table, stay. A table with one row per key can be kept as changes: each version
holds only the rows that it changed, and every few versions the whole table, so that what
a commit writes depends on the keys it touches. Several tables written
in one version (totals and consumer positions, say) are committed together.

File operations go through the Hadoop FileSystem of the path, so the folder can
live on any storage Spark can write to that renames atomically.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str, keep: int = 100, whole_every: int = 20) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        # At a commit every five seconds a reader has over eight minutes to finish.
        self.keep = keep
        # Fewer than ``keep``: a reader needs all changes since the last whole table.
        self.whole_every = min(whole_every, keep)
        self._written: list[list[str]] = []
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        path = self._Path(self._commits())
        if not self._fs.exists(path):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(path)]
        return sorted(int(n) for n in names if n.isdigit())

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def next_version(self) -> int:
        """The number for the next commit, whatever the writer's own count of batches."""
        return (self.latest() or 0) + 1

    def table_path(self, version: int, name: str) -> str:
        return f"{self.root}/v{version:012d}/{name}"

    def read(self, name: str, schema: str, version: int | None = None) -> DataFrame:
        """Table ``name`` as of ``version``, or of the latest one, then empty if it has none."""
        v = self.latest() if version is None else version
        if v is None or (version is None and not self._fs.exists(self._Path(self.table_path(v, name)))):
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(self.table_path(v, name))

    def _empty(self, schema: str) -> DataFrame:
        """A table without rows, known as such to Spark, which then leaves out joins with it."""
        columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)]
        return self.spark.range(0).select(*columns).where(F.lit(False))

    def paths(self, name: str) -> list[str]:
        """Where the committed versions keep table ``name``, oldest first."""
        paths = [self.table_path(v, name) for v in self.versions()]
        return [p for p in paths if self._fs.exists(self._Path(p))]

    def read_all(self, name: str, schema: str) -> DataFrame:
        """The union of table ``name`` over every committed version (an append-only log)."""
        paths = self.paths(name)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self._empty(schema)

    def _changes(self, name: str) -> tuple[int | None, list[int]]:
        """The last version with the whole table ``name``, and the later ones with changes to it."""
        changed = []
        for v in reversed(self.versions()):
            if self._fs.exists(self._Path(self.table_path(v, name))):
                return v, changed
            if self._fs.exists(self._Path(self.table_path(v, f"{name}-changes"))):
                changed.append(v)
        return None, changed

    def read_keyed(self, name: str, schema: str, keys: Sequence[str], only: DataFrame | None = None) -> DataFrame:
        """Table ``name`` with one row per key as of the latest version; ``only`` names the keys wanted."""
        whole, changed = self._changes(name)
        rows = self._empty(schema) if whole is None else self.read(name, schema, whole)
        rows = rows.withColumn("_version", F.lit(whole or 0).cast("long"))
        if changed:
            paths = [self.table_path(v, f"{name}-changes") for v in changed]
            rows = rows.unionByName(self.spark.read.schema(f"{schema}, _version long").parquet(*paths))
        if only is not None:
            rows = rows.join(only, list(keys), "left_semi")
        if not changed:
            return rows.drop("_version")
        values = [c for c in rows.columns if c not in (*keys, "_version")]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_version").alias("_row"))
        return latest.select(*keys, *(F.col("_row")[c].alias(c) for c in values))

    def changed(self, version: int, name: str, schema: str, keys: Sequence[str], rows: DataFrame) -> dict[str, DataFrame]:
        """What to commit as ``version`` so that ``rows`` take the place of their keys' rows in table ``name``."""
        whole, changes = self._changes(name)
        if whole is not None and len(changes) + 1 < self.whole_every:
            return {f"{name}-changes": rows.withColumn("_version", F.lit(version).cast("long"))}
        others = self.read_keyed(name, schema, keys).join(rows.select(*keys), list(keys), "left_anti")
        return {name: others.unionByName(rows)}

    def commit(self, version: int, tables: dict[str, DataFrame], logs: Collection[str] = ()) -> None:
        """Write ``tables`` as ``version`` and publish them together; ``logs`` names those
        that add to earlier versions instead of replacing them."""
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(self.table_path(version, name))
        commits = self._Path(self._commits())
        self._fs.mkdirs(commits)
        tmp = self._Path(f"{self._commits()}/.{version}.tmp")
        self._fs.create(tmp, True).close()
        if not self._fs.rename(tmp, self._Path(f"{self._commits()}/{version}")):
            raise RuntimeError(f"could not publish version {version} of {self.root}")
        self._written.append([self.table_path(version, name) for name in tables if name not in logs])
        if len(self._written) > self.keep:
            for path in self._written.pop(0):
                self._fs.delete(self._Path(path), True)
