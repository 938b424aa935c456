"""Tables kept as numbered parquet snapshots in one folder.

Spark alone has no MERGE for plain parquet.  A snapshot counts once Spark's job
commit has written its ``_SUCCESS`` marker, so a failed or repeated write never
leaves a half-written table, and a replayed batch that writes the same version
again changes nothing.

:class:`SnapshotTable` writes all rows each time, which suits small results.
:class:`BucketTable` deals its rows out to buckets by key, and a version holds
only the buckets that it changed; the current table is the newest copy of each.

Old copies are kept; choosing how many to retain is left to the owner of the
folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.functions.columns import column
from tabaudit.operators.dedup import pick_per_key

_VERSION = re.compile(r"^v(\d{12})$")


class SnapshotTable:
    """Versioned parquet snapshots of one keyed table under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root.getFileSystem(conf), root

    def versions(self) -> list[int]:
        """Committed snapshot versions, ascending."""
        jvm, fs, root = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            m = _VERSION.match(name)
            if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(m.group(1)))
        return sorted(found)

    def version_path(self, version: int) -> str:
        return f"{self.path}/v{version:012d}"

    def current(self, before: int | None = None) -> DataFrame | None:
        """The newest committed snapshot (older than ``before`` if given), or None."""
        vs = [v for v in self.versions() if before is None or v < before]
        if not vs:
            return None
        return self.spark.read.parquet(self.version_path(vs[-1]))


class BucketTable(SnapshotTable):
    """One row per key, merged batch by batch; a merge reads and writes only the buckets of its keys.

    ``buckets`` is the number for a new table, best so large that one bucket fits
    a task; a table keeps the number it was made with.
    """

    COLUMN = "__bucket"

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        super().__init__(spark, path)
        self.buckets = buckets

    def bucket_paths(self, before: int | None = None) -> dict[str, str]:
        """The newest committed copy of each bucket (older than version ``before`` if given)."""
        jvm, fs, _ = self._fs()
        newest = {}
        for version in self.versions():
            if before is None or version < before:
                for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(self.version_path(version))):
                    name, _, bucket = status.getPath().getName().partition("=")
                    if name == self.COLUMN:
                        newest[bucket] = f"{self.version_path(version)}/{self.COLUMN}={bucket}"
        return newest

    def current(self, before: int | None = None) -> DataFrame | None:
        """All rows (as of the version before ``before`` if given), or None for a table without any."""
        paths = self.bucket_paths(before)
        return self.spark.read.parquet(*sorted(paths.values())) if paths else None

    def merge(self, rows: DataFrame, key: str, order_col: str, latest: bool = True, version: int | None = None) -> DataFrame:
        """Merge ``rows`` so each key keeps its row with the latest, or else the earliest, ``order_col``.

        ``version`` numbers the change (a stream passes its batch id, so that a
        replayed batch writes the same version again); by default it is the next
        free number.  Returns the new current table.
        """
        if version is None:
            version = max(self.versions(), default=-1) + 1
        stored = self.bucket_paths(before=version)
        count = next((int(bucket.partition("-of-")[2]) for bucket in stored), self.buckets)
        bucket = F.concat(F.pmod(F.hash(column(key)), F.lit(count)).cast("string"), F.lit(f"-of-{count}"))
        touched = [row[0] for row in rows.select(bucket).distinct().collect()]  # as many as there are buckets at most
        paths = [stored[name] for name in touched if name in stored]
        if paths:
            base = self.spark.read.parquet(*paths)
            rows = base.unionByName(rows.select(*[column(c) for c in base.columns]))
        merged = pick_per_key(rows, key, order_col, latest).withColumn(self.COLUMN, bucket)
        merged.repartition(self.COLUMN).write.mode("overwrite").partitionBy(self.COLUMN).parquet(self.version_path(version))
        current = self.current()
        return rows.limit(0) if current is None else current
