"""A stored table that is replaced atomically, one version at a time.

Each version is a complete Parquet copy in its own new folder under
``<path>/data/``; it becomes current only after its data is fully written,
when a commit record naming it is appended to ``<path>/_commits``.  A
failed write therefore leaves the current table unchanged (its folder is
simply never named), nothing is ever overwritten, and committing a version
that is already committed is a no-op.

With a ``key``, every version is bucketed by it: a merge with a new batch
then joins the stored rows where they lie, shuffling only the batch, and the
merged rows keep the bucket layout for the next version.  Bucketed versions
are registered in the session catalog under a name derived from their
folder; the files are the source of truth, so another session re-registers
them on first read.  A table expects one writer at a time; readers may run alongside it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .paths import exists

COMMIT_SCHEMA = "version bigint, data string, buckets int"


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, key: str | None = None,
                 buckets: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.buckets = buckets

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def committed_versions(self) -> DataFrame | None:
        if not exists(self.spark, self._commits):
            return None
        return self.spark.read.schema(COMMIT_SCHEMA).json(self._commits)

    def latest_version(self, before: int | None = None) -> int | None:
        """Newest committed version, optionally only those below ``before``."""
        versions = self.committed_versions()
        if versions is None:
            return None
        if before is not None:
            versions = versions.where(F.col("version") < before)
        return versions.agg(F.max("version")).first()[0]

    def is_committed(self, version: int) -> bool:
        versions = self.committed_versions()
        return versions is not None and not versions.where(
            F.col("version") == version).isEmpty()

    @staticmethod
    def _table_name(data: str) -> str:
        return "textlattice_version_" + hashlib.sha1(data.encode("utf-8")).hexdigest()[:24]

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given or current version, or None before the first commit."""
        if version is None:
            version = self.latest_version()
        if version is None:
            return None
        record = self.committed_versions().where(F.col("version") == version).first()
        if record is None:
            return None
        if not record.buckets or not self.key:
            return self.spark.read.parquet(record.data)
        name = self._table_name(record.data)
        if not self.spark.catalog.tableExists(name):
            schema = self.spark.read.parquet(record.data).schema
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            self.spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet "
                           f"CLUSTERED BY (`{self.key}`) INTO {record.buckets} BUCKETS "
                           f"LOCATION '{_quote(record.data)}'")
        return self.spark.table(name)

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: the next one) and make it current."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        if self.is_committed(version):
            return version
        data = f"{self.path}/data/version={version}-{uuid.uuid4().hex}"
        buckets = None
        if self.key:
            buckets = self.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            (df.write.bucketBy(buckets, self.key).option("path", data)
             .saveAsTable(self._table_name(data)))
        else:
            df.write.parquet(data)
        marker = self.spark.createDataFrame([(version, data, buckets)], COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("append").json(self._commits)
        return version
