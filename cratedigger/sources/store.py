"""A versioned Parquet table store.

Each write of a table goes to a new version folder; a version becomes visible
once Spark has committed it (``_SUCCESS``).  Readers always take the newest
committed version, so a job never overwrites the version it is reading and a
job that dies half-way leaves the previous version in place.  The store works
on any Hadoop file system the cluster uses, through the JVM's FileSystem API.

A table that grows while each job changes a small part of it is kept in partitions
instead (:meth:`TableStore.replace`).  A job writes only the partitions that it changes,
and the table keeps one folder per partition however often it is written.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.session import scratch_path

_VERSION = re.compile(r"^v(\d{6})$")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration())

    def _versions(self, name: str) -> list[int]:
        base = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(base):
            return []
        out = []
        for status in self._fs.listStatus(base):
            match = _VERSION.match(status.getPath().getName())
            if match and self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                out.append(int(match.group(1)))
        return sorted(out)

    def exists(self, name: str) -> bool:
        return self._partitioned(name) or bool(self._versions(name))

    def version(self, name: str) -> int | None:
        versions = self._versions(name)
        return versions[-1] if versions else None

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def read(self, name: str) -> DataFrame:
        if self._partitioned(name):
            return self.spark.read.parquet(f"{self.root}/{name}/current").filter("held").drop("held")
        version = self.version(name)
        if version is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(self.path(name, version))

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version of ``name`` and return that version."""
        version = (self.version(name) or 0) + 1
        base = self._Path(f"{self.root}/{name}")
        if self._fs.exists(base):
            for status in self._fs.listStatus(base):
                if (_VERSION.match(status.getPath().getName())
                        and int(status.getPath().getName()[1:]) >= version):
                    version = int(status.getPath().getName()[1:]) + 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name, version))
        return version

    # -- tables in partitions ---------------------------------------------------------
    def replace(self, name: str, rows: DataFrame, by: str, touched: DataFrame) -> None:
        """Let the partitions of table ``name`` that ``touched`` lists (column ``by``) hold exactly ``rows``.

        ``by`` is a column of ``rows`` with few values, such as a date or a bucket; all other partitions stay
        as they are.  ``rows`` may be read from the table itself.  They are first written aside; a job that
        dies while they move into place is finished by the next reader or writer of the table.
        """
        self._finish(name)
        columns = [c for c in rows.columns if c != by]
        # An empty row keeps a partition in the table when all its rows are gone.
        empty = touched.select(by).distinct().withColumn("held", F.lit(False))
        marked = rows.select(*columns, F.lit(True).alias("held"), by).unionByName(empty, allowMissingColumns=True)
        marked.hint("rebalance", F.col(by)).write.mode("overwrite").parquet(f"{self.root}/{name}/next")
        self._finish(name)

    def _finish(self, name: str) -> None:
        """Move rows that were written aside, and not yet moved, into their partitions."""
        following = f"{self.root}/{name}/next"
        done = self._Path(following, "_MOVED")
        if self._fs.exists(self._Path(following, "_SUCCESS")) and not self._fs.exists(done):
            rows = self.spark.read.parquet(following)
            (rows.hint("rebalance", F.col(rows.columns[-1])).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(rows.columns[-1]).parquet(f"{self.root}/{name}/current"))
            self._fs.create(done).close()

    def _partitioned(self, name: str) -> bool:
        self._finish(name)
        return self._fs.exists(self._Path(f"{self.root}/{name}/current"))


def open_store(spark: SparkSession, warehouse: str | None, label: str) -> TableStore:
    """The store at ``warehouse``, or a new one in the scratch folder for a single run."""
    return TableStore(spark, warehouse or scratch_path(spark, label))
