"""Working tables of the text operators in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratedigger.session import scratch_path


def own_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared checkpoint folder; Spark deletes the folder when the session's process ends."""
    path = scratch_path(spark, label)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def stored(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet into the shared folder and read it from there, so lost executors cost no recomputation."""
    path = own_folder(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(df: DataFrame, label: str) -> DataFrame:
    """Like ``stored``, but for little room on disk: Spark deletes the job's shuffle files once the table is written."""
    name, conf = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", df.sparkSession.conf
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return stored(df, label, "zstd")
    finally:
        conf.set(name, before)
