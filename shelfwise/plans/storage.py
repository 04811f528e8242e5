"""Small helpers for job outputs on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import work_folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the same run has written."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and read it back.

    Used between job stages: later stages read the written table, so the
    lineage is cut and a lost executor recomputes from the table, not from the
    raw sources.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


class Workspace:
    """A new folder for the tables between the steps of one run, which may go as soon as no later step reads them."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path, self.written = spark, work_folder(spark, name), set()

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        self.written.add(name)
        return stage(df, f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this workspace has written."""
        for name in self.written.intersection(names):
            delete(self.spark, f"{self.path}/{name}")
            self.written.remove(name)


def mark_done(spark: SparkSession, path: str, name: str) -> None:
    spark.createDataFrame([(name,)], "stage string").coalesce(1).write.mode("overwrite").json(path)


def is_done(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")
