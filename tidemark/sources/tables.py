"""Reading inputs and keeping tables in a folder-based store.

A :class:`TableStore` maps ``namespace.table`` names to Parquet folders under
one root.  Namespaces are folders created on first write.  Writes are Spark
writes, so they run on the executors and never pass rows through the driver.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Of tables whose partitions are replaced, which are written often and read in part.
PARTITION_CODEC = "zstd"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a frame to SQL text under a session-scoped name."""
    df.createOrReplaceTempView(name)
    return df


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath, hpath.getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a folder or file exists on the cluster file system."""
    hpath, fs = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def has_rows_stored(spark: SparkSession, path: str) -> bool:
    """True when a folder holds a Parquet file; a stopped first write leaves none."""
    hpath, fs = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        found = str(files.next().getPath())
        if found.endswith(".parquet") and "/_temporary/" not in found and "/.spark-staging" not in found:
            return True
    return False


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` that a Spark write has completed."""
    hpath, fs = _jvm_path(spark, path)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    return [s.getPath().getName() for s in found if path_exists(spark, f"{s.getPath()}/_SUCCESS")]


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents on the cluster file system."""
    hpath, fs = _jvm_path(spark, path)
    fs.mkdirs(hpath)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run."""
    hpath, fs = _jvm_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


@dataclass(frozen=True)
class TableStore:
    """Parquet tables kept as ``<root>/<namespace>/<table>`` folders."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        namespace, _, table = name.rpartition(".")
        namespace = namespace or "default"
        return f"{self.root}/{namespace}/{table}"

    def create_namespace(self, name: str) -> None:
        """Create the namespace folder of ``namespace.table`` if missing."""
        namespace = name.rpartition(".")[0] or "default"
        make_dirs(self.spark, f"{self.root}/{namespace}")

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def has_rows(self, name: str) -> bool:
        return has_rows_stored(self.spark, self.path(name))

    def finished(self, name: str) -> bool:
        """True when the last full write of a table ran to its end."""
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table's rows and schema; returns the table as written."""
        self.create_namespace(name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Add rows to a table, creating it on first use."""
        self.create_namespace(name)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def create_like(self, df: DataFrame, name: str) -> DataFrame:
        """Create an empty table with another frame's column names and types."""
        return self.overwrite(df.limit(0), name)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite a table with rows that may be read from the table itself."""
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(staging)
        self.overwrite(self.spark.read.schema(df.schema).parquet(staging), name)
        remove_own_path(self.spark, staging)
        return self.read(name)

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> DataFrame:
        """Replace only the partitions that ``df`` holds rows for.

        ``df`` may be derived from the table itself: it is first written in
        full to a folder beside the table.  If the run stops while partitions
        are being replaced, :meth:`finish_replacing` completes it from there.
        """
        waiting = f"{self._waiting(name)}/{uuid.uuid4().hex}"
        df.write.option("compression", PARTITION_CODEC).partitionBy(*partition_by).parquet(waiting)
        self._replace_from(waiting, df.schema, name, partition_by)
        remove_own_path(self.spark, waiting)
        return self.read(name)

    def empty_partition(self, name: str, values: dict[str, str | None], columns: T.StructType) -> None:
        """Replace one partition, whose other columns are ``columns``, by no rows."""
        folder_of = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
        folder = "/".join(folder_of(column, value) for column, value in values.items())
        self.spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{self.path(name)}/{folder}")

    def finish_replacing(self, name: str, partition_by: list[str]) -> int:
        """Complete replacements that earlier runs wrote in full but did not finish.

        Their folders stay, marked as done; returns how many there were.
        """
        folder, fs = _jvm_path(self.spark, self._waiting(name))
        found = 0
        for status in fs.listStatus(folder) if fs.exists(folder) else []:
            path = str(status.getPath())
            if path_exists(self.spark, f"{path}/_SUCCESS") and not path_exists(self.spark, f"{path}/_DONE"):
                if has_rows_stored(self.spark, path):
                    self._replace_from(path, self._text_partitions(path, partition_by), name, partition_by)
                make_dirs(self.spark, f"{path}/_DONE")
                found += 1
        return found

    def _waiting(self, name: str) -> str:
        return f"{self.root}/_waiting/{name}"

    def _text_partitions(self, path: str, partition_by: list[str]) -> T.StructType:
        """The stored schema with partition columns as the text they were written as."""
        stored = self.spark.read.option("mergeSchema", "true").parquet(path).schema
        return T.StructType([T.StructField(f.name, T.StringType() if f.name in partition_by else f.dataType) for f in stored])

    def _replace_from(self, path: str, schema: T.StructType, name: str, partition_by: list[str]) -> None:
        self.create_namespace(name)
        (
            self.spark.read.schema(schema)
            .parquet(path)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", PARTITION_CODEC)
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )
