"""Parquet tables: the input tables and the written layers."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from gradeline.session import shared_root


#: Layers and work tables are written once or twice per run and hold much text,
#: which takes about a quarter less room than with Spark's default compression.
COMPRESSION = "zstd"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw citation table: one row per violation cited at a visit."""
    return read_table(spark, data_dir, "citations")


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet, replacing whatever was at ``path``."""
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return path


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame reading it back.

    Later steps then start from the written files, which cuts the lineage
    and lets a lost executor be recovered from storage, not by recomputing.
    """
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


class WorkTables:
    """Intermediate tables of one job, in a fresh folder of the shared folder.

    Reading a written table cuts the lineage: after an executor is lost, Spark
    reads the table again. Results may still read from these tables, so they
    stay until ``drop`` or until the Python process ends.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{shared_root(spark)}/{job}-{uuid.uuid4().hex}"
        atexit.register(self._clean)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path, compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        remove_folder(self.spark, f"{self.folder}/{name}")

    def _clean(self) -> None:
        context = self.spark.sparkContext
        if context._jsc is not None and not context._jsc.sc().isStopped():
            remove_folder(self.spark, self.folder)
