"""Intermediate tables in the cluster's shared checkpoint folder, where they survive the loss of an executor."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ebbtide.storage.folder import HadoopFolder

# Parquet options for tables that are processed downstream. Files are split across tasks only at row group boundaries,
# so with the default row group size a single task would get millions of rows while the others sit idle.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(2 << 20)}


def create_scratch_folder(spark: SparkSession) -> str:
    """A new empty folder under ``spark.checkpoint.dir``, removed when the application ends."""
    folder = HadoopFolder(
        spark, f"{_get_scratch_root(spark)}/ebbtide-{uuid.uuid4().hex}"
    )
    folder.create()
    folder.remove_on_exit()
    return folder.path


def create_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path inside a new scratch folder."""
    return f"{create_scratch_folder(spark)}/{name}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. An existing table is never overwritten."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch Parquet to compute it once and truncate its lineage; column pruning still applies."""
    return write_table(df, create_scratch_path(df.sparkSession, "rows"))


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ebbtide-"))
    return sc.getCheckpointDir()
