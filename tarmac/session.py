"""Where jobs put what they write: a folder under the cluster's shared checkpoint location."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs write nowhere else by default."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tarmac/{job}/{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting its lineage at a durable table.

    A lost executor then costs a re-read of this table, not a recomputation of every
    upstream step.
    """
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # With the schema given, a partitioned table without rows, and so without files, reads as empty.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
