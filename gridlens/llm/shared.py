"""Tables and files in the folder that the driver and all executors share."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from gridlens.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, below the cluster's shared checkpoint folder.

    A session on this machine alone may leave ``spark.checkpoint.dir`` unset and gets a
    temporary folder; on a cluster the setting is required.
    """
    shared = checkpoint_dir(spark)
    if not shared:
        if not re.fullmatch(r"local(\[[\d*, ]+\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        shared = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(shared)
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps survive lost executors."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` (local, HDFS, S3, ...) and the path within it, for use inside tasks."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def one_per_task(rows: DataFrame) -> DataFrame:
    """Deal out a small table of files so that each row gets a task of its own."""
    return rows.repartition(max(1, rows.count()))
