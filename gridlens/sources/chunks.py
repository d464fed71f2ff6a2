"""Tables that arrive as many files, some of which may be broken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_chunks(spark: SparkSession, folder: str, schema: StructType | str) -> tuple[DataFrame, DataFrame]:
    """Read the Parquet files of ``folder`` as one table and report on each file.

    Columns are matched by name; one that a file lacks is null in its rows.  A file that can't be read to
    its end loses all its rows, and no other file does.  Returns the table and a report with ``path``,
    ``rows`` and ``error`` (null for a whole file).

    A file's footer says how many rows it has.  Reading all columns while skipping what can't be read shows
    how many there are; files where both numbers agree are whole.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    files = listed.load(folder).select(_bare(F.col("path")).alias("path"))
    reader = spark.read.schema(struct).option("ignoreCorruptFiles", "true").option("recursiveFileLookup", "true")
    every = reader.option("pathGlobFilter", "*.parquet").parquet(folder)
    path = _bare(F.col("_metadata.file_path")).alias("path")
    promised = every.groupBy(path).agg(F.count("*").alias("promised"))
    # The hash is never null; it makes Spark read every value.
    found = every.groupBy(path).agg(F.count(F.xxhash64(*[F.col(c) for c in struct.names])).alias("rows"))
    counts = files.join(promised, "path", "left").join(found, "path", "left").collect()  # one row per file
    report, whole = [], []
    for file in sorted(counts, key=lambda r: r["path"]):
        error = None
        if file["promised"] is None:
            error = _open_error(spark, file["path"])
        elif file["promised"] != file["rows"]:
            error = f"only {file['rows'] or 0} of {file['promised']} rows can be read"
        report.append((file["path"], 0 if error else file["rows"] or 0, error))
        if not error:
            whole.append(file["path"])
    table = spark.read.schema(struct).parquet(*whole) if whole else spark.createDataFrame([], struct)
    return table, spark.createDataFrame(report, "path string, rows bigint, error string")


def _bare(path):
    """Spark writes local paths with one or three slashes behind ``file:``."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def _open_error(spark: SparkSession, path: str) -> str | None:
    """Why a file without any row can't be opened; null if it is merely empty."""
    try:
        spark.read.parquet(path).count()
    except Exception as error:  # whatever the reader raises is the file's error
        return str(error).splitlines()[0]
    return None
