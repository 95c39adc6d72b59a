"""Storing and reading page-view tables and other outputs as Parquet.

Writes go to a staging folder beside the target and are renamed into place
only after every task succeeded, so a failed write leaves no partial table
and an existing table is never half-replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcount.schemas import PAGE_VIEW, PAGE_VIEW_FIELDS
from hitcount.sources.tables import read_checked


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def newest_complete(spark: SparkSession, parent: str) -> str:
    """The folder in ``parent`` that comes last by name among those Spark finished writing."""
    fs, jparent = _fs(spark, parent)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    done = [str(f.getPath()) for f in fs.listStatus(jparent) if fs.exists(path(f.getPath(), "_SUCCESS"))]
    if not done:
        raise FileNotFoundError(f"{parent} holds no complete table")
    return max(done)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders that they wrote in the same run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def non_null_guard(df: DataFrame, fields: tuple[str, ...], what: str) -> DataFrame:
    """Fail the running job on the first row with a null in ``fields``."""
    def guarded(name: str) -> Column:
        return F.when(F.col(name).isNull(),
                      F.raise_error(F.lit(f"{what}: field '{name}' is null"))) \
                .otherwise(F.col(name)).alias(name)
    return df.select(*[guarded(c) if c in fields else F.col(c) for c in df.columns])


def write_atomically(df: DataFrame, path: str, mode: str = "error",
                     partition_by: tuple[str, ...] = ()) -> str:
    """Write Parquet to ``path`` through a staging folder and rename it into place.

    ``mode`` is 'error' (refuse an existing folder) or 'overwrite' (replace
    it only after the new table is complete).  The replaced table is never
    deleted: it is moved aside to ``<path>.__replaced-<id>`` for rollback, and
    removing it is left to the owner of the data.  Returns ``path``.
    """
    if mode not in ("error", "overwrite"):
        raise ValueError("mode must be 'error' or 'overwrite'")
    spark = df.sparkSession
    fs, target = _fs(spark, path)
    if mode == "error" and fs.exists(target):
        raise FileExistsError(f"{path} already exists")
    staging = f"{path.rstrip('/')}.__staging-{uuid.uuid4().hex}"
    _, jstaging = _fs(spark, staging)
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(staging)
    except Exception:
        if fs.exists(jstaging):
            fs.delete(jstaging, True)
        raise
    if fs.exists(target):
        if mode == "error":
            fs.delete(jstaging, True)
            raise FileExistsError(f"{path} already exists")
        retired = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            f"{path.rstrip('/')}.__replaced-{uuid.uuid4().hex}")
        if not fs.rename(target, retired):
            raise OSError(f"cannot move {path} aside")
        if not fs.rename(jstaging, target):
            fs.rename(retired, target)
            raise OSError(f"cannot move new table into {path}")
    else:
        parent = target.getParent()
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
        if not fs.rename(jstaging, target):
            raise OSError(f"cannot move new table into {path}")
    return path


def write_page_views(df: DataFrame, path: str, mode: str = "error") -> str:
    """Store page views as Parquet in the ten-field order.

    Any null field fails the write before anything is committed; an existing
    folder is refused unless ``mode='overwrite'``.
    """
    ordered = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PAGE_VIEW.fields])
    guarded = non_null_guard(ordered, PAGE_VIEW_FIELDS, "page view cannot be stored")
    return write_atomically(guarded, path, mode)


def read_page_views(spark: SparkSession, path: str) -> DataFrame:
    """Read stored page views, failing unless the columns, order and types match."""
    return read_checked(spark, path, PAGE_VIEW)
