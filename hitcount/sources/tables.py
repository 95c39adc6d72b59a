"""Reading the library's input tables from a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Readers check the stored schema against the declared one (names, order and
types), so a changed upstream table fails loudly instead of producing nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hitcount import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` and fail unless its columns match ``schema``."""
    df = spark.read.parquet(path)
    if not schemas.same_fields(df.schema, schema):
        raise ValueError(
            f"{path}: stored schema {df.schema.simpleString()} "
            f"differs from expected {schema.simpleString()}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; the library's own tables are schema-checked."""
    declared = {
        "access_log": schemas.ACCESS_LOG,
        "page_view_history": schemas.PAGE_VIEW,
        "text_lines": schemas.TEXT_LINES,
        "site_pages": schemas.SITE_PAGES,
        "ip_ranges": schemas.IP_RANGES,
        "visitor_reviews": schemas.VISITOR_REVIEWS,
    }
    path = table_path(data_dir, name)
    return read_checked(spark, path, declared[name]) if name in declared else spark.read.parquet(path)


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def page_view_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_view_history")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")
