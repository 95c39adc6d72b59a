"""Running word totals over a stream of text lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hitcount.operators.words import word_count
from hitcount.sources.storage import newest_complete, remove_folder


def start_word_totals(lines: DataFrame, output: str, checkpoint: str, text: str = "line",
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep running totals per word; after each micro-batch ``output`` holds the full table.

    The totals are streaming aggregation state in ``checkpoint`` (one row per
    distinct word); a restart resumes from it without losing or repeating
    lines.  Each micro-batch writes the whole table to a new folder in ``output``,
    and readers take the newest complete one, so a stop at any moment leaves a
    whole table.  The table before the last is removed if this run wrote it.
    """
    written: list[str] = []

    def each(batch_df: DataFrame, batch_id: int) -> None:
        folder = f"{output.rstrip('/')}/totals-{int(batch_id):012d}-{uuid.uuid4().hex}"
        batch_df.write.parquet(folder)
        written.append(folder)
        if len(written) > 2:
            remove_folder(batch_df.sparkSession, written.pop(0))

    totals = word_count(lines, text=text)
    writer = (totals.writeStream.outputMode("complete").foreachBatch(each)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_word_totals(spark: SparkSession, output: str) -> DataFrame:
    """The totals after the last micro-batch that was written whole."""
    return spark.read.parquet(newest_complete(spark, output)).select("word", "total")
