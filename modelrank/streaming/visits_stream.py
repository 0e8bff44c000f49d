"""Stop visits maintained continuously from arriving log files (Structured Streaming).

Each micro-batch of new files is merged into a visit store (see
:mod:`modelrank.streaming.daily_merge`) under its batch number.  A line counts however late
it arrives, and visits already written that it changes are replaced.  A batch that is run
again after a failure replaces its own rows, so restarts neither lose nor repeat lines.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelrank.plans.visits import log_table
from modelrank.session import new_output_dir
from modelrank.sources.textlog import LOG_SCHEMA
from modelrank.streaming.daily_merge import DEFAULT_BUCKETS, merge_lines, read_visits


def start(spark: SparkSession, landing_dir: str, job_dir: str, files_per_batch: int = 1000,
          available_now: bool = True, buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Start the visit stream over Parquet log files landing in ``landing_dir``.

    ``job_dir`` holds the visit store and the checkpoint; starting again with the same
    ``job_dir`` resumes.  With ``available_now`` the query ends once all files that have
    landed are merged.
    """
    # The stream needs the folder to exist, on whatever file system it is.
    spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(landing_dir)
    lines = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    trigger = {"availableNow": True} if available_now else {"processingTime": "5 minutes"}
    return (lines.writeStream.foreachBatch(lambda batch, number: merge_lines(batch, f"batch-{number}", job_dir, buckets))
            .option("checkpointLocation", os.path.join(job_dir, "checkpoint")).trigger(**trigger).start())


def land_in_order(log: DataFrame, landing_dir: str, files: int, first: int = 0,
                  last: int | None = None) -> None:
    """Replay a staged log table as ``files`` groups of arriving files in ``line_id`` order
    (groups ``first`` to ``last - 1`` of them), oldest lines first."""
    lo, hi = log.agg(F.min("line_id"), F.max("line_id")).first()
    if lo is None:
        return
    step = (hi - lo) // files + 1
    for i in range(first, files if last is None else last):
        part = log.where((F.col("line_id") >= lo + i * step) & (F.col("line_id") < lo + (i + 1) * step))
        part.write.mode("append").parquet(landing_dir)
        time.sleep(1.1)  # the file source orders files by their time, in seconds on some stores


def stop_visits_stream(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """Replay the staged log of ``data_dir`` through the visit stream.

    Half of the files land and are merged, the query stops, the other half lands, and the
    query resumes from its checkpoint; returns the visit table that the stream wrote.
    """
    job_dir = new_output_dir(spark, "visit-stream")
    landing = os.path.join(job_dir, "landing")
    log = log_table(spark, data_dir)
    for first, last in ((0, files // 2), (files // 2, files)):
        land_in_order(log, landing, files, first, last)
        start(spark, landing, job_dir).awaitTermination()
    return read_visits(spark, job_dir)
