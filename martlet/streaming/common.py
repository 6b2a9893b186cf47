"""Reading shop tables as streams and running a stream to completion."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martlet.schema import SPECS


#: Size of the files that a micro-batch takes. Each micro-batch has fixed costs, so many small files share one.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A shop table's files as a stream, with the declared schema.

    ``folder/name.parquet`` may be one file or a folder that keeps receiving
    files; each new file is picked up once (progress lives in the checkpoint).
    A micro-batch takes files of ``BATCH_BYTES`` together, or
    ``files_per_trigger`` files.
    """
    reader = spark.readStream.schema(SPECS[name].schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    path = os.path.join(folder, f"{name}.parquet")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # a single file: watch its folder for files of that name only
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_available(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> None:
    """Process everything available now through ``batch_fn`` (a foreachBatch
    sink) and stop. Progress is kept in ``checkpoint``: a rerun resumes after
    the last committed micro-batch, and a micro-batch that failed midway is
    replayed with the same id, so ``batch_fn`` must be idempotent."""
    query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(batch_fn).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
