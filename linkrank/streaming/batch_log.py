"""Restart-safe output of micro-batches.

Each ``foreachBatch`` call writes its rows to a folder named after its batch
id (``<root>/<name>/batch=<id>``), replacing whatever an interrupted earlier
attempt of the same batch left there. Structured Streaming's checkpoint
replays an unfinished batch with the same id and the same input files, so a
restart neither loses nor repeats rows. Readers see the whole log as one
Parquet table partitioned by ``batch``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchLog:
    """Append-only Parquet logs, one partition per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path(name)}/batch={batch_id}")

    def read(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """All logged rows of ``name`` (only batches below ``before`` if given), with ``batch``."""
        full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        try:
            rows = self.spark.read.schema(full).parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], full)
        return rows if before is None else rows.where(F.col("batch") < before)


# The file source skips a newly landed file whose modification time is more
# than this older than the newest file it has seen. Files copied with their
# original times must still be read, so the window is made long; the cost is
# that the source remembers every file name it has taken.
MAX_FILE_AGE = "36500d"


def file_stream(spark: SparkSession, folder: str, file_pattern: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files, or folders of them, named like ``file_pattern`` landing in ``folder``."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{file_pattern}")


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process every file available now in micro-batches, then stop.

    ``checkpoint`` records which files each batch took; rerunning with the
    same folder resumes after the last committed batch."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
