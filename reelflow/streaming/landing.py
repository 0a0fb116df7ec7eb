"""Stream landing: append the session stream to the bronze stream landing, exactly once.

The Parquet file sink records every committed micro-batch in its metadata log
(``_spark_metadata``) and the query records its source offsets in its
checkpoint, so a stopped query restarted on the same checkpoint resumes
after the last committed batch: rows are neither skipped nor written twice,
and files of a batch cut short by a stop are ignored by readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_stream_dir(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_landing(stream: DataFrame, landing_path: str, checkpoint_path: str,
                  available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start appending ``stream`` unchanged to the landing at ``landing_path``."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", landing_path).option("checkpointLocation", checkpoint_path))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """The committed rows of a stream landing (through the sink's metadata log)."""
    return spark.read.parquet(landing_path)
