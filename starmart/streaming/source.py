"""Streaming source over the delivered delta-file lines.

Delta lines land as Parquet files (one or more per delivery). The file
stream source picks new files up in arrival order, and its checkpoint
remembers which files were read, so a restarted query resumes after the
last processed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import DELTA_LINES_DDL


def _stream_path(spark: SparkSession, path: str) -> str:
    """A directory as is; a single file as a glob matching exactly that file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        stripped = path.rstrip("/")
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return path


def delta_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw delta lines stored at ``path`` (a folder of files or one file)."""
    # Files count however old they are: by default Spark skips those a week older than the newest one.
    reader = spark.readStream.schema(DELTA_LINES_DDL).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))
