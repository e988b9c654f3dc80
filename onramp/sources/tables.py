"""Reading stored tables and raw deliveries under explicit schemas.

Stored tables are always read with their schema given, never inferred: the
day label stays the `yyyy-MM-dd` string it was written as (not a DATE), a
NULL day partition reads back as NULL, and folders such as `format=parquet`
above the day partitions add no columns, because only the schema's columns
are selected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from onramp.sources import schemas


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table (one file or a partitioned folder) with exactly `schema`."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """As `read_table`, but a table folder that was never created (a
    partitioned write of no rows makes none) reads as an empty table."""
    from pyspark.errors import AnalysisException

    try:
        return read_table(spark, path, schema)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def read_registrations(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.USER_REGISTRATION)


def read_app_loads(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.APP_LOADED)


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivered lines kept as a table: (source_file, line_number, line)."""
    return read_table(spark, path, schemas.EVENT_LINES)


def read_event_files(spark: SparkSession, path: str) -> DataFrame:
    """The delivery manifest: (source_file, delivered_at, declared_lines)."""
    return read_table(spark, path, schemas.EVENT_FILES)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw JSON Lines files as (source_file, line) rows, one per text line.

    The text is kept whole so that the split can check each line itself; see
    `onramp.operators.split`. Files are split across tasks by size.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")
    )


def read_events_json(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """JSON Lines under the fixed seven-field schema, Spark's own JSON reader.

    Malformed lines become all-NULL rows (PERMISSIVE); a field of the wrong
    type is NULL alone. Extra reader options pass through.
    """
    return spark.read.options(mode="PERMISSIVE", **options).schema(schemas.RAW_EVENT).json(path)


def infer_events_json(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """JSON Lines with the schema discovered by Spark (columns sorted by name).

    Inference is a full pass over the input; lower `sampling_ratio` on large
    inputs. See `onramp.operators.lines.infer_event_schema` for a per-field
    report over a lines table.
    """
    return spark.read.option("samplingRatio", sampling_ratio).json(path)
