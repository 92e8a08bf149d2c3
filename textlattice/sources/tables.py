"""The corpus tables: declared schemas, batch reads and stream reads.

Tables are Parquet; a table's location is ``<folder>/<name>.parquet``,
either one file or a folder of part files.  Schemas are declared, never
inferred, so a scan reads only the columns a plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from .paths import is_directory

SCHEMAS: dict[str, StructType] = {
    # One document record per row: page id and body text.
    "articles": StructType([
        StructField("doc_id", LongType(), False),
        StructField("contents", StringType(), True),
    ]),
    # One row per line of the title file, title first.
    "page_titles": StructType([
        StructField("title", StringType(), False),
        StructField("doc_id", LongType(), True),
    ]),
    # One directed link citing -> cited per row.
    "cite_links": StructType([
        StructField("citing", LongType(), False),
        StructField("cited", LongType(), True),
    ]),
    # One row per response the index loader received.
    "index_responses": StructType([
        StructField("doc_id", LongType(), False),
        StructField("attempt", IntegerType(), False),
        StructField("host", StringType(), False),
        StructField("status_code", IntegerType(), True),
        StructField("body", StringType(), True),
        StructField("responded_at", TimestampType(), False),
    ]),
    # Raw item<TAB>count lines.
    "count_lines": StructType([
        StructField("line", StringType(), False),
    ]),
}

# Tables whose rows carry long text; spreading them over all cores pays off
# before tokenizing when the files hold only a few row groups.
TEXT_TABLES = frozenset({"articles"})


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               spread: bool | None = None) -> DataFrame:
    """Read one corpus table with its declared schema.

    ``spread`` (default: on for text tables) round-robins the rows over the
    cluster's cores when the files yield fewer scan tasks than cores.  Large
    inputs already split into many tasks and are left unshuffled.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    if spread is None:
        spread = name in TEXT_TABLES
    return spread_partitions(df) if spread else df


def spread_partitions(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame over all cores if it has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one corpus table as a stream of its Parquet files.

    New part files in the table's folder arrive as new micro-batches.  A
    table stored as a single file is streamed from its parent folder with a
    file-name filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.load(path)
    parent, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).load(parent)
