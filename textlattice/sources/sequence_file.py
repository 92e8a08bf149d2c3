"""Block-compressed Hadoop SequenceFile output.

PySpark's own ``saveAsNewAPIHadoopFile`` pickles rows through Python and
turns small integers into ``IntWritable``, which a file declared with
``LongWritable`` values rejects.  This writer keeps the rows in the JVM: the
DataFrame is viewed as a typed ``(String, Long)`` or ``(String, String)``
dataset and converted to Hadoop writables there.  The bridge uses py4j, so
it needs a classic (non-Connect) session; everything that touches the JVM
lives in this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

TEXT = "org.apache.hadoop.io.Text"
LONG_WRITABLE = "org.apache.hadoop.io.LongWritable"
OUTPUT_FORMAT = "org.apache.hadoop.mapred.SequenceFileOutputFormat"
CODEC = "org.apache.hadoop.io.compress.DefaultCodec"


def write_sequence_file(df: DataFrame, path: str, key: str, value: str,
                        value_type: str = "long") -> None:
    """Write ``(Text key, LongWritable|Text value)`` records, one file per partition.

    Records are written in partition order, so sort or shard the DataFrame
    first.  Output is block-compressed with Hadoop's default codec, through
    Hadoop's output committer (task retries cannot leave partial files).
    Fails if ``path`` exists.
    """
    if value_type not in ("long", "text"):
        raise ValueError("value_type must be 'long' or 'text'")
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    encoders = jvm.org.apache.spark.sql.Encoders
    if value_type == "long":
        typed = df.select(F.col(key).cast("string"), F.col(value).cast("bigint"))
        encoder = encoders.tuple(encoders.STRING(), encoders.LONG())
        value_class = LONG_WRITABLE
    else:
        typed = df.select(F.col(key).cast("string"), F.col(value).cast("string"))
        encoder = encoders.tuple(encoders.STRING(), encoders.STRING())
        value_class = TEXT
    pairs = getattr(typed._jdf, "as")(encoder).rdd()
    python_api = jvm.org.apache.spark.api.python
    converter = python_api.JavaToWritableConverter()
    writables = python_api.PythonHadoopUtil.convertRDD(pairs, converter, converter)
    pair_rdd = jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(writables.toJavaRDD())

    cls = jvm.java.lang.Class.forName
    pair_rdd.saveAsHadoopFile(path, cls(TEXT), cls(value_class), cls(OUTPUT_FORMAT), cls(CODEC))


def read_sequence_file(spark: SparkSession, path: str, key: str = "key",
                       value: str = "value", value_type: str = "long") -> DataFrame:
    """Read ``(Text, LongWritable|Text)`` SequenceFiles as a DataFrame."""
    value_class = LONG_WRITABLE if value_type == "long" else TEXT
    rdd = spark.sparkContext.sequenceFile(path, TEXT, value_class)
    schema = StructType([
        StructField(key, StringType(), True),
        StructField(value, LongType() if value_type == "long" else StringType(), True),
    ])
    return spark.createDataFrame(rdd, schema)
