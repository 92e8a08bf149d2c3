"""Line-oriented text input and output.

``key<TAB>value`` text is split at its first tab with plain string
functions; the CSV reader is not used because it interprets quotes, drops
text after a second tab, skips blank lines and turns empty fields into NULL.
"""

from __future__ import annotations

import bz2
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.counts import key_part, value_part

# Text that is compressed at once, in bytes.
PACK_BYTES = 4 << 20


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``line`` per line of a file, folder or glob (LF, CR, CRLF)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def split_key_value(lines: DataFrame, line: str = "line") -> DataFrame:
    """Split each line at its first tab into ``key`` and ``value``.

    A line without a tab is the key with an empty value; later tabs stay in
    the value.  Quotes, spaces and CR are ordinary characters.
    """
    return lines.select(key_part(line).alias("key"), value_part(line).alias("value"))


def read_key_value(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key<TAB>value`` text files as ``(key, value)`` rows."""
    return split_key_value(read_lines(spark, path))


def _checked(field: Column, name: str, allow_tab: bool) -> Column:
    text = F.coalesce(field.cast("string"), F.lit(""))
    bad = text.contains("\n") | text.contains("\r")
    if not allow_tab:
        bad = bad | text.contains("\t")
    return F.when(bad, F.raise_error(F.concat(
        F.lit(f"{name} cannot be written as one text field: "), text))).otherwise(text)


def key_value_text(df: DataFrame, key: str, value: str,
                   allow_tab_in_key: bool = False) -> DataFrame:
    """The ``key<TAB>value`` line of each row as column ``value``.

    NULL is written as empty text.  A line break in either field, or a tab
    in the key (unless allowed), fails the job instead of writing a line
    that would read back differently.
    """
    k = _checked(F.col(key), "key", allow_tab_in_key)
    v = _checked(F.col(value), "value", True)
    return df.select(F.concat(k, F.lit("\t"), v).alias("value"))


def write_key_value(df: DataFrame, path: str, key: str, value: str,
                    allow_tab_in_key: bool = False) -> None:
    """Write ``key<TAB>value`` lines to a new folder; fails if it exists."""
    key_value_text(df, key, value, allow_tab_in_key).write.mode("errorifexists").text(path)


def write_sharded_key_value(df: DataFrame, path: str, key: str, value: str,
                            shards: int, allow_tab_in_key: bool = False, packed: bool = False) -> None:
    """Write ``key<TAB>value`` lines as ``shards`` files, hashed by key.

    Equal keys share a file and every file is sorted by key in UTF-8 byte
    order, then by value.  One task writes a file; ``packed`` halves what it has
    to fetch if the keys are long texts, for more computing time.
    """
    (shard_by_key(df, key, shards, order=[key, value], packed=packed)
     .transform(lambda d: key_value_text(d, key, value, allow_tab_in_key))
     .write.mode("errorifexists").text(path))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, whose last column is their shard, as ``(shard, rows)`` with many compressed rows each."""
    waiting, size = defaultdict(list), defaultdict(int)

    def packed(shard):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, waiting[shard][0].schema) as stream:
            for part in waiting.pop(shard):
                stream.write_batch(part)
        size.pop(shard)
        return pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()),
                                           "rows": pa.array([bz2.compress(sink.getvalue())], pa.binary())})

    for batch in batches:
        shards, rows = batch.column(batch.num_columns - 1), batch.select(range(batch.num_columns - 1))
        for shard in shards.unique().to_pylist():
            part = rows.filter(pa.compute.equal(shards, shard))
            waiting[shard].append(part)
            size[shard] += part.nbytes
            if size[shard] >= PACK_BYTES:
                yield packed(shard)
    for shard in list(waiting):
        yield packed(shard)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch.column(0):
            yield from pa.ipc.open_stream(bz2.decompress(rows.as_buffer()))


def shard_by_key(df: DataFrame, key: str, shards: int,
                 order: list[str] | None = None, packed: bool = False) -> DataFrame:
    """Hash-partition into exactly ``shards`` partitions, each sorted.

    With ``packed``, rows are shuffled in compressed packs, to the same partitions.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    if packed:
        marked = df.select("*", F.pmod(F.hash(key), F.lit(shards)).alias("_shard"))
        dealt = marked.mapInArrow(_pack, "shard int, rows binary").repartitionById(shards, "shard").select(
            "rows").mapInArrow(_unpack, df.schema)
    else:
        dealt = df.repartition(shards, key)
    return dealt.sortWithinPartitions(*(order or [key]))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read text shards back as ``(shard, key, value)``.

    ``shard`` is the part number in the file name, so rows can be checked
    against the file that holds them.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_name").alias("file_name"))
    shard = F.regexp_extract("file_name", r"part-(\d+)", 1).cast("int")
    return lines.select(shard.alias("shard"), key_part("value").alias("key"),
                        value_part("value").alias("value"))
