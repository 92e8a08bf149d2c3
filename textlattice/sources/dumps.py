"""Loading a corpus from raw text dumps into typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.counts import key_part, parsed_count, value_part
from .tables import SCHEMAS, read_table, table_path
from .text import read_lines

DUMPS = ("articles", "page_titles", "cite_links")


def _fields(table: str) -> tuple[list[Column], Column]:
    """A dump line's values in the table's order, and whether its ids are usable."""
    first, second = key_part("line"), value_part("line")
    first_id, second_id = parsed_count(first), parsed_count(second)
    second_fits = (second == "") | second_id.isNotNull()
    return {
        "articles": ([first_id, second], first_id.isNotNull()),
        "page_titles": ([first, second_id], second_fits),
        "cite_links": ([first_id, second_id], first_id.isNotNull() & second_fits),
    }[table]


def parse_dump(lines: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """The typed rows of a dump's lines, and the lines set aside: ``(dump, line)``.

    A line is ``first<TAB>second``, split at its first tab.  An id is an optional
    sign and ASCII digits within signed 64 bits.  An empty id behind a title or
    a link is NULL; a line with any other malformed id is set aside.
    """
    values, usable = _fields(table)
    rows = lines.where(usable).select(*[v.alias(f.name) for v, f in zip(values, SCHEMAS[table])])
    return rows, lines.where(~usable).select(F.lit(table).alias("dump"), "line")


def load_dumps(spark: SparkSession, dumps_dir: str, out: str) -> str:
    """Load ``<dumps_dir>/<table>.txt`` (files or folders) into typed tables.

    Returns the folder of the tables, which every job can read.  Lines that
    are set aside go to ``<out>/quarantine``, with the name of their dump.
    """
    for table in DUMPS:
        rows, malformed = parse_dump(read_lines(spark, f"{dumps_dir.rstrip('/')}/{table}.txt"), table)
        rows.write.parquet(table_path(f"{out}/tables", table))
        malformed.write.mode("append").parquet(f"{out}/quarantine")
    return f"{out}/tables"


def loaded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(dump, doc_id, text, cited)``: all rows of the loaded tables together."""
    columns = {
        "articles": ["doc_id", "contents AS text", "CAST(NULL AS bigint) AS cited"],
        "page_titles": ["doc_id", "title AS text", "CAST(NULL AS bigint) AS cited"],
        "cite_links": ["citing AS doc_id", "CAST(NULL AS string) AS text", "cited"],
    }
    tables = [read_table(spark, tables_dir, t, spread=False).selectExpr(f"'{t}' AS dump", *columns[t]) for t in DUMPS]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])
