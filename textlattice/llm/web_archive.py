"""WARC archives that hold every payload once.

Pages often have the same content under several addresses.  The archive
keeps it in one ``response`` record; the other pages get ``revisit`` records
that refer to it.  Only headers are shuffled to find the copies: page ids and
payload digests, never page bodies.

A WARC record ends with two line breaks, so Spark's text files with that
separator are plain, uncompressed WARC files.  All records name the archive's
own ``warcinfo`` record, whose random id can't occur in a page: it serves as
the separator for reading, which lets Spark split large files anywhere.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..operators.skew import lookup
from ..session import work_path

LEAST_SHARED_BYTES = 1000
BREAK = "\r\n"
END = BREAK * 2
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _first_line(archive: str) -> str:
    return f"WARC/1.1{BREAK}WARC-Warcinfo-ID: <urn:uuid:{archive}>"


def find_revisits(pages: DataFrame, id_col: str, payload: Column, least_bytes: int) -> DataFrame:
    """``(id, refers_to)`` for every page whose payload another page's record holds."""
    spark = pages.sparkSession
    path = work_path(spark, "payload-digests")
    pages.select(F.col(id_col).alias("id"), F.unhex(F.sha1(payload)).alias("digest")).where(
        F.octet_length(payload) >= least_bytes).write.parquet(path)
    headers = spark.read.parquet(path)
    originals = headers.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("pages"))
    copies = lookup(headers, originals.where("pages > 1"), "digest", "pages", headers.count())
    return copies.where("id <> refers_to").select("id", "refers_to").distinct()


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", least_bytes: int = LEAST_SHARED_BYTES) -> None:
    """Write one WARC record per row of ``pages`` to the new folder ``path``.

    Of the pages with an equal payload of at least ``least_bytes`` bytes, the
    one with the largest id is the response; smaller payloads are always
    stored.  NULL html is an empty payload and a NULL address gives a record
    without target.  A page without an id, and each repeated row of a
    response, is a response of its own.  Other columns are not written.
    """
    spark, archive = pages.sparkSession, str(uuid.uuid4())
    payload = F.coalesce(html_col, F.lit(""))
    found = work_path(spark, "revisits")
    find_revisits(pages, id_col, payload, least_bytes).write.parquet(found)
    # Written first, so that Spark knows its size and moves page bodies only
    # if the revisits are too many to broadcast.
    revisits = spark.read.parquet(found)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).join(
        revisits, "id", "left")

    def record_id(page: str) -> Column:
        return F.concat(F.lit(f"<urn:warc-page:{archive}:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(END))
    revisit = F.col("refers_to").isNotNull()
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    blocks = rows.select("*", F.when(revisit, http).otherwise(F.concat(http, "payload")).alias("block"))
    fields = F.concat_ws(
        BREAK,  # leaves out NULL fields
        F.lit(_first_line(archive)),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), record_id("id")),
        F.lit(f"WARC-Date: {now}"),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.sha1("payload")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id("refers_to"))),
        F.when(revisit, f"WARC-Profile: {PROFILE}"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")))
    blocks.select(F.concat(fields, F.lit(END), "block")).write.option("lineSep", END).text(f"{path}/pages")
    content = f"software: textlattice{BREAK}format: WARC File Format 1.1{BREAK}"
    info = BREAK.join(["WARC/1.1", "WARC-Type: warcinfo", f"WARC-Record-ID: <urn:uuid:{archive}>", f"WARC-Date: {now}",
                       "Content-Type: application/warc-fields", f"Content-Length: {len(content)}"]) + END + content
    spark.range(1).select(F.lit(info)).write.option("lineSep", END).text(f"{path}/info")


def read_archive(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """The records of a folder written by ``write_archive``.

    Columns: ``page_id, url, record_type, payload, payload_bytes,
    payload_digest, refers_to``.  A revisit has a NULL payload; its size and
    digest are those of the page it refers to.  A response whose payload
    doesn't match its digest fails the read.
    """
    info = spark.read.option("lineSep", END).text(f"{path}/info").first()[0]
    archive = info.partition("<urn:uuid:")[2].partition(">")[0]
    records = spark.read.option("lineSep", _first_line(archive)).text(f"{path}/pages").where("value <> ''")

    def after_blank_line(text: str, head: str) -> Column:
        return F.substr(text, F.length(head) + len(END) + 1)

    def field(name: str, head: str = "head", value: str = r"[^\r\n]*") -> Column:
        found = F.regexp_extract(head, rf"\r\n{name}: ({value})", 1)
        return F.when(found != "", found)

    def page(name: str) -> Column:
        return field(name, value=rf"<urn:warc-page:{archive}:[^\r\n]*>").substr(
            F.lit(len(f"<urn:warc-page:{archive}:") + 1), F.length(field(name)) - len(f"<urn:warc-page:{archive}:>"))

    records = records.withColumn("head", F.substring_index("value", END, 1))
    records = records.withColumn("block", after_blank_line("value", "head"))
    records = records.withColumn("http", F.substring_index("block", END, 1))
    # Two line breaks end the record.
    body = after_blank_line("block", "http")
    records = records.select("head", "http", field("WARC-Type").alias("record_type"),
                             F.substr(body, F.lit(1), F.length(body) - len(END)).alias("body"))
    payload = F.when(F.col("record_type") == "response", F.col("body"))
    digest = field("WARC-Payload-Digest", value="sha1:[0-9a-f]+").substr(6, 40)
    identifier = page("WARC-Record-ID")
    return records.select(
        F.when(identifier != "", identifier).cast(id_type).alias("page_id"),
        field("WARC-Target-URI").alias("url"), "record_type", payload.alias("payload"),
        F.coalesce(F.octet_length(payload), field("Content-Length", "http").cast("int")).cast("long").alias("payload_bytes"),
        F.when(payload.isNull() | (F.sha1(payload) == digest), digest).otherwise(
            F.raise_error(F.lit("a payload differs from its digest"))).alias("payload_digest"),
        page("WARC-Refers-To").cast(id_type).alias("refers_to"))
