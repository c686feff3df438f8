"""A content-addressed WARC archive: payloads once, record headers apart.

The archive is a folder with two tables.  ``payloads`` holds the bytes of each
different page once, addressed by their SHA-256 digest; ``records`` holds the
exact header bytes of every WARC record with that address.  Joining the two
gives back every record byte for byte, and reading checks each payload against
its address.  A page that repeats a larger payload becomes a revisit record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genefold.llm.common import read_landed
from genefold.session import fresh_work_path

#: Payloads of at least this many bytes are recorded once; further pages with the same bytes revisit them.
LEAST_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _one_line(text: Column) -> Column:
    """Header values may not break the line."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\r\\n]+", " ")


def _header(crawled: str) -> Column:
    """The WARC header and the HTTP header of a record, up to where the payload starts."""
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    revisit = F.col("first_id").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), page, F.lit(">\r\nWARC-Date: "), F.lit(crawled),
        F.lit("\r\nWARC-Target-URI: "), _one_line(F.col("url")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"),
                                 F.lit(">\r\nWARC-Profile: " + REVISIT_PROFILE))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), block.cast("string"),
        F.lit("\r\n\r\n"), http,
    )


def write_archive(pages: DataFrame, folder: str, crawled: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to the archive at ``folder``.

    Of the pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, the
    one with the largest id is the response and the others revisit it; smaller
    payloads are all responses.  Null html is an empty payload.  Repeated rows
    each get their record, and those that share the largest id are all
    responses.  Further columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    hashed.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")
    rows = hashed.select("page_id", "url", "digest", F.sha1("payload").alias("sha1"),
                         F.octet_length("payload").cast("long").alias("payload_bytes"))
    firsts = rows.filter(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("largest"), F.count("*").alias("pages")).filter("pages > 1")
    first_id = F.when(~F.col("page_id").eqNullSafe(F.col("largest")), F.col("largest"))
    rows.join(firsts, "digest", "left").withColumn("first_id", first_id).select(
        _header(crawled).cast("binary").alias("header"), "digest").write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive, read from its header bytes and its payload.

    ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` (SHA-1 of the full payload), ``header`` and ``payload``
    (bytes).  A payload that does not match its address raises an error.
    """
    records = spark.read.schema("header binary, digest string").parquet(f"{folder}/records")
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{folder}/payloads")
    address = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    checked = payloads.select(address.alias("digest"), "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
                              F.sha1("payload").alias("payload_digest"))
    lines = F.col("header").cast("string")

    def field(name: str, value: str = "([^\\r]*)") -> Column:
        return F.regexp_extract(lines, f"\\r\\n{name}: {value}\\r\\n", 1)

    return records.join(checked, "digest").select(
        field("WARC-Record-ID", "<urn:page:(-?\\d*)>").try_cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?\\d*)>").try_cast("long").alias("refers_to"),
        "payload_bytes", "payload_digest", "header", "payload",
    )


def export_warc(records: DataFrame, folder: str) -> None:
    """Write the records of ``read_archive`` as WARC files, one for each partition.

    A revisit record ends after its HTTP header.  Each record is closed by two
    line breaks, which the text writer adds.
    """
    body = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    whole = F.concat(F.col("header").cast("string"), body)
    records.select(whole.alias("value")).write.option("lineSep", "\r\n\r\n").text(folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every landed page, read the archive back and describe its records."""
    archive = fresh_work_path(spark, "warc")
    write_archive(read_landed(spark, folder, "pages"), archive)
    return read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
