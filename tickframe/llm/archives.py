"""Web pages as WARC records, with repeated payloads stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.warc import register

# Payloads below this many bytes are stored again rather than referred to.
LEAST_REVISIT = 100
_ID = "urn:page:"


def write_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html") -> None:
    """Append one record per page to the archives in ``folder``.

    The payload is the page's HTML in UTF-8; null is empty.  Of pages with the
    same payload of at least ``LEAST_REVISIT`` bytes, those with the smallest
    id are responses and the others revisit it.  Pages with a null id are
    responses without a record id.
    """
    register(pages.sparkSession)
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "utf-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload"))
    rows = (rows.withColumn("payload_length", F.octet_length("payload").cast("long"))
            .withColumn("digest", F.sha2("payload", 256)))
    # Only digests that several pages share; groups shrink before they are shuffled.
    shared = (rows.where(F.col("payload_length") >= LEAST_REVISIT).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = F.col("id") > F.col("first")
    records = rows.join(shared, "digest", "left").select(
        F.concat(F.lit("<" + _ID), "id", F.lit(">")).alias("record_id"),
        F.when(revisits, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.lit(None).cast("string").alias("record_date"),
        F.when(revisits, F.concat(F.lit("<" + _ID), "first", F.lit(">"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), "payload_length",
        F.when(revisits, None).otherwise(F.col("payload")).alias("payload"))
    records.write.format("warc").mode("append").save(folder)


def read_pages(spark: SparkSession, folder: str, id_col: str = "page_id") -> DataFrame:
    """What the archives in ``folder`` say about each page.

    Returns ``id_col, payload_bytes, payload_digest, record_type`` and
    ``refers_to``.  Length and digest of responses are computed from the
    payload read back; those of revisits are the ones their headers give.
    """
    register(spark)
    records = spark.read.format("warc").load(folder)
    response = F.col("record_type") == "response"

    def number(column: str):
        return F.regexp_extract(column, _ID + r"(-?\d+)", 1).try_cast("long")

    return records.select(
        number("record_id").alias(id_col),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long")
        .alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.regexp_replace("payload_digest", "^sha256:", ""))
        .alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))
