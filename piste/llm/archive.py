"""A content-addressed web archive in WARC form.

Payload bytes are stored once for each SHA-256 digest, record headers separately and exactly as a WARC file holds
them. A record is its header followed by the payload of its digest, which a join brings together again. Both parts
are Parquet tables below one folder, written and read by all executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from piste.llm.batches import materialize

MIN_REVISIT_BYTES = 1000
VERSION = "WARC/1.1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str, value: Column) -> Column:
    """A header line, or null where the value is null. Line breaks inside a value become blanks."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), "[\r\n]+", " "))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one WARC record for each page (page_id, url, html) as the tables payload and header in a new folder.

    The payload is the html in UTF-8, empty where null. Of the records with equal payloads of at least
    ``min_revisit_bytes`` bytes, the one with the largest page_id is a response and the others revisit it; a null
    page_id revisits any other. All other records are responses. Repeated rows get a record each, and rows that
    share the response's page_id are responses, too. Pages do not say when they were fetched, so a record's date is the
    time of writing.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    stored = pages.groupBy("sha256").agg(F.first("payload").alias("payload"))
    stored.write.parquet(f"{folder}/payload")

    known = materialize(pages.select("page_id", "url", "sha256", F.octet_length("payload").alias("bytes"), F.sha1("payload").alias("sha1")))
    responses = known.filter(F.col("bytes") >= min_revisit_bytes).groupBy("sha256").agg(F.max("page_id").alias("response"))
    records = known.join(responses, "sha256", "left")
    revisits = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    header = F.concat_ws(
        "\r\n",
        F.lit(VERSION),
        _field("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))),
        _field("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisits, _field("WARC-Profile", F.lit(PROFILE))),
        F.when(revisits, _field("WARC-Refers-To", _record_id(F.col("response")))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        _field("Content-Length", F.when(revisits, 0).otherwise(F.col("bytes"))),
        F.lit("\r\n"),
    )
    records.select("page_id", "sha256", header.cast("binary").alias("header")).write.parquet(f"{folder}/header")


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The records' page_id, header, sha256, record_type and refers_to, read from the header bytes."""
    text = F.decode("header", "UTF-8")
    field = lambda name, value: F.nullif(F.regexp_extract(text, f"\r\n{name}: {value}\r\n", 1), F.lit(""))
    return spark.read.parquet(f"{folder}/header").select(
        "page_id",
        "header",
        "sha256",
        field("WARC-Type", "(\\w+)").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?\\d+)>").cast("bigint").alias("refers_to"),
    )


def verified_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads; reading fails if one does not match its SHA-256."""
    stored = spark.read.parquet(f"{folder}/payload")
    intact = F.assert_true(F.sha2("payload", 256) == F.col("sha256"), "a stored payload does not match its digest")
    return stored.filter(intact.isNull()).select("sha256", "payload")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as it stands in a WARC file: page_id, record_type, refers_to, record (binary), payload (binary).

    A revisit's record has no content of its own; its payload is that of the response.
    """
    own = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return read_headers(spark, folder).join(verified_payloads(spark, folder), "sha256").select(
        "page_id",
        "record_type",
        "refers_to",
        F.concat("header", own, F.lit(b"\r\n\r\n")).alias("record"),
        "payload",
    )
