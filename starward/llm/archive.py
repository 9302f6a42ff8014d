"""A content-addressed web archive.

Each page becomes a WARC record. Its payload goes into a store that keeps equal payloads once,
under a strong digest, and its exact headers go into a table of their own. Reading back joins the
two and rebuilds the original records. Of the records with one payload, that of the smallest page id
is the response and the others are revisits that refer to it.

The digest is SHA-256 with the payload's length. Reading verifies it: every stored payload is
hashed again, and one that doesn't match its address fails the read. Headers carry the SHA-1 that
the WARC format asks for, and a rebuilt record has to match that too.

Null html is an empty payload. A page id that occurs on several rows gives one record for each row, and null ids come
after all others: such a row is a revisit if any row with an id has its payload. A null URL is written as
``about:blank``. Other columns of the input aren't used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starward.session import scratch_path

BREAK = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of binary data in upper-case base 32: five hex digits are four base-32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def _address(payload: Column) -> Column:
    return F.concat(F.sha2(payload, 256), F.lit("-"), F.octet_length(payload).cast("string"))


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = "2024-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Archive every row of ``pages`` under ``path``, a new folder.

    ``payloads`` holds ``address`` and ``payload``, once per distinct payload; ``headers`` one row
    per record with its exact header text. Payloads under ``least_bytes`` are always responses.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.encode(F.col(f"`{html_col}`"), "utf-8"), F.lit(b""))
    rows = pages.select(F.col(f"`{id_col}`").alias("page_id"), F.coalesce(F.col(f"`{url_col}`"), F.lit("about:blank")).alias("url"), payload.alias("payload"))
    # Equal addresses mean equal payloads, so any of them will do. Copies are dropped before the shuffle.
    unique = rows.withColumn("address", _address(F.col("payload"))).groupBy("address").agg(F.min("page_id").alias("first_id"), F.first("payload").alias("payload"))
    unique.write.parquet(f"{path}/payloads")
    firsts = spark.read.parquet(f"{path}/payloads").select("address", "first_id")
    listed = rows.select("page_id", "url", _address(F.col("payload")).alias("address"), base32_sha1(F.col("payload")).alias("digest"), F.octet_length("payload").alias("n_bytes"))

    repeats = ~F.col("page_id").eqNullSafe(F.col("first_id")) & (F.col("n_bytes") >= least_bytes)

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(BREAK))

    def record_id(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), F.col("n_bytes").cast("string"), F.lit(BREAK * 2))
    body = F.octet_length(http) + F.when(repeats, 0).otherwise(F.col("n_bytes"))
    header = F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        line("WARC-Type", F.when(repeats, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(repeats, F.concat(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), line("WARC-Refers-To", record_id(F.col("first_id"))))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", body.cast("string")),
        F.lit(BREAK),
        http,
    )
    listed.join(firsts, "address").select(header.alias("header"), "address").write.parquet(f"{path}/headers")


def _field(name: str) -> Column:
    return F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived records, rebuilt from their headers and payloads.

    ``page_id``, ``url``, ``record_type``, ``refers_to``, the bytes of two forms of the record, and
    ``header_bytes``, where the payload starts in them: ``record`` as a WARC file holds it, in which a
    revisit has no payload, and ``original`` with the payload that the page had.
    """
    payloads = spark.read.parquet(f"{path}/payloads").withColumn("actual", _address(F.col("payload")))
    verified = F.when(F.col("actual") == F.col("address"), F.col("address")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("string"))
    records = spark.read.parquet(f"{path}/headers").join(payloads.select(verified.alias("address"), "payload"), "address")

    def page_number(name: str) -> Column:
        return F.regexp_extract(_field(name), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    head = F.encode("header", "utf-8")
    return records.select(
        page_number("WARC-Record-ID").alias("page_id"),
        _field("WARC-Target-URI").alias("url"),
        _field("WARC-Type").alias("record_type"),
        page_number("WARC-Refers-To").alias("refers_to"),
        F.when(_field("WARC-Type") == "response", F.concat(head, F.col("payload"))).otherwise(head).alias("record"),
        F.concat(head, F.col("payload")).alias("original"),
        F.octet_length(head).alias("header_bytes"),
    )


def payload_facts(records: DataFrame) -> DataFrame:
    """``records`` of ``read_archive`` without their bytes, but with the size and SHA-1 of each payload.

    Both are taken from the rebuilt record. One whose header names another digest fails the read.
    """
    payload = F.substring("original", F.col("header_bytes") + 1, F.octet_length("original"))
    named = F.regexp_extract(F.decode(F.substring("original", F.lit(1), F.col("header_bytes")), "utf-8"), r"\r\nWARC-Payload-Digest: sha1:(\w+)\r\n", 1)
    found = records.select("page_id", "url", "record_type", "refers_to", F.octet_length(payload).cast("long").alias("payload_bytes"), base32_sha1(payload).alias("payload_digest"), named.alias("named"))
    differs = F.raise_error(F.concat(F.lit("record differs from its digest "), F.col("named"))).cast("string")
    return found.withColumn("payload_digest", F.when(F.col("named") == F.col("payload_digest"), F.col("payload_digest")).otherwise(differs)).drop("named")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new folder of the shared checkpoint folder, rebuild all records and measure their payloads."""
    path = scratch_path(pages.sparkSession, "web-archive")
    write_archive(pages, path)
    return payload_facts(read_archive(pages.sparkSession, path))
