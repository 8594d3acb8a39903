"""WARC archives: write crawled pages as records, read them back and join each capture.

A capture is a request, a response (or, where the payload is known already, a revisit) and a
metadata record.  The latter two name the response they belong to in WARC-Concurrent-To.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.frames import stored

BREAK = "\r\n\r\n"  # ends the headers of a record, and the record itself
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, page_id long, "
          "payload string, payload_bytes long, payload_digest string, block string")


def base32_sha1(text: Column) -> Column:
    """SHA-1 of a text in base 32: each 5 hexadecimal digits make 4 characters."""
    hexed = F.sha1(text.cast("binary"))
    value = [F.conv(F.substring(hexed, 5 * i + 1, 5), 16, 10).cast("int") for i in range(8)]
    digit = lambda v, shift: F.substr(F.lit(BASE32), F.shiftright(v, shift).bitwiseAND(31) + 1, F.lit(1))
    return F.concat(*[digit(v, shift) for v in value for shift in (15, 10, 5, 0)])


def record_id(page_id: Column, kind: str) -> Column:
    """A stable identifier, so that a task that runs again writes the same records."""
    h = F.md5(F.concat_ws(":", F.coalesce(page_id.cast("string"), F.lit("-")), F.lit(kind)).cast("binary"))
    cut = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cut), F.lit(">"))


def record(kind: str, own: Column, url: Column, media: str, block: Column, **headers: Column) -> Column:
    """One record without its final break; headers that are null are left out."""
    named = {"WARC-Type": F.lit(kind), "WARC-Record-ID": own, "WARC-Target-URI": url,
             "Content-Type": F.lit(media), **{k.replace("_", "-"): v for k, v in headers.items()},
             "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in named.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(BREAK), block)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write each page's capture to gzipped archives under ``path``, which must not exist.

    pages: ``page_id``, ``url``, ``html``; other columns are ignored.  A null html is empty.
    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest page_id
    is the response and the others revisit it.
    """
    own = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
                       F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", base32_sha1(F.col("html")))
    again = (own.where(F.octet_length("html") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_page"), F.count("*").alias("copies")).where("copies > 1")
             .select(F.col("digest").alias("known"), "first_page"))
    pages_known = own.join(again, F.col("digest") == F.col("known"), "left")
    revisit = F.coalesce(F.col("first_page") != F.col("page_id"), F.lit(False))
    me, url, page = record_id(F.col("page_id"), "response"), F.col("url"), F.col("page_id").cast("string")
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BREAK)
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    kept = F.when(revisit, record("revisit", me, url, "application/http; msgtype=response", http,
                                  WARC_Refers_To=record_id(F.col("first_page"), "response"), WARC_Payload_Digest=digest)
                  ).otherwise(record("response", me, url, "application/http; msgtype=response",
                                     F.concat(http, F.col("html")), WARC_Payload_Digest=digest))
    request = record("request", record_id(F.col("page_id"), "request"), url, "application/http; msgtype=request",
                     F.concat(F.lit("GET "), url, F.lit(" HTTP/1.1" + BREAK)), WARC_Concurrent_To=me)
    metadata = record("metadata", record_id(F.col("page_id"), "metadata"), url, "application/warc-fields",
                      F.concat(F.lit("page-id: "), F.coalesce(page, F.lit("")), F.lit("\r\n")), WARC_Concurrent_To=me)
    (pages_known.select(F.explode(F.array(request, kept, metadata)).alias("value"))
     .write.option("lineSep", BREAK).option("compression", "gzip").text(path))


def parse_record(headers: bytes, block: bytes) -> tuple:
    named = dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:])
    kind = named["WARC-Type"]
    page_id = payload = size = digest = None
    if kind == "response":
        body = block.partition(BREAK.encode())[2]
        payload, size = body.decode(), len(body)
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    elif kind == "metadata":
        value = block.decode().removeprefix("page-id: ").strip()
        page_id = int(value) if value else None
    return (named["WARC-Record-ID"], kind, named.get("WARC-Concurrent-To"), named.get("WARC-Refers-To"),
            named["WARC-Target-URI"], page_id, payload, size, digest, None if kind == "response" else block.decode())


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``, cut by its stated length, whatever its payload holds."""
    def parse(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, gap = b"", BREAK.encode()
        for part in parts:
            rest += b"".join(line.encode() + b"\n" for line in part["value"])
            rows, at = [], 0
            while (end := rest.find(gap, at)) >= 0:
                headers = rest[at:end]
                size = int(headers.rpartition(b"Content-Length: ")[2])
                begin = end + len(gap)
                if begin + size + len(gap) > len(rest):
                    break
                rows.append(parse_record(headers, rest[begin:begin + size]))
                at = begin + size + len(gap)
            rest = rest[at:]
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in RECORD.split(", ")])

    # gzipped files are read whole and in order, each by one task
    return spark.read.option("lineSep", "\n").text(path).mapInPandas(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``page_id``, ``target_uri``, ``response``, ``request``, ``metadata``.

    The last three are structs.  A request or metadata record that is missing leaves a null;
    a record written twice counts once; records without a response belong to no capture.
    """
    def beside(kind: str) -> DataFrame:
        return records.where(F.col("type") == kind).groupBy(F.col("concurrent_to").alias("record_id")).agg(
            F.min(F.struct("record_id", "page_id", "block")).alias(kind))

    answers = records.where("type in ('response', 'revisit')").groupBy("record_id").agg(
        F.min(F.struct(*[c for c in records.columns if c not in ("record_id", "concurrent_to", "page_id", "block")])).alias("response"))
    return answers.join(beside("request"), "record_id", "left").join(beside("metadata"), "record_id", "left").select(
        "record_id", F.col("metadata.page_id").alias("page_id"), F.col("response.target_uri").alias("target_uri"),
        "response", "request", "metadata")


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives and list their captures as read back.

    A revisit has no payload of its own: its size and digest are those of the response it
    refers to.  Rows that share a page_id are one capture.
    """
    write_archives(pages, path)
    records = stored(read_records(pages.sparkSession, path).drop("payload"))
    captures = assemble_captures(records).select(
        "record_id", "page_id", *[f"response.{c}" for c in ("type", "refers_to", "payload_bytes", "payload_digest")])
    first = captures.where("type = 'response'").select(
        F.col("record_id").alias("source"), F.col("page_id").alias("source_page"),
        F.col("payload_bytes").alias("source_bytes"), F.col("payload_digest").alias("source_digest"))
    return captures.join(first, F.coalesce("refers_to", "record_id") == F.col("source"), "left").select(
        "page_id", F.col("source_bytes").alias("payload_bytes"), F.col("source_digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.when(F.col("type") == "revisit", F.col("source_page")).alias("refers_to"))
