"""Web archives: write pages as WARC records and read archives back safely.

A page can contain text that looks like the start of a record, so a reader that looks for the
version line finds false records inside payloads.  Here each task reports every place that
could start a record, with the place where its successor would start.  From the start of each
file, pointers are followed with doubling steps; only the places reached are records, and what
lies between two of them belongs to the first.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored

VERSION = "WARC/1.0\r\n"
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: States that a revisit stands for a payload with the same digest; the format asks for it.
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
HEX_TO_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in the base32 form that WARC digests use: every five hexadecimal digits give four characters."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), *HEX_TO_BASE32)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   records_per_file: int = 4096) -> None:
    """Write ``page_id, url, html`` as compressed WARC files below ``path``, a record for each row.

    Of rows with equal payloads of ``least_bytes`` or more, the one with the smallest page_id keeps
    its payload and the others become revisits that refer to it.  A NULL html is an empty payload.
    Rows without page_id are never referred to: they are revisits if any row with one has their
    payload.  A row repeated with its page_id is written again in the same way.
    """
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    size = F.octet_length("html")
    first = (rows.where(size >= least_bytes).groupBy(sha1_base32(F.col("html")).alias("digest"))
             .agg(F.min("page_id").alias("first_id")))
    rows = rows.withColumn("digest", sha1_base32(F.col("html"))).join(first, "digest", "left")
    revisits = F.coalesce((size >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id")), F.lit(False))
    block = F.concat(F.lit(HTTP), F.when(revisits, "").otherwise(F.col("html")))
    identity = lambda c: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">\r\n"))
    record = F.concat(
        F.lit(VERSION + "WARC-Type: "), F.when(revisits, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), identity("page_id"), F.lit(f"WARC-Date: {date}\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"),
        F.when(revisits, F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), identity("first_id"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(END), block)
    (rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


CANDIDATE = ("file string, at long, to long, type string, record_id string, refers_to string, declared string, "
             "length long, payload_bytes long, digest string, part binary")


def _payload(record: bytes, length: int) -> tuple[int, str]:
    """Size and digest of the payload of a record, given from behind its version line.

    It follows the two headers, of the record and of HTTP, within the stated length.
    """
    payload = record.partition(END.encode())[2][:length].partition(END.encode())[2]
    return len(payload), b32encode(sha1(payload).digest()).decode()


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Places after each version line with the place of the successor, if a header follows.

    A compressed file is read by one task from its start, so places are running totals of
    bytes.  A record whose content ends before the next version line is digested right here; of
    all others, and of what follows within their stated length, the text goes along.
    """
    file, at, open_until = None, 0, 0
    for batch in batches:
        found = []
        for name, part in zip(batch["file"], batch["value"], strict=True):
            if name != file:  # nothing stands before the first version line
                file, at, open_until = name, 0, 0
                continue
            head, _, block = part.partition(END.encode())
            fields = dict(re.findall(r"(?m)^([A-Za-z-]+): *(.*?)\r?$", head.decode(errors="replace")))
            length = fields.get("Content-Length", "")
            to, payload = None, (None, None)
            if length.isascii() and length.isdigit():
                to = at + len(VERSION) + len(head) + int(length) + 2 * len(END)
                if int(length) + len(END) <= len(block):
                    payload = _payload(part, int(length))
                else:
                    open_until = max(open_until, to)
            found.append((file, at, to, fields.get("WARC-Type"), fields.get("WARC-Record-ID"),
                          fields.get("WARC-Refers-To"), fields.get("WARC-Payload-Digest"),
                          None if to is None else int(length), *payload, part if at < open_until else None))
            at += len(VERSION) + len(part)
        yield pd.DataFrame(found, columns=[c.split()[0] for c in CANDIDATE.split(", ")])


def _mended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Payloads of records with version lines inside, from their pieces in order."""
    for batch in batches:
        found = [_payload(VERSION.encode().join(pieces), n) for pieces, n in zip(batch.pop("pieces"), batch.pop("length"), strict=True)]
        yield batch.assign(payload_bytes=[size for size, _ in found], digest=[digest for _, digest in found])


def reachable(places: DataFrame) -> DataFrame:
    """Of ``file, at, to``, the rows reached from place 0 of their file by following ``to``.

    After round n every place knows its successor 2^n steps on, and all places fewer than 2^n
    steps from the start are marked; the rounds grow with the logarithm of the records in a file.
    """
    rows = stored(places.select("file", "at", "to", (F.col("at") == 0).alias("reached")), "archive-chain")
    while rows.where(F.col("reached") & F.col("to").isNotNull()).limit(1).count():
        ahead = rows.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        marked = rows.where("reached").select("file", F.col("to").alias("at"), F.lit(True).alias("marked")).distinct()
        rows = stored(rows.join(ahead, ["file", "to"], "left").join(marked, ["file", "at"], "left").select(
            "file", "at", F.col("beyond").alias("to"), (F.col("reached") | F.col("marked").isNotNull()).alias("reached")),
            "archive-chain")
    return rows.where("reached").select("file", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives below ``path``: ``page_id, record_type, refers_to, payload_bytes, payload_digest``.

    Archives are read as bytes, so payloads may have any encoding or none.
    Size and digest are those of the payload as stored; a revisit has those of the response that it refers to.
    """
    parts = spark.read.option("lineSep", VERSION).text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    found = stored(parts.mapInPandas(_candidates, CANDIDATE), "archive-candidates")
    starts = reachable(found.select("file", "at", "to")).withColumn("start", F.col("at"))
    whole = found.join(starts, ["file", "at"]).where(F.col("digest").isNotNull())
    # what belongs to records with a version line inside is put together again
    texts = found.where(F.col("part").isNotNull()).select("file", "at", "part")
    broken = found.join(starts, ["file", "at"]).where(F.col("digest").isNull() & F.col("to").isNotNull()).select(
        "file", "start", F.col("to").alias("end"), "type", "record_id", "refers_to", "declared", "length")
    keys = ["file", "start", "type", "record_id", "refers_to", "declared", "length"]
    pieces = (broken.join(texts, "file").where((F.col("at") >= F.col("start")) & (F.col("at") < F.col("end")))
              .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("at", "part")))["part"].alias("pieces")))
    mended = pieces.drop("file", "start").mapInPandas(_mended, "type string, record_id string, refers_to string, declared string, "
                                                      "payload_bytes long, digest string")
    number = lambda c: F.regexp_extract(c, f"{RECORD_ID}(-?[0-9]+)", 1).try_cast("long")
    columns = [number("record_id").alias("page_id"), F.col("type").alias("record_type"), number("refers_to").alias("refers_to"),
               "payload_bytes", F.col("digest").alias("payload_digest"), F.substring_index("declared", ":", -1).alias("declared")]
    records = whole.select(*columns).unionByName(mended.select(*columns))
    originals = (records.where("record_type = 'response'").groupBy(F.col("payload_digest").alias("declared"))
                 .agg(F.max("payload_bytes").alias("original_bytes")))
    revisits = records.where("record_type = 'revisit'").join(originals, "declared", "left").select(
        "page_id", "record_type", "refers_to", F.col("original_bytes").alias("payload_bytes"),
        F.col("declared").alias("payload_digest"))
    return records.where("record_type <> 'revisit'").drop("declared").unionByName(revisits)
