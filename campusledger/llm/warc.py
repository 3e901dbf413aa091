"""WARC archives: written and read by Spark's text source, with record boundaries proved by following them.

A record starts with a magic line, but a payload may hold that line too. So every
magic line is only a candidate. Each names its successor by its declared length,
and the candidates that the start of the file reaches are the records.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusledger.session import ship_package, stored

MAGIC, BLANK = "WARC/1.1\r\n", "\r\n\r\n"
#: What a revisit record says about its payload: it equals that of the record referred to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8" + BLANK


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary or text in upper-case base32: eight digits for each ten hexadecimal ones."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame,
    path: str,
    smallest_revisit: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write one record per page into the folder ``path``, one archive per task.

    The payload is the column's UTF-8 bytes, null as empty. Of pages with equal
    payloads of at least ``smallest_revisit`` bytes the one with the largest id is
    a response and holds the payload; the others are revisits that name it. Ids
    are unique and not null.

    Only digests are shuffled to find equal payloads. The payloads themselves move
    just when there are more revisits than Spark broadcasts.
    """
    pages = pages.select(
        F.col(id_column).cast("bigint").alias("page_id"),
        F.regexp_replace(F.coalesce(F.col(url_column), F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"),
        F.coalesce(F.col(payload_column), F.lit("")).alias("payload"),
    )
    size = F.octet_length("payload")
    digests = pages.where(size >= smallest_revisit).select("page_id", F.sha1(F.col("payload").cast("binary")).alias("digest"))
    repeated = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = stored(digests.join(repeated, "digest").where("page_id < refers_to").select("page_id", "refers_to"), "revisits")

    again = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(_HTTP), F.when(again, "").otherwise(F.col("payload")))
    fields = F.concat(
        F.lit(MAGIC + "WARC-Type: "),
        F.when(again, "revisit").otherwise("response"),
        F.concat(F.lit("\r\nWARC-Record-ID: <urn:page:"), "page_id", F.lit(">\r\nWARC-Target-URI: "), "url"),
        F.coalesce(F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: <urn:page:"), "refers_to", F.lit(">")), F.lit("")),
        F.concat(F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("\r\nWARC-Payload-Digest: sha1:"), base32_sha1(F.col("payload").cast("binary"))),
        F.concat(F.lit("\r\nX-Payload-Length: "), size),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block),
    )
    records = pages.join(revisits, "page_id", "left").select(F.concat(fields, F.lit(BLANK), block))
    records.write.option("lineSep", BLANK).text(path)  # two line ends close a record


def chain(parts: pd.DataFrame) -> pd.DataFrame:
    """Offsets of the parts of one file, and which of them start a record that the file's start reaches.

    A part is what follows a magic line up to the next one; ``length`` is the
    length of the record that it would start, 0 if its header names none. Ways are
    doubled in each step, so their number grows with the logarithm of the file's.
    """
    parts = parts.sort_values(["split", "row"], ignore_index=True)
    ends = parts["size"].to_numpy().cumsum() + len(MAGIC) * np.arange(len(parts))
    offsets = np.concatenate([[0], ends[:-1]])  # of the magic line; the first part, before any, has none
    n = len(parts)
    target = offsets + parts["length"].to_numpy()
    successor = np.searchsorted(offsets[1:], target) + 1
    known = (successor < n) & (parts["length"].to_numpy() > 0)
    known &= offsets[np.minimum(successor, n - 1)] == target
    step = np.append(np.where(known, successor, n), n)
    reached = np.zeros(n + 1, bool)
    reached[1 if n > 1 and offsets[1] == 0 else n] = True
    for _ in range(n.bit_length()):
        reached[step[np.flatnonzero(reached)]] = True
        step = step[step]
    # a record that the file ends in is cut off
    record = reached[:n] & (parts["length"] > 0) & (target <= ends[-1])
    return parts.assign(offset=offsets, record=record, owner=np.maximum.accumulate(np.where(record, offsets, -1)))


def _field(name: str) -> Column:
    """A field of the column ``head``, without angle brackets; empty if it isn't there."""
    return F.regexp_extract("head", rf"(?im)^{name}: *<?(.*?)>?$", 1)


def _number(name: str) -> Column:
    return F.coalesce(_field(name).try_cast("bigint"), F.lit(0))


def _with_payload(parts: DataFrame) -> DataFrame:
    """Add ``head``, ``payload_bytes`` and ``payload_digest`` to parts with their ``value``."""
    head = F.substring_index("value", BLANK, 1)
    parts = parts.withColumn("head", F.when(head != F.col("value"), head).otherwise(""))
    start = F.octet_length("head") + len(BLANK) + 1
    parts = parts.withColumn("block", F.substring(F.col("value").cast("binary"), start, _number("Content-Length").cast("int")))
    http = F.substring_index(F.col("block").cast("string"), BLANK, 1)
    is_http = _field("Content-Type").startswith("application/http")
    payload = F.when(is_http, F.substring("block", F.octet_length(http) + len(BLANK) + 1, F.octet_length("block"))).otherwise(F.col("block"))
    parts = parts.withColumn("payload", payload)
    return parts.withColumns(
        {"payload_bytes": F.octet_length("payload").cast("bigint"), "payload_digest": base32_sha1(F.col("payload"))}
    ).drop("block", "payload")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of uncompressed archives: where it lies, its header's fields, and size and digest of its payload.

    Size and digest of a response are taken from the bytes read; a revisit repeats
    those of the payload that it stands for. A magic line inside a payload starts no
    record. From a damaged record on, the rest of its file has none.

    Large files are split over tasks. What is then put together for each file is
    some 300 bytes a record; payloads are read again only if they hold magic lines.
    """
    ship_package(spark)
    text = spark.read.option("lineSep", MAGIC).text(path)
    place = text.select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    length = len(MAGIC) + F.octet_length("head") + len(BLANK) + _number("Content-Length") + len(BLANK)
    parts = _with_payload(place).select(
        *("path", "split", "row", "payload_bytes", "payload_digest"),
        F.octet_length("value").cast("bigint").alias("size"),
        F.xxhash64("value").alias("content"),
        F.when(F.col("head") != "", length).otherwise(0).cast("bigint").alias("length"),
        _field("WARC-Record-ID").alias("record_id"),
        _field("WARC-Type").alias("record_type"),
        _field("WARC-Target-URI").alias("target_uri"),
        F.nullif(_field("WARC-Refers-To"), F.lit("")).alias("refers_to"),
        _number("X-Payload-Length").alias("named_bytes"),
        F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("named_digest"),
    )
    parts = stored(parts, "warc")
    kinds = ", ".join(f"{name} {kind}" for name, kind in parts.dtypes)
    parts = stored(parts.groupBy("path").applyInPandas(chain, f"{kinds}, offset bigint, record boolean, owner bigint"), "warc")

    records = parts.where("record")
    torn = records.where(F.col("length") > F.col("size") + len(MAGIC)).select("path", F.col("offset").alias("owner"))
    if not torn.isEmpty():
        pieces = parts.join(torn, ["path", "owner"]).select("path", "owner", "offset", "content")
        values = (
            text.select(F.xxhash64("value").alias("content"), "value")
            .join(pieces.select("content").distinct(), "content", "left_semi")
            .dropDuplicates(["content"])
        )
        in_order = F.array_sort(F.collect_list(F.struct("offset", "value")))["value"]
        mended = pieces.join(values, "content").groupBy("path", "owner").agg(F.array_join(in_order, MAGIC).alias("value"))
        mended = _with_payload(mended).select(
            "path", F.col("owner").alias("offset"), F.struct("payload_bytes", "payload_digest").alias("whole")
        )
        whole = lambda name: F.coalesce(F.col("whole")[name], F.col(name))
        records = records.join(mended, ["path", "offset"], "left").withColumns(
            {name: whole(name) for name in ("payload_bytes", "payload_digest")}
        )
    revisit = F.col("record_type") == "revisit"
    return records.select(
        *("path", "offset", "length", "record_id", "record_type", "target_uri", "refers_to"),
        F.when(revisit, F.col("named_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("named_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
    )
