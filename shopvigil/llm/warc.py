"""Web archives (WARC 1.1): writing crawled pages, and reading captures back.

A capture is written as up to three records: the request, the response and
metadata of the crawl.  Request and metadata name the response in their
``WARC-Concurrent-To`` field; reading brings the records together by this name.
A page whose payload another one has too is written as a revisit of that one,
without the payload.

Archives are gzip files.  Spark reads such a file in one task from start to
end, so a record needs no more memory than its own length, and a payload that
looks like the start of a record is told apart by the declared lengths.
"""

from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Payloads of fewer bytes are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000

#: Bits that mark the values occurring more than once, in at most half a million rows of 64.
_MARKS = 1 << 25

_VERSION = "WARC/1.1\r\n"
#: Parts an archive into records; the rest of the line is the minor version.
_START = "WARC/1."
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD = ("record_id string, record_type string, concurrent_to string, target_uri string, "
           "date string, refers_to string, payload_digest string, payload_bytes long, "
           "http_header string, fields map<string,string>, payload binary")


def _record_id(capture: Column, kind: str) -> Column:
    name = F.md5(F.concat(capture, F.lit(f"/{kind}")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column | str, fields: dict[str, Column | str], block: Column) -> Column:
    """One record as text; a field whose value is null is left out."""
    fields = {"WARC-Type": kind, **fields, "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value),
                      F.lit("\r\n")) for name, value in fields.items()]
    # The writer ends each record with the last line feed.
    return F.concat(F.lit(_VERSION), *[F.coalesce(line, F.lit("")) for line in lines],
                    F.lit("\r\n"), block, F.lit("\r\n\r"))


def _with_repeated(rows: DataFrame, value: Column) -> DataFrame:
    """``rows`` with a column ``repeated``: true if another row has the same ``value``.

    Values are looked up by hash in a small table of bits, so that rows stay
    where they are.  A few rows whose value is their own are marked too.
    """
    marks = (rows.select(F.xxhash64(value).alias("hash")).groupBy("hash").count().where("count > 1")
             .select(F.pmod("hash", F.lit(_MARKS)).alias("mark"))
             .groupBy(F.expr("mark div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(mark % 64)))").alias("bits")))
    return (rows.withColumn("mark", F.pmod(F.xxhash64(value), F.lit(_MARKS)))
            .withColumn("word", F.expr("mark div 64")).join(F.broadcast(marks), "word", "left")
            .withColumn("repeated", F.expr("coalesce(getbit(bits, int(mark % 64)) = 1, false)"))
            .drop("mark", "word", "bits"))


def write_warc(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> None:
    """Write a capture of each page to new archives in the folder ``path``.

    ``date`` is the time of the crawl, like ``2026-03-02T00:00:00Z``.  Of the
    pages with one payload of at least ``MIN_REVISIT_BYTES`` bytes, the one
    with the largest id holds it and the others refer to it.  A null payload
    counts as empty.  Rows that repeat an id are captures of their own; rows
    without an id hold their payload themselves.  Control characters and
    spaces in a URL are percent-encoded; without a URL, the field is left out.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                         payload.alias("payload"))
    # Rows without an id are told apart, and dealt out, by what they hold.
    pages = pages.withColumn("digest", F.sha1(F.col("payload").cast("binary"))).withColumn(
        "key", F.coalesce(F.col("id").cast("string"), F.concat_ws("/", F.lit("none"), "url", "digest")))
    large = F.col("id").isNotNull() & (F.octet_length("payload") >= MIN_REVISIT_BYTES)
    # Only pages that may repeat another are shuffled; the rest is written from where it is read.
    pages = _with_repeated(pages, F.when(large, F.col("digest")).otherwise(F.concat_ws("/", "key", "digest")))
    alone, repeated = pages.where("not repeated"), pages.where("repeated")

    payloads = repeated.where(large).select("id", "digest")
    original = (payloads.groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    revisits = (payloads.join(original, "digest").where("id <> original")
                .select(F.col("id").cast("string").alias("key"), "digest", "original").distinct())
    # Numbering and join share their keys, so that whole pages are shuffled once.
    number = F.row_number().over(Window.partitionBy("key", "digest").orderBy("url"))
    pages = (repeated.withColumn("number", number).join(revisits, ["key", "digest"], "left")
             .unionByName(alone.withColumns({"number": F.lit(1), "original": F.lit(None).cast("long")}))
             .withColumn("capture", F.concat_ws("#", "key", "digest", F.col("number").cast("string"))))

    url = F.col("url")
    for code in (*range(33), 127):
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    host = F.regexp_extract("target", "://([^/?#]*)", 1)
    revisit = F.col("original").isNotNull()
    response_id = _record_id(F.col("capture"), "response")
    about = {"WARC-Date": date, "WARC-Target-URI": F.col("target")}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    with_ids = {"WARC-Concurrent-To": response_id}
    records = F.array(
        _record("request", {"WARC-Record-ID": _record_id(F.col("capture"), "request"), **with_ids, **about,
                            "Content-Type": "application/http;msgtype=request"},
                F.concat(F.lit("GET "), F.coalesce(F.regexp_extract("target", "://[^/?#]*([^#]*)", 1),
                                                   F.lit("")),
                         F.lit(" HTTP/1.1\r\nHost: "), F.coalesce(host, F.lit("")), F.lit("\r\n\r\n"))),
        _record(F.when(revisit, "revisit").otherwise("response"),
                {"WARC-Record-ID": response_id, **about,
                 "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
                 "WARC-Profile": F.when(revisit, _IDENTICAL),
                 "WARC-Refers-To": F.when(revisit, _record_id(
                     F.concat_ws("#", F.col("original").cast("string"), "digest", F.lit("1")), "response")),
                 "Content-Type": "application/http;msgtype=response"},
                F.when(revisit, http).otherwise(F.concat(http, "payload"))),
        _record("metadata", {"WARC-Record-ID": _record_id(F.col("capture"), "metadata"), **with_ids, **about,
                             "Content-Type": "application/warc-fields"},
                F.coalesce(F.concat(F.lit("page-id: "), F.col("id").cast("string"), F.lit("\r\n")), F.lit(""))))
    (pages.withColumn("target", url).select(F.explode(records).alias("value"))
     .write.option("compression", "gzip").option("lineSep", "\n").text(path))


def _fields(lines: str) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.split("\r\n") if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _digest(value: str | None) -> str | None:
    """A labelled SHA-1 in bare lower-case hex; archives write it in base 32 or hex."""
    label, _, digest = (value or "").partition(":")
    if label.lower() != "sha1":
        return None
    return base64.b32decode(digest.upper()).hex() if len(digest) == 32 else digest.lower()


def _parsed(head: str, block: bytes) -> dict:
    """A record as a row; the payload is the HTTP body, or the whole block of other records."""
    fields = _fields(head)
    kind = fields.get("warc-type")
    row = {"record_id": fields.get("warc-record-id"), "record_type": kind,
           "concurrent_to": fields.get("warc-concurrent-to"),
           "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
           "refers_to": fields.get("warc-refers-to"),
           "payload_digest": _digest(fields.get("warc-payload-digest")), "http_header": None,
           "fields": [], "payload": block}
    if fields.get("content-type", "").startswith("application/http"):
        http, _, row["payload"] = block.partition(b"\r\n\r\n")
        row["http_header"] = http.decode(errors="replace")
    elif fields.get("content-type") == "application/warc-fields":
        row["fields"] = list(_fields(block.decode(errors="replace")).items())
    row["payload_bytes"] = len(row["payload"])
    if kind == "response":
        row["payload_digest"] = hashlib.sha1(row["payload"]).hexdigest()
    elif kind == "revisit":
        # The stored header still tells the length of the payload that isn't stored.
        length = _fields(row["http_header"] or "").get("content-length")
        row["payload_bytes"] = int(length) if length else None
    return row


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the gzip archives in ``path``.

    Responses have the digest of the payload as read; revisits the digest and
    length that they declare.  With ``payloads=False`` that column is null.  A
    record that is cut short or longer than it declares raises an error.
    """
    schema = pa.schema([
        *[(c, pa.string()) for c in ("record_id", "record_type", "concurrent_to", "target_uri", "date",
                                     "refers_to", "payload_digest")],
        ("payload_bytes", pa.int64()), ("http_header", pa.string()),
        ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])

    def rows(batches):
        head, block, need = None, bytearray(), 0
        for batch in batches:
            found = []
            for stretch in batch["value"].to_pylist():
                if head is None:
                    if not stretch:
                        continue  # before the first record of a file
                    top, _, body = stretch.partition(b"\r\n\r\n")
                    head, block = top.partition(b"\r\n")[2].decode(errors="replace"), bytearray(body)
                    need = int(_fields(head)["content-length"])
                else:  # the payload itself looks like the start of a record
                    block += _START.encode() + stretch
                if len(block) >= need:
                    if block[need:] != b"\r\n\r\n":
                        raise ValueError(f"record is longer than it declares: {head}")
                    found.append(_parsed(head, bytes(block[:need])))
                    if not payloads:
                        found[-1]["payload"] = None
                    head = None
            yield pa.RecordBatch.from_pylist(found, schema)
        if head is not None:
            raise ValueError(f"record is cut short: {head}")

    return (spark.read.option("lineSep", _START).option("pathGlobFilter", "*.gz").text(path)
            .select(F.col("value").cast("binary").alias("value")).mapInArrow(rows, _RECORD))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``request``, ``response`` and ``metadata``.

    Records meet in one shuffle by the response's id, which request and
    metadata name as concurrent.  ``response`` may be a revisit.  What an
    archive lacks is null.
    """
    whole = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    capture = F.coalesce("concurrent_to", "record_id").alias("capture_id")
    kinds = {"request": ["request"], "response": ["response", "revisit"], "metadata": ["metadata"]}
    return (records.where(F.col("record_type").isin(*sum(kinds.values(), [])))
            .groupBy(capture).agg(*[
                F.first(F.when(F.col("record_type").isin(*types), whole), ignorenulls=True).alias(name)
                for name, types in kinds.items()]))
