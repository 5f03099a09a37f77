r"""Write captured web pages as WARC archives and read archives back as one nested row for each capture.

A capture is three records: the request, the response and a metadata record, where the first and last name the response
as concurrent to them. A payload of ``LEAST_SHARED`` bytes or more that several pages share is archived once, with the
page of the greatest identifier; for the others a revisit record refers to it.

Spark's text writer and reader carry the archives, so they can lie in any store that Spark knows, and a lost task is
simply run again. Each file is one gzip stream, which one task unpacks as it reads. Records are told apart by their
declared lengths, so a payload may hold anything, another archive included.

A null page has an empty payload. Line breaks and other control characters can't stand in a header and are cut from
URLs; a null URL is left out. Equal rows are captures of their own with equal record identifiers. A page without
identifier is never referred to, so pages that all lack one are archived in full. An empty table gives an empty archive.
Captures without request or metadata have null there; a record that is concurrent to no response is no capture.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railscope.llm.storage import stored
from railscope.session import ship_package, work_dir

#: Payloads with at least so many bytes are archived once.
LEAST_SHARED = 1000

#: Captures that one file holds at most.
FILE_CAPTURES = 50_000

VERSION = "WARC/1.1"

#: What every record begins with. It has no part that begins like the whole, as the reader's search for it asks.
MARK = b"WARC/1."

LINE, BLANK = "\r\n", "\r\n\r\n"


def payload(html: Column) -> Column:
    return F.coalesce(html, F.lit(""))


def record_id(page_id: Column, url: Column, digest: Column, kind: str) -> Column:
    """A URN of one of a page's records; the same for the same page in every run."""
    known = F.to_json(F.struct(F.lit(kind).alias("kind"), page_id.alias("page"), url.alias("url"), digest.alias("digest")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(known), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def fields(**values: Column) -> Column:
    """Header lines of all fields that aren't null; underscores in names stand for hyphens."""
    lines = [F.concat(F.lit(name.replace("_", "-") + ": "), value, F.lit(LINE)) for name, value in values.items()]
    return F.concat(*[F.coalesce(line, F.lit("")) for line in lines])


def record(kind: Column, block: Column, content_type: str, **named: Column) -> Column:
    """One record as text, without the line feed at its end."""
    length = F.octet_length(block).cast("string")
    return F.concat(F.lit(VERSION + LINE), fields(WARC_Type=kind, **named, Content_Type=F.lit(content_type), Content_Length=length),
                    F.lit(LINE), block, F.lit(BLANK[:-1]))


def archive_records(pages: DataFrame) -> DataFrame:
    """The records of all pages (``page_id``, ``url``, ``html``) as rows of ``value``, three for each page."""
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "")
    digest = F.sha1(payload(F.col("html")).cast("binary"))
    staged = pages.select("page_id", url.alias("url"), payload(F.col("html")).alias("html"), digest.alias("digest"))
    # Only payloads that several pages share: few rows beside the pages, which are joined to them and not shuffled then.
    shared = stored(staged.where(F.octet_length("html") >= LEAST_SHARED).groupBy(F.col("digest").alias("shared"))
                    .agg(F.max(F.struct("page_id", "url")).alias("first"), F.count("*").alias("held"))
                    .where("held > 1 and first.page_id is not null").drop("held"), "shared-payloads")
    known = staged.join(shared, F.col("digest") == F.col("shared"), "left")
    revisit = F.col("shared").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first.page_id"))
    own = record_id(F.col("page_id"), F.col("url"), F.col("digest"), "response")
    first = record_id(F.col("first.page_id"), F.col("first.url"), F.col("digest"), "response")
    common = {"WARC_Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
              "WARC_Target_URI": F.col("url")}
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}"), fields(
        Content_Type=F.lit("text/html; charset=utf-8"), Content_Length=F.octet_length("html").cast("string")), F.lit(LINE))
    response = record(
        F.when(revisit, "revisit").otherwise("response"), F.concat(http, F.when(revisit, "").otherwise(F.col("html"))),
        "application/http; msgtype=response", WARC_Record_ID=own, **common,
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")), WARC_Refers_To=F.when(revisit, first),
        WARC_Profile=F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    address = F.regexp_extract("url", r"^[^:/?#]*://([^/?#]*)([^#]*)", 1), F.regexp_extract("url", r"^[^:/?#]*://([^/?#]*)([^#]*)", 2)
    asked = F.concat(F.lit("GET "), F.when(address[1] == "", "/").otherwise(F.coalesce(address[1], F.lit("/"))),
                     F.lit(f" HTTP/1.1{LINE}"), fields(Host=address[0]), F.lit(LINE))
    request = record(F.lit("request"), asked, "application/http; msgtype=request",
                     WARC_Record_ID=record_id(F.col("page_id"), F.col("url"), F.col("digest"), "request"), **common, WARC_Concurrent_To=own)
    about = fields(page=F.col("page_id").cast("string"), original=F.when(revisit, F.col("first.page_id").cast("string")))
    metadata = record(F.lit("metadata"), about, "application/warc-fields",
                      WARC_Record_ID=record_id(F.col("page_id"), F.col("url"), F.col("digest"), "metadata"), **common, WARC_Concurrent_To=own)
    return known.select(F.explode(F.array(request, response, metadata)).alias("value"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write the captures of all pages as compressed archives into the new folder ``path``."""
    archive_records(pages).write.option("maxRecordsPerFile", 3 * FILE_CAPTURES).option("compression", "gzip").text(path)


def parsed_fields(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name; a repeated name keeps its last value."""
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return {name.decode(errors="replace").strip().lower(): value.decode(errors="replace").strip() for name, mark, value in pairs if mark}


def whole_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Header fields, block and completeness of each record, from a file's content cut wherever ``MARK`` stands."""
    held, size, head, start, length = [], 0, None, 0, 0
    for piece in pieces:
        if not held and not piece.strip():
            continue  # before the first record
        held += [MARK, piece]
        size += len(MARK) + len(piece)
        if head is None:
            text = b"".join(held)
            held, start = [text], text.find(b"\r\n\r\n") + 4
            if start < 4:
                continue
            head = parsed_fields(text[:start])
            length = int(head.get("content-length", 0))
        if size >= start + length:
            yield head, b"".join(held)[start : start + length], True
            held, size, head = [], 0, None
    if held:
        yield head or {}, b"".join(held)[start if head else 0 :], False


RECORD = "record_type string, record_id string, concurrent_to string, target_uri string, fields map<string,string>, " \
         "inner map<string,string>, payload binary, complete boolean"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the compressed archives at ``path``, with header fields by lower-case name.

    The payload is the block without its HTTP header. ``inner`` has the fields of that header, or of a block that is a list
    of fields. A record cut off by the end of its
    file isn't ``complete``. A record that can't be told to be one has a null type.
    """
    ship_package(spark)
    names = ("warc-type", "warc-record-id", "warc-concurrent-to", "warc-target-uri")
    types = [("record_type", pa.string()), ("record_id", pa.string()), ("concurrent_to", pa.string()), ("target_uri", pa.string()),
             ("fields", pa.map_(pa.string(), pa.string())), ("inner", pa.map_(pa.string(), pa.string())),
             ("payload", pa.binary()), ("complete", pa.bool_())]
    most = 4 << 20

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for head, block, complete in whole_records(
                piece.as_py() for batch in batches for piece in batch.column(0).cast(pa.large_binary())):
            inner, content = None, head.get("content-type", "")
            if content.startswith("application/http"):
                lines, _, block = block.partition(b"\r\n\r\n")
                inner = list(parsed_fields(lines).items())
            elif content.startswith("application/warc-fields"):
                inner = list(parsed_fields(block).items())
            rows.append((*map(head.get, names), list(head.items()), inner, block, complete))
            size += len(block)
            if size >= most or len(rows) >= 10_000:
                yield batch_of(rows)
                rows, size = [], 0
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, (_, kind) in zip(columns, types, strict=True)],
                                          [name for name, _ in types])

    return spark.read.option("lineSep", MARK.decode()).text(path).mapInArrow(parse, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row for each response or revisit, with the ``request`` and the ``metadata`` fields that are concurrent to it.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) are those of the full payload, which a revisit itself lacks.
    """
    kind = F.col("record_type")
    read = records.where(kind.isin("response", "revisit")).select(
        "record_id", "target_uri", "record_type", "fields", F.col("inner").alias("http"), "payload",
        F.when(kind == "revisit", F.col("inner")["content-length"].cast("long")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(kind == "revisit", F.regexp_replace(F.col("fields")["warc-payload-digest"], "^sha1:", ""))
        .otherwise(F.sha1("payload")).alias("payload_digest"))
    # One row for each response, however many records name it, so that the join can't multiply captures.
    sides = (records.where(kind.isin("request", "metadata") & F.col("concurrent_to").isNotNull())
             .groupBy(F.col("concurrent_to").alias("of"))
             .agg(F.max(F.when(kind == "request", F.struct("record_id", F.col("payload").cast("string").alias("payload")))).alias("request"),
                  F.max_by("inner", F.when(kind == "metadata", F.struct("record_id", "payload"))).alias("metadata")))
    # Sizes are estimated from compressed files here, which is no ground for a broadcast.
    return read.join(sides.hint("merge"), F.col("record_id") == F.col("of"), "left").select(
        "record_id", "target_uri", "payload_bytes", "payload_digest",
        F.struct("record_type", "fields", "http", "payload").alias("response"), "request", "metadata")


def archive_report(pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archives back and tell how each page's payload is held."""
    path = work_dir(pages.sparkSession, "web-archives")
    write_archives(pages, path)
    page, original = (F.col("metadata")[name].cast("long") for name in ("page", "original"))
    return captures(read_records(pages.sparkSession, path)).select(
        page.alias("page_id"), F.col("payload_bytes").cast("long").alias("payload_bytes"), "payload_digest",
        F.col("response.record_type").alias("record_type"), original.alias("refers_to"))
