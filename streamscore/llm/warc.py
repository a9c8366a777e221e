"""WARC archives of web pages: writing, and reassembly on reading.

A page is a response record whose block is an HTTP message with chunked
transfer framing. Long blocks go into segments: a first record and
continuations that name it as their origin. A page whose payload an other page
already holds is a revisit record that refers to it. Reading groups segments by
origin, orders them by number, verifies the total length, and decodes the HTTP
framing.

Archives are written and read by Spark's text source, with the line between
records as separator, so files of any size are split and read in parallel and
no record is larger than a segment. Chunks end inside any text in a payload
that looks like a record's first line, so that it can't be taken for one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.llm.batches import slices
from streamscore.session import run_folder
from streamscore.sources.tables import read_table, write_side_table

VERSION = b"WARC/1.1"
SEGMENT_BYTES = 65_536  # of a record's block
CHUNK_BYTES = 16_384  # of HTTP transfer framing
LEAST_REVISIT_BYTES = 1000  # smaller payloads are stored again
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
HTTP_CHUNKED = HTTP + b"Transfer-Encoding: chunked\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id long, type string, origin string, segment int, total long, digest string, "
          "refers_to long, block binary")


def chunked(payload: bytes) -> bytes:
    """HTTP chunks of a payload."""
    parts = []
    for stretch in payload.replace(VERSION, VERSION[:4] + b"\0cut\0" + VERSION[4:]).split(
            b"\0cut\0") if VERSION in payload else [payload]:
        parts += [stretch[at:at + CHUNK_BYTES] for at in range(0, len(stretch), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of HTTP chunks; an error if the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 2 + size + 2
        if len(parts[-1]) != size or body[at - 2:at] != b"\r\n":
            raise ValueError("broken chunk in an HTTP message")


def record(kind: str, name: str, block: bytes, **fields: object) -> bytes:
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{name}>",
             "WARC-Date: 2026-01-01T00:00:00Z", "Content-Type: application/http;msgtype=response",
             *(f"WARC-{key.replace('_', '-')}: {value}" for key, value in fields.items()
               if value is not None), f"Content-Length: {len(block)}"]
    return VERSION + b"\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def page_records(page_id: int, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None) -> Iterator[bytes]:
    """The records of one page, without the empty lines that end them. They are
    named by page and payload, so equal rows have equal records."""
    name = f"{page_id}:{digest}"
    about = {"Target-URI": "".join((url or "about:blank").split()),
             "Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        yield record("revisit", name, HTTP + b"\r\n", **about, Profile=REVISIT_PROFILE,
                     Refers_To=f"<urn:page:{refers_to}:{digest}>")
        return
    block = HTTP_CHUNKED + chunked(payload)
    parts = [block[at:at + SEGMENT_BYTES] for at in range(0, len(block), SEGMENT_BYTES)]
    if len(parts) == 1:
        yield record("response", name, block, **about)
        return
    yield record("response", name, parts[0], **about, Segment_Number=1)
    for number, part in enumerate(parts[1:], 2):
        last = {"Segment_Total_Length": len(block)} if number == len(parts) else {}
        yield record("continuation", f"{name}:{number}", part, Segment_Number=number,
                     Segment_Origin_ID=f"<urn:page:{name}>", **last)


def parsed_record(text: bytes) -> tuple | None:
    """Fields of RECORD from a record's text; None if there is none."""
    head, _, rest = text.removeprefix(VERSION + b"\r\n").partition(b"\r\n\r\n")
    if not head.strip():
        return None
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
    block = rest[:int(fields["Content-Length"])]
    if len(block) != int(fields["Content-Length"]):
        raise ValueError(f"record {fields['WARC-Record-ID']} is cut short")
    number = {key: int(fields[key].strip("<>").removeprefix("urn:page:").split(":")[0]) for key in (
        "WARC-Segment-Number", "WARC-Segment-Total-Length", "WARC-Refers-To") if key in fields}
    origin = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])
    return (int(origin.strip("<>").removeprefix("urn:page:").split(":")[0]), fields["WARC-Type"], origin,
            number.get("WARC-Segment-Number"), number.get("WARC-Segment-Total-Length"),
            fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
            number.get("WARC-Refers-To"), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id long, url, html) as gzipped WARC files.

    Null html is an empty payload and null urls are about:blank; rows with a
    null page_id are left out. Of pages with equal payloads of at least
    LEAST_REVISIT_BYTES that with the largest id is stored."""
    rows = pages.where("page_id is not null").select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = write_side_table(
        rows.where(F.length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.min("page_id").alias("first"))
        .where("holder != first").select("digest", "holder"), f"{path}-shared")
    rows = rows.join(shared, "digest", "left").withColumn(
        "refers_to", F.expr("if(holder != page_id, holder, null)")).select(
            "page_id", "url", "digest", F.col("refers_to").cast("string"),
            F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            yield pd.DataFrame({"record": [
                part for row in batch.itertuples() for part in page_records(
                    row.page_id, row.url, row.payload, row.digest,
                    int(row.refers_to) if isinstance(row.refers_to, str) else None)]})

    rows.mapInPandas(records, "record binary").select(F.col("record").cast("string")).write.option(
        "lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, type, digest, refers_to, payload) of the pages in WARC files.

    Revisits have a null payload. Rows that were written repeatedly come back at
    least once, those in segments only once. A missing segment, a wrong total length or a
    digest that doesn't fit the payload is an error."""
    texts = spark.read.option("lineSep", "\r\n\r\n" + VERSION.decode() + "\r\n").text(path).select(
        F.col("value").cast("binary").alias("text"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        for batch in slices(batches):
            yield pd.DataFrame(filter(None, map(parsed_record, batch["text"])), columns=names)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            payloads = []
            for row in batch.itertuples():
                block = b"".join(part["block"] for part in row.parts)
                numbers = [part["segment"] for part in row.parts]
                if len(numbers) > 1 and (numbers != list(range(1, len(numbers) + 1))
                                         or len(block) != row.total):
                    raise ValueError(f"segments of page {row.page_id} are missing")
                payload = None
                if row.type == "response":
                    payload = unchunked(block.partition(b"\r\n\r\n")[2])
                    if hashlib.sha1(payload).hexdigest() != row.digest:
                        raise ValueError(f"payload of page {row.page_id} is damaged")
                payloads.append(payload)
            yield batch.drop(columns=["parts", "total"]).assign(payload=payloads)

    found = texts.mapInPandas(parse, RECORD)
    part = F.struct("segment", "block")
    single = found.where("segment is null").select(
        "page_id", "type", "digest", "refers_to", F.lit(None).cast("long").alias("total"),
        F.array(part).alias("parts"))
    segmented = found.where("segment is not null").groupBy("origin").agg(
        F.first("page_id").alias("page_id"), F.lit("response").alias("type"),
        F.max("digest").alias("digest"), F.max("refers_to").alias("refers_to"),
        F.max("total").alias("total"), F.sort_array(F.collect_set(part)).alias("parts"))
    return single.unionByName(segmented.drop("origin")).mapInPandas(
        decode, "page_id long, type string, digest string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page as it comes back from archives written of all pages: size and
    digest of its payload, and for revisits the page that holds it. Equal rows
    are one page."""
    path = run_folder(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    pages = write_side_table(read_archives(spark, path).select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"), "digest", "type",
        "refers_to").distinct(), f"{path}-pages")
    held = pages.where("type = 'response'").select(
        F.col("page_id").alias("refers_to"), "digest", "payload_bytes")
    # Only revisits look for the page that holds them.
    revisits = pages.where("type = 'revisit'").drop("payload_bytes").join(
        held, ["refers_to", "digest"])
    return pages.where("type = 'response'").unionByName(revisits).select(
        "page_id", "payload_bytes",
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to")
