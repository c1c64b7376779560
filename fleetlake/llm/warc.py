"""Web pages written to WARC archives and read back.

Each page becomes a record that holds an HTTP response in chunked transfer framing.  A page
whose content another one has already becomes a revisit record that names the other and holds
no content.  Long responses are cut into segments: continuation records name the record that
they continue and their place in it.  Reading puts segments together again, checks lengths
and digests, and takes the framing off.

Archives are plain text files to Spark: records end where the next one's version line begins,
so one large archive can be read by many tasks.  The writer never lets content look like such
a line; it ends a chunk within it.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.texts import text_slices
from fleetlake.session import new_path, ship_package

VERSION = "WARC/1.1"
END = "\r\n\r\n"
CHUNK_BYTES = 1 << 13
#: Longer responses are cut into records of this length.
SEGMENT_BYTES = 1 << 15

READ_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload binary, "
               "payload_bytes long, payload_digest string, intact boolean")


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def frame_chunks(payload: bytes) -> bytes:
    """Chunked transfer framing in which the version line never appears."""
    version, chunks, start = VERSION.encode(), [], 0
    while start < len(payload):
        end = min(start + CHUNK_BYTES, len(payload))
        inside = payload.find(version, start, end + len(version))
        if inside >= 0:
            end = min(end, inside + 4)
        chunks.append(b"%x\r\n%b\r\n" % (end - start, payload[start:end]))
        start = end
    return b"".join([*chunks, b"0\r\n\r\n"])


def unframe_chunks(body: bytes) -> bytes:
    """The content of a chunked body; raises ValueError if chunks are missing or cut."""
    chunks, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0], 16)
        at = line + 2
        if not size:
            return b"".join(chunks)
        if body[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk isn't as long as it says")
        chunks.append(body[at:at + size])
        at += size + 2


def record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [VERSION, *(f"{name}: {value}" for name, value in fields.items() if value is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + END.encode() + block


def page_records(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> list[bytes]:
    """The records of one page; ``first`` is the page that has the same content already, if any."""
    digest = payload_digest(payload)
    names = [f"<urn:page:{'' if i is None else i}:{digest}>" for i in (page_id, first)]
    fields = {"WARC-Type": "response", "WARC-Record-ID": names[0], "WARC-Date": date,
              "WARC-Target-URI": None if url is None else quote(url, ":/?#[]@!$&'()*+,;=%~").replace(VERSION, "WARC%2F1.1"),
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    start = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": names[1], "WARC-Profile": profile}
        return [record(fields, f"{start}Content-Length: {len(payload)}{END}".encode())]
    block = f"{start}Transfer-Encoding: chunked{END}".encode() + frame_chunks(payload)
    if len(block) <= SEGMENT_BYTES:
        return [record(fields, block)]
    records = [record(fields | {"WARC-Segment-Number": 1}, block[:SEGMENT_BYTES])]
    for at in range(SEGMENT_BYTES, len(block), SEGMENT_BYTES):
        number = at // SEGMENT_BYTES + 1
        fields = {"WARC-Type": "continuation", "WARC-Record-ID": names[0].replace(">", f":{number}>"), "WARC-Date": date,
                  "WARC-Segment-Origin-ID": names[0], "WARC-Segment-Number": number,
                  "WARC-Segment-Total-Length": len(block) if at + SEGMENT_BYTES >= len(block) else None}
        records.append(record(fields, block[at:at + SEGMENT_BYTES]))
    return records


def with_first_holder(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Adds ``first``: the lowest id of other pages with the same text; null for that page itself and for unique texts.

    A text may have very many copies.  The few texts that hold a thousandth of all copies or more
    are looked up in every task, and their pages are spread evenly before the others are joined.
    """
    spark = pages.sparkSession
    pages = pages.withColumn("_same", F.sha1(F.col("text").cast("binary")))
    long_enough = F.octet_length("text") >= least_bytes
    groups = pages.filter(long_enough).groupBy("_same").agg(F.min("page_id").alias("_first"), F.count("*").alias("copies"))
    groups.filter("copies > 1").write.parquet(path := new_path(spark, "repeated-pages"))
    groups = spark.read.parquet(path)
    often = groups.agg(F.coalesce(F.sum("copies"), F.lit(0)) / 1000).first()[0]
    common = groups.filter(F.col("copies") >= often).select(F.col("_same").alias("_common"), F.col("_first").alias("_known"))
    others = groups.filter(F.col("copies") < often).select(F.col("_same").alias("_other"), "_first")
    pages = pages.join(F.broadcast(common), F.col("_same") == F.col("_common"), "left")
    spread = F.when(F.col("_common").isNull(), F.col("_same")).otherwise(F.monotonically_increasing_id().cast("string"))
    pages = pages.withColumn("_key", spread).join(others, F.col("_key") == F.col("_other"), "left")
    first = F.coalesce("_known", "_first")
    return pages.select("page_id", "url", "text", F.when(~first.eqNullSafe(F.col("page_id")), first).alias("first"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Writes a record for each page (``page_id``, ``url``, ``html``) to archives in the new folder ``path``.

    Of pages with equal contents of at least ``least_bytes`` bytes, that with the lowest id is stored
    and the others refer to it.  A null page is an empty one; a page with a null id refers to
    others but is never referred to.
    """
    ship_package(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            rows = zip(part.column(0).to_pylist(), part.column(1).to_pylist(), texts, part.column(3).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([r for row in rows for r in page_records(*row, date)], pa.binary())], ["value"])

    records = with_first_holder(pages, least_bytes).mapInArrow(run, "value binary")
    records.select(F.col("value").cast("string")).write.option("lineSep", END).text(path)


def assemble(segments: list[dict], total: int | None) -> bytes:
    """The whole block of a record; raises ValueError if a segment is missing or the length is wrong."""
    blocks = {s["number"]: s["block"] for s in segments}
    block = b"".join(blocks[n] for n in sorted(blocks))
    if sorted(blocks) != list(range(1, len(blocks) + 1)) or total not in (None, len(block)):
        raise ValueError("a segment is missing")
    return block


def read_block(kind: str, digest: str, segments: list[dict], total: int | None) -> tuple[bytes | None, int | None, str, bool]:
    """Payload, its length and digest, and whether all of it is there.  A revisit's payload is null."""
    try:
        head, _, body = assemble(segments, total).partition(END.encode())
        if kind == "revisit":
            return None, int(re.search(rb"(?im)^content-length: *(\d+)", head)[1]), digest, True
        chunked = re.search(rb"(?im)^transfer-encoding: *chunked", head)
        payload = unframe_chunks(body) if chunked else body
    except (ValueError, TypeError):
        return None, None, digest, False
    found = payload_digest(payload)
    return payload, len(payload), found, digest in ("", found)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages in all archives under ``path``, see ``READ_SCHEMA``; an empty folder has none.

    ``intact`` is false, and the payload null or unlike its digest, if segments or bytes are missing.
    Revisits have the length and digest of the payload that they refer to.  A page that was stored
    twice is read twice.
    """
    ship_package(spark)
    text = spark.read.schema("value string").option("lineSep", f"{VERSION}\r\n").text(path)
    head = F.substring_index("value", END, 1)

    def field(name: str) -> Column:
        return F.regexp_extract("head", rf"(?im)^{name}: *([^\r\n]*)", 1)

    length = field("Content-Length").try_cast("int")
    rows = text.filter("value != ''").withColumn("head", head).select(
        field("WARC-Type").alias("kind"), field("WARC-Record-ID").alias("name"), field("WARC-Target-URI").alias("url"),
        field("WARC-Refers-To").alias("other"), F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
        field("WARC-Segment-Origin-ID").alias("origin"), field("WARC-Segment-Number").try_cast("int").alias("number"),
        field("WARC-Segment-Total-Length").try_cast("long").alias("total"),
        F.substring(F.col("value").cast("binary"), F.octet_length("head") + 5, length).alias("block"), length.alias("length"))
    rows = rows.filter(F.col("kind").isin("response", "revisit", "continuation")).withColumn(
        "block", F.when(F.octet_length("block") == F.col("length"), F.col("block")))
    about = ["kind", "name", "url", "other", "digest"]
    whole = rows.filter("number IS NULL").select(
        *about, F.array(F.struct(F.lit(1).alias("number"), "block")).alias("segments"), "total", F.lit(1).cast("long").alias("copies"))
    first = F.col("number") == 1
    cut = rows.filter("number IS NOT NULL").groupBy(F.when(first, F.col("name")).otherwise(F.col("origin")).alias("of")).agg(
        *[F.max(F.when(first, F.col(c))).alias(c) for c in about], F.collect_list(F.struct("number", "block")).alias("segments"),
        F.max("total").alias("total"), F.count_if(first).alias("copies")).drop("of").filter("copies > 0")
    names = [part.split()[0] for part in READ_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                pages = []
                for row in batch.slice(start, 500).to_pylist():
                    ids = [re.match(r"<urn:page:(-?\d+):", row[c]) for c in ("name", "other")]
                    ids = [int(i[1]) if i else None for i in ids]
                    page = (ids[0], row["url"] or None, row["kind"], ids[1],
                            *read_block(row["kind"], row["digest"], row["segments"], row["total"]))
                    pages += [page] * row["copies"]
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
                yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pages], t) for i, t in enumerate(types)], names)

    return whole.unionByName(cut).mapInArrow(run, READ_SCHEMA)
