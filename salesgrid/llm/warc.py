"""Web archives (WARC 1.1): writing pages as records, and reading them back.

Archives are compressed text files in which two line breaks end each record.
Spark writes and reads them with its own file handling, so they can lie in any
store that it reaches, and a failed task leaves no half-written archive.

Long payloads are split over a first record and continuation records. When
reading, these are grouped by the identifier of the first, put in order and
held against the total length that the last one states. Payloads are framed in
chunks, as they are when servers send pages of unknown length.

A payload that several pages share is stored once; the others are revisits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.tables import read
from salesgrid.session import scratch_path

BREAK = "\r\n"
RECORD_END = BREAK * 2
CHUNK_BYTES = 1 << 16
SEGMENT_BYTES = 1 << 20
_ID = "urn:page:"
# States that a revisit's payload has the digest of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32, as archives state digests."""
    # Five hexadecimal digits are four digits to base 32.
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _parts(data: str, size: int) -> str:
    """SQL for binary ``data`` in parts of ``size`` bytes; none for empty data."""
    return (f"transform(filter(sequence(0, (octet_length({data}) + {size - 1}) div {size}), i -> i * {size} < octet_length({data})), "
            f"i -> substring({data}, CAST(i * {size} + 1 AS int), {size}))")


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   text_column: str = "html", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one record for each page, its text in UTF-8 as the payload.

    Of pages with equal payloads, that with the largest id is a response and
    the others are revisits that refer to it. Null texts are empty payloads.
    Repeated rows of a response are responses too. Other columns are not read.
    Records are dated with the time of writing.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("payload"))
    digests = rows.select("id", sha1_base32(F.col("payload")).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.max("id").alias("first"))
    # Only ids and digests are joined by digest, which many pages may share.
    first_of = digests.join(firsts, "digest").select(F.col("id").alias("of"), "digest", "first").distinct()
    head = ("concat('HTTP/1.1 200 OK\\r\\nContent-Type: text/html; charset=utf-8\\r\\nX-Payload-Length: ', "
            "octet_length(payload), '\\r\\nTransfer-Encoding: chunked\\r\\n\\r\\n')")
    chunks = (f"array_join(transform({_parts('payload', CHUNK_BYTES)}, "
              "c -> concat(lower(hex(octet_length(c))), '\\r\\n', CAST(c AS string), '\\r\\n')), '')")
    placed = (rows.withColumn("digest", sha1_base32(F.col("payload")))
              .join(first_of.withColumnRenamed("digest", "of_digest"),
                    F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("of_digest"))))
    blocks = placed.selectExpr(
        "id", "url", "digest", "first", "id <=> first AS whole",
        f"CAST(if(id <=> first, concat({head}, {chunks}, '0\\r\\n\\r\\n'), {head}) AS binary) AS block").selectExpr(
        "*", "octet_length(block) AS total", f"posexplode({_parts('block', segment_bytes)}) AS (place, part)")

    def record_id(id_: str) -> str:
        return f"concat('<{_ID}', {id_}, ':', digest, '>')"

    header = {
        "WARC-Type": "if(place > 0, 'continuation', if(whole, 'response', 'revisit'))",
        "WARC-Record-ID": f"if(place > 0, concat('<{_ID}', id, ':', digest, ':', place + 1, '>'), {record_id('id')})",
        "WARC-Target-URI": r"regexp_replace(url, '[\r\n]', '')",
        "WARC-Date": "date_format(to_utc_timestamp(current_timestamp(), current_timezone()), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")",
        "WARC-Payload-Digest": "concat('sha1:', digest)",
        "WARC-Profile": f"if(whole OR place > 0, NULL, '{SAME_PAYLOAD}')",
        "WARC-Refers-To": f"if(whole, NULL, {record_id('first')})",
        "WARC-Segment-Number": f"if(total > {segment_bytes}, place + 1, NULL)",
        "WARC-Segment-Origin-ID": f"if(place > 0, {record_id('id')}, NULL)",
        "WARC-Segment-Total-Length": f"if(place > 0 AND (place + 1) * {segment_bytes} >= total, total, NULL)",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "octet_length(part)",
    }
    # Fields without a value are null and left out.
    lines = ", ".join(f"concat('{name}: ', {value})" for name, value in header.items())
    (blocks.selectExpr(f"concat(concat_ws('\\r\\n', 'WARC/1.1', {lines}), '\\r\\n\\r\\n', CAST(part AS string)) AS value")
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut files, given in pieces between double line breaks, into records by their lengths."""
    end = RECORD_END.encode()
    file, held, need = None, bytearray(), 0
    for batch in batches:
        found = []
        for path, piece in zip(batch.column("file"), batch.column("value")):
            if path != file:  # what is left of a file that was cut off is no record
                file, held, need = path, bytearray(), 0
            held += piece.as_py()
            held += end
            if not need:
                head = held[:-len(end)].decode("utf-8", "replace")
                fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.split(BREAK)[1:])}
                body = len(held)
                if not head.startswith("WARC/") or not fields.get("content-length", "").isdecimal():
                    held = bytearray()
                    continue
                need = body + int(fields["content-length"]) + len(end)
            if len(held) >= need:
                found.append((fields, bytes(held[body:need - len(end)])))
                del held[:need]
                need = 0
        text = lambda name: pa.array([f.get(name) for f, _ in found], pa.string())
        number = lambda name: pa.array([int(f[name]) if name in f else None for f, _ in found], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [text("warc-type"), text("warc-record-id"), text("warc-target-uri"), text("warc-payload-digest"),
             text("warc-refers-to"), text("warc-segment-origin-id"), number("warc-segment-number"),
             number("warc-segment-total-length"), pa.array([b for _, b in found], pa.binary())],
            ["type", "record_id", "url", "digest", "refers_to", "origin", "segment", "total", "block"])


def _dechunk(data: bytes) -> bytes | None:
    """The content of chunked transfer framing; None if it breaks off."""
    parts, at = [], 0
    while (line := data.find(b"\r\n", at)) >= 0:
        try:
            size = int(data[at:line].partition(b";")[0], 16)
        except ValueError:
            return None
        if not size:
            return b"".join(parts)
        at = line + 2 + size + 2
        if at > len(data):
            return None
        parts.append(data[line + 2:at - 2])
    return None


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each record's segments, check their length and take the payload out of its framing."""
    for batch in batches:
        lengths, payloads = [], []
        for total, parts in zip(batch.column("total"), batch.column("parts")):
            block = b"".join(part["block"] for part in parts.as_py())
            head, _, body = block.partition(RECORD_END.encode())
            fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n"))}
            whole = total.as_py() in (None, len(block)) and [p["segment"].as_py() for p in parts] == list(range(1, len(parts) + 1))
            chunked = fields.get(b"transfer-encoding", b"").lower() == b"chunked"
            payloads.append(None if not whole else _dechunk(body) if chunked and body else body)
            stated = fields.get(b"x-payload-length", b"")
            lengths.append(int(stated) if stated.isdigit() else None)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(lengths, pa.int64()), pa.array(payloads, pa.binary())],
                                         [*batch.schema.names[:-2], "stated_length", "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the compressed archives at ``path``, segments put together.

    Returns ``type``, ``record_id``, ``url``, ``digest`` and ``refers_to`` as
    stated, ``stated_length`` (of the whole payload, also for revisits) and
    ``payload``, null where segments are missing, do not add up to the stated
    length, or hold broken framing. What is no record is passed over.
    """
    pieces = spark.read.option("lineSep", RECORD_END).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    records = pieces.mapInArrow(_records, "type string, record_id string, url string, digest string, refers_to string, "
                                          "origin string, segment long, total long, block binary")
    names = ["type", "record_id", "url", "digest", "refers_to"]
    part = F.struct(F.coalesce("segment", F.lit(1)).alias("segment"), "block")
    single = records.where("segment IS NULL").select(*names, F.lit(None).cast("long").alias("total"), F.array(part).alias("parts"))
    # Repeated pages repeat each of their segments.
    joined = (records.where("segment IS NOT NULL").groupBy(F.coalesce("origin", "record_id").alias("record"))
              .agg(*(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in names), F.max("total").alias("total"),
                   F.sort_array(F.collect_set(part)).alias("parts"), F.count_if(F.col("segment") == 1).alias("copies"))
              .select(*names, "total", "parts", F.expr("explode(sequence(1L, greatest(copies, 1L)))")).drop("col"))
    fields = ", ".join(f"{n} string" for n in names)
    return single.unionByName(joined).mapInArrow(_decode, f"{fields}, stated_length long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives of all pages hold for each page, once written and read back."""
    path = scratch_path(spark, "archives")
    write_archives(read(spark, data_dir, "pages"), path)
    page = lambda record: F.regexp_extract(record, f"{_ID}(-?[0-9]+):", 1).try_cast("long")
    response = F.col("type") == "response"
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("stated_length")).cast("long").alias("payload_bytes"),
        F.when(response, sha1_base32(F.col("payload"))).otherwise(F.substring_index("digest", ":", -1)).alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
