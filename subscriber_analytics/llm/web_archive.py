"""Write web pages to Zstandard-compressed WARC archives and read them back.

An archive is a sequence of Zstandard frames.  The first is a skippable frame
with the dictionary that the others need; each further frame is one record.
Empty skippable frames, which decoders pass over, stand between them.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm.tables import written
from subscriber_analytics.session import checkpoint_dir

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
#: An empty skippable frame.  All its bytes are ASCII, so that Spark's text
#: writer can put it between records as a line separator.
SEPARATOR = struct.pack("<II", SKIPPABLE_FRAMES[0], 0).decode()
RECORD_ID = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit without."""
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    names = {"WARC-Type": "response" if refers_to is None else "revisit",
             "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>", "WARC-Date": date,
             "WARC-Target-URI": quote(url or "", safe="/:?#[]@!$&'()*+,;=%~"), "WARC-Payload-Digest": f"sha1:{sha1}",
             "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        names |= {"WARC-Refers-To": f"<{RECORD_ID}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in names.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields and payload of a record, after checks of its headers, its
    lengths and, for a response, its payload digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    names = dict(line.split(": ", 1) for line in lines)
    missing = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} - names.keys()
    if not version.startswith("WARC/1.") or missing:
        raise ValueError(f"not a WARC record: {version[:40]!r}, missing {sorted(missing)}")
    length = int(names["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{names['WARC-Record-ID']}: the record does not end after {length} bytes")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = base64.b32decode(names["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = names["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"{names['WARC-Record-ID']}: the payload does not match its length or digest")
    page, other = (names.get(k, "").strip("<>").removeprefix(RECORD_ID) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return {"page_id": int(page) if page else None, "url": names.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": digest, "record_type": kind, "refers_to": int(other) if other else None,
            "payload": payload if kind == "response" else None}


def _decoder(dictionary: bytes) -> zstandard.ZstdDecompressor:
    """A decoder with an archive's dictionary, which may itself be compressed."""
    if dictionary.startswith(FRAME_MAGIC):
        frame = zstandard.ZstdDecompressor().decompressobj()
        dictionary = frame.decompress(dictionary)
        if not frame.eof:
            raise ValueError("the archive's dictionary is not complete")
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))


def read_records(archive: bytes) -> Iterator[dict]:
    """The records of one archive, decoded frame by frame."""
    view, at, decoder = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, length = struct.unpack("<II", view[at:at + 8])
        if magic in SKIPPABLE_FRAMES:
            if magic == DICTIONARY_FRAME and at == 0:
                decoder = _decoder(bytes(view[8:8 + length]))
            at += 8 + length
            continue
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            chunk = view[at:at + (64 << 10)]
            if not len(chunk):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(chunk))
            at += len(chunk) - len(frame.unused_data)
        yield parse_record(b"".join(parts))


def _frames(date: str, sample_bytes: int):
    """Archive frames of a partition's pages: the dictionary, then records."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "html", "payload_digest", "payload_bytes", "refers_to"]
        records = (record(page, url, (html or "").encode(), digest, size, other, date)
                   for batch in batches for part in range(0, batch.num_rows, 256)
                   for page, url, html, digest, size, other
                   in zip(*(batch.slice(part, 256).column(c).to_pylist() for c in names)))
        sample, size = [], 0
        for data in records:
            sample.append(data)
            size += len(data)
            if size >= sample_bytes:
                break
        if not sample:
            return
        dictionary, frames = None, []
        try:
            dictionary = zstandard.train_dictionary(32 << 10, sample)
            frames.append(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary.as_bytes())
        except zstandard.ZstdError:  # too few pages to learn from: the archive has no dictionary
            pass
        packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        size = 0
        for data in (x for part in (sample, records) for x in part):
            frames.append(packer.compress(data))
            size += len(frames[-1])
            if size > 1 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
                frames, size = [], 0
        if frames:
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
    return run


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 32 << 20, least_revisit: int = 1000,
                   date: str = "2026-01-01T00:00:00Z", sample_bytes: int = 1 << 20) -> None:
    """Write ``pages`` (page_id, url, html) as archives of about
    ``archive_bytes`` of payload each into the new folder ``folder``.

    Pages with equal payloads of at least ``least_revisit`` bytes are stored
    once, under the largest page_id; the others become revisit records that
    refer to it.  A null html is an empty payload.  Each archive's dictionary
    is learned from its first ``sample_bytes`` of records.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select("page_id", "url", "html")
    known = written(pages.select("page_id", F.sha1(payload).alias("payload_digest"),
                                 F.octet_length(payload).cast("long").alias("payload_bytes")).distinct(), "payloads")
    kept = (known.where(F.col("payload_bytes") >= least_revisit).groupBy("payload_digest", "payload_bytes")
            .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    name = F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("name")
    other = known.join(kept, ["payload_digest", "payload_bytes"], "left").select(
        name, "payload_digest", "payload_bytes",
        F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to"))
    total = known.agg(F.sum("payload_bytes")).first()[0] or 0
    dealt = pages.select("*", name, F.sha1(payload).alias("payload_digest")).repartition(
        1 + total // archive_bytes, "name", "payload_digest")  # the join keeps this partitioning
    (dealt.join(other, ["name", "payload_digest"])
     .select("page_id", "url", "html", "payload_digest", "payload_bytes", "refers_to")
     .mapInArrow(_frames(date, sample_bytes), "frame binary")
     .select(F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR).text(folder))


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``: page_id, url,
    payload_bytes, payload_digest (hex SHA-1), record_type, refers_to and
    payload (null for revisits, or without ``with_payload``).  A damaged
    record raises an error."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows: list[dict] = []
                size = 0
                for row in read_records(archive.as_py()):
                    size += row["payload_bytes"]
                    rows.append(row if with_payload else row | {"payload": None})
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
             "refers_to long, payload binary")


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives beside the session's checkpoints."""
    return f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
