"""Web archives (WARC 1.1) compressed with Zstandard, written and read back.

An archive begins with a skippable frame that holds its dictionary, made from its first records.
Each record is a frame of its own, so a reader needs memory for one record at a time. Payloads
equal to another page's are revisit records: they keep the HTTP header, with the payload's length,
and refer to the page that has it.

Archives of other tools are read too, without a dictionary or with a compressed one. Records that
hold no HTTP message, such as ``warcinfo`` or ``metadata``, have their whole block as payload. Page
numbers are null there; ``record_id`` and ``refers_to_id`` name the records. Lengths and digests of
truncated or transfer-encoded payloads cannot be compared with their headers and are not.

Tasks write archives under names of their own into the shared folder; only those listed in the
returned table, which Spark commits, are read, so a repeated task adds nothing. The folder must
be one that pyarrow can open (a local or mounted path, hdfs, s3 or gs).

A null payload is empty. Null page ids and addresses are left out of the headers and read as
null. Of several rows with the greatest id of a payload, each is a response.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import written
from kestrel.session import run_dir

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = b"\x2a\x4d\x18"  # after a byte 0x50 to 0x5F
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def encode_record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{page}>" if page is not None else f"<urn:uuid:{uuid.uuid4()}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]|")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Profile", REVISIT_PROFILE if revisit else None),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if revisit and refers_to is not None else None),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def decode_record(data: bytes) -> dict:
    """Fields and payload of one record; raises ValueError if a header, length or digest is wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")
    if not found or lines[0] not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("not a WARC record")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"missing headers: {sorted(missing)}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"block of {len(rest) - 4} bytes, header says {length}")
    kind, payload, said, altered = fields["warc-type"], rest[:length], None, "warc-truncated" in fields
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, found, payload = payload.partition(b"\r\n\r\n")
        if not found and not altered:
            raise ValueError("HTTP header without an end")
        said = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        altered |= re.search(rb"(?im)^transfer-encoding:", http) is not None
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    stated = digest.upper() if algorithm.lower() == "sha1" else None
    if kind == "revisit":
        size, digest = int(said[1]) if said else None, stated
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if said and not altered and size != int(said[1]):
            raise ValueError(f"payload of {size} bytes, header says {int(said[1])}")
        if stated and not altered and stated != digest:
            raise ValueError("payload does not match its digest")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    url = fields.get("warc-target-uri")
    return {"page": page("warc-record-id"), "record_id": fields["warc-record-id"], "url": url and url.strip("<>"), "record_type": kind,
            "payload_bytes": size, "payload_digest": digest, "refers_to": page("warc-refers-to"), "refers_to_id": fields.get("warc-refers-to"),
            "payload": payload}


def _read_dictionary(body: bytes) -> zstandard.ZstdCompressionDict:
    if body.startswith(FRAME_MAGIC):
        body = zstandard.ZstdDecompressor().decompressobj().decompress(body)
    return zstandard.ZstdCompressionDict(body)


class ArchiveWriter:
    """Writes one archive; the first records wait until they suffice for the dictionary."""

    def __init__(self, path: str):
        self.path, self.bytes, self.records = path, 0, 0
        system, at = _open(path)
        system.create_dir(at.rpartition("/")[0], recursive=True)
        self.file, self.waiting, self.waiting_bytes, self.compressor = system.open_output_stream(at, compression=None), [], 0, None

    def _begin(self) -> None:
        samples = [r[:DICTIONARY_BYTES] for r in self.waiting]
        try:
            body = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except zstandard.ZstdError:  # too few records to train on: use their text as it is
            body = b"".join(samples)[-DICTIONARY_BYTES:]
        self._put(DICTIONARY_MAGIC.to_bytes(4, "little") + len(body).to_bytes(4, "little") + body)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(body), write_checksum=True)
        for record in self.waiting:
            self._put(self.compressor.compress(record))
        self.waiting = []

    def _put(self, data: bytes) -> None:
        self.file.write(data)
        self.bytes += len(data)

    def add(self, record: bytes) -> None:
        self.records += 1
        if self.compressor:
            self._put(self.compressor.compress(record))
            return
        self.waiting.append(record)
        self.waiting_bytes += len(record)
        if self.waiting_bytes >= SAMPLE_BYTES:
            self._begin()

    def close(self) -> tuple[str, int, int]:
        if not self.compressor:
            self._begin()
        self.file.close()
        return self.path, self.records, self.bytes


def read_archive(path: str) -> Iterator[dict]:
    """Records of one archive in order, one frame at a time."""
    system, at = _open(path)
    with system.open_input_stream(at, compression=None) as file:
        head = file.read(8)
        if int.from_bytes(head[:4], "little") == DICTIONARY_MAGIC:
            decompressor = zstandard.ZstdDecompressor(dict_data=_read_dictionary(file.read(int.from_bytes(head[4:], "little"))))
            head = b""
        else:
            decompressor = zstandard.ZstdDecompressor()
        rest = head + file.read(READ_BYTES)
        while rest:
            while len(rest) < 8 and (more := file.read(READ_BYTES)):
                rest += more
            if rest[0] >> 4 == 5 and rest[1:4] == SKIPPABLE:
                size = 8 + int.from_bytes(rest[4:8], "little")
                while len(rest) < size and (more := file.read(size - len(rest))):
                    rest += more
                rest = rest[size:] or file.read(READ_BYTES)
                continue
            frame, parts = decompressor.decompressobj(), []
            while not frame.eof:
                if not rest:
                    raise ValueError(f"{path} ends within a record")
                parts.append(frame.decompress(rest))
                rest = frame.unused_data if frame.eof else file.read(READ_BYTES)
            yield decode_record(b"".join(parts))
            rest = rest or file.read(READ_BYTES)


def write_archives(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_revisit: int = 0,
    date: str = DATE, archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write every page to an archive and return the archives: (path, records, bytes).

    Of equal payloads of at least ``least_revisit`` bytes, the page with the greatest id keeps it.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    shared = written(
        rows.where(F.octet_length("payload") >= least_revisit).groupBy("sha1").agg(F.max("page").alias("keeper"), F.count("*").alias("n"))
        .where("n > 1").select("sha1", "keeper"), "shared-payloads")
    rows = rows.join(shared.withColumn("shared", F.lit(True)), "sha1", "left").select(
        "page", "url", "payload", "sha1", "keeper", (F.col("shared").isNotNull() & ~F.col("page").eqNullSafe(F.col("keeper"))).alias("revisit"))
    folder = run_dir(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                page, url, text, sha1, keeper, revisit = (c[i].as_py() for c in batch.columns)
                writer = writer or ArchiveWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                writer.add(encode_record(page, url, text.encode(), base64.b32encode(bytes.fromhex(sha1)).decode(), keeper, revisit, date))
                if writer.bytes >= archive_bytes:
                    done.append(writer.close())
                    writer = None
        if writer:
            done.append(writer.close())
        yield pa.RecordBatch.from_arrays(
            [pa.array([d[i] for d in done], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))], names=["path", "records", "bytes"])

    return written(rows.mapInArrow(write, "path string, records long, bytes long"), "archive-list")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Validated records of all listed archives, one archive per task at a time."""
    kinds = {"page": pa.int64(), "record_id": pa.string(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(),
             "payload_digest": pa.string(), "refers_to": pa.int64(), "refers_to_id": pa.string()} | ({"payload": pa.binary()} if with_payload else {})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                waiting, size = [], 0
                for record in read_archive(path):
                    waiting.append(record)
                    size += len(record["payload"]) if with_payload else 200
                    if size >= READ_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in waiting], t) for k, t in kinds.items()], names=[*kinds])
                        waiting, size = [], 0
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in waiting], t) for k, t in kinds.items()], names=[*kinds])

    schema = ("page long, record_id string, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to long, refers_to_id string") + ", payload binary" * with_payload
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, schema)
