"""Web archives (WARC 1.1): writing pages as records and reading archives back.

Every record is a gzip member of its own. Records with equal payloads are
stored once: the others are revisits, which name the record that holds the
payload. The reader goes through an archive from front to back with an
incremental decompressor, so its memory doesn't grow with the archive.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import os
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.session import new_workspace

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 16
# A header longer than this is taken for damage.
HEADER_LIMIT = 1 << 28

WRITTEN = "archive string, records long"
RECORDS = """archive string, offset long, record_id string, record_type string, target_uri string, refers_to string,
    payload_digest string, payload_bytes long, digest_ok boolean, payload binary"""


def choose_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add `refers_to`: the largest page_id with the same html, where that is another page.

    Payloads under `least_bytes` are always stored themselves. Only digests that
    occur more than once take part in the join, so pages move once.
    """
    pages = pages.withColumn("_digest", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    large = F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes
    repeated = (
        pages.where(large).groupBy("_digest")
        .agg(F.count("*").alias("_n"), F.max("page_id").alias("_holder"))
        .where("_n > 1").select("_digest", "_holder")
    )
    refers_to = F.when(large & (F.col("page_id") < F.col("_holder")), F.col("_holder"))
    return pages.join(repeated, "_digest", "left").withColumn("refers_to", refers_to).drop("_digest", "_holder")


def record_bytes(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP header alone, with the full payload's length."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = [
        ("WARC-Type", "revisit" if refers_to else "response"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", date),
        # A line break or another control character in an address would end the field.
        ("WARC-Target-URI", "".join(c if c.isprintable() else "%" + c.encode().hex("%") for c in url) if url else None),
        ("WARC-Refers-To", f"<{refers_to}>" if refers_to else None),
        ("WARC-Profile", SAME_PAYLOAD if refers_to else None),
        ("WARC-Payload-Digest", digest),
        ("WARC-Block-Digest", "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: dt.datetime) -> DataFrame:
    """Write `page_id`, `url`, `html` and `refers_to` rows as archives into a shared folder.

    Returns a lazy DataFrame with the path and number of records of each archive;
    the archives are written when it is evaluated. Each task writes one archive
    under a name of its attempt and renames it at the end, so a task that runs
    again replaces its own archive and leaves no half one.
    """
    stamp = date.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        context = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        name = f"part-{context.partitionId():06d}.warc.gz"
        attempt = f"{root}/{name}.{context.taskAttemptId()}"
        records = 0
        with store.open_output_stream(attempt, compression=None) as out:
            for batch in batches:
                columns = [batch.column(name) for name in ("page_id", "url", "html", "refers_to")]
                for k in range(batch.num_rows):
                    page, url, html, holder = (column[k].as_py() for column in columns)
                    out.write(record_bytes(f"urn:page:{page}", url, (html or "").encode(),
                                           None if holder is None else f"urn:page:{holder}", stamp))
                    records += 1
        store.move(attempt, f"{root}/{name}")
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": pa.array([records], pa.int64())})

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, WRITTEN)


class Counted:
    """A stream that can't be rewound, with the number of bytes read from it."""

    def __init__(self, source: BinaryIO):
        self.source, self.position = source, 0

    def read(self, size: int) -> bytes:
        chunk = self.source.read(size)
        self.position += len(chunk)
        return chunk


class Member:
    """The decompressed bytes of one gzip member, read as they are asked for."""

    def __init__(self, source: Counted, waiting: bytes):
        self.source, self.waiting, self.ready = source, waiting, b""
        self.unpacker = zlib.decompressobj(31)

    def read(self, most: int) -> bytes:
        """Up to `most` bytes; none at the end of the member."""
        while not self.ready and not self.unpacker.eof:
            if not self.waiting and not (chunk := self.source.read(READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            self.ready = self.unpacker.decompress(self.waiting or chunk, READ_BYTES)
            self.waiting = self.unpacker.unconsumed_tail or self.unpacker.unused_data
        taken, self.ready = self.ready[:most], self.ready[most:]
        return taken

    def header(self) -> dict[str, str]:
        """The lines up to an empty one, as fields with lower-case names; the first line is under ''."""
        held = b""
        while b"\r\n\r\n" not in held:
            if not (part := self.read(READ_BYTES)) or len(held) > HEADER_LIMIT:
                raise ValueError("a record's header has no end")
            held += part
        head, _, rest = held.partition(b"\r\n\r\n")
        self.ready = rest + self.ready
        first, *lines = head.decode("utf-8", "replace").split("\r\n")
        return {"": first} | {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def _plain(identifier: str | None) -> str | None:
    return identifier.strip("<>") if identifier else None


def read_records(source: BinaryIO, keep_payload: bool = True) -> Iterator[dict]:
    """The records of one archive, in order.

    The block is framed by its Content-Length; its payload is hashed as it is
    read and compared with the stated digest. A revisit's digest and length are
    those that its header states for the full payload.
    """
    source, waiting = Counted(source), b""
    while waiting or (waiting := source.read(READ_BYTES)):
        began = source.position - len(waiting)
        member = Member(source, waiting)
        head = member.header()
        if not head[""].startswith("WARC/"):
            raise ValueError(f"no record at byte {began}")
        left = int(head["content-length"])
        kind, stated = head.get("warc-type"), head.get("warc-payload-digest")
        is_http = head.get("content-type", "").startswith("application/http") and left > 0
        http: dict[str, str] = {}
        if is_http:
            held = b""
            while b"\r\n\r\n" not in held and len(held) < left:
                if not (part := member.read(left - len(held))):
                    raise ValueError(f"the record at byte {began} is shorter than it says")
                held += part
            raw, _, rest = held.partition(b"\r\n\r\n")
            http = {n.strip().lower(): v.strip() for n, _, v in (x.partition(":") for x in raw.decode("utf-8", "replace").split("\r\n")[1:])}
            member.ready = rest + member.ready
            left -= len(held) - len(rest)
        digest, size, parts = hashlib.sha1(), 0, []
        while size < left:
            if not (part := member.read(left - size)):
                raise ValueError(f"the record at byte {began} is shorter than it says")
            digest.update(part)
            size += len(part)
            if keep_payload:
                parts.append(part)
        while member.read(READ_BYTES):  # the two line ends after the block, and the checksum
            pass
        waiting = member.waiting
        own = digest.hexdigest()
        named = base64.b32decode(stated.partition(":")[2]).hex() if stated and stated.lower().startswith("sha1:") else None
        revisit = kind == "revisit"
        yield {
            "offset": began, "record_id": _plain(head.get("warc-record-id")), "record_type": kind,
            "target_uri": head.get("warc-target-uri"), "refers_to": _plain(head.get("warc-refers-to")),
            "payload_digest": named if revisit else own,
            "payload_bytes": int(http["content-length"]) if revisit and http.get("content-length", "").isdigit() else None if revisit else size,
            "digest_ok": None if revisit or named is None else named == own,
            "payload": b"".join(parts) if keep_payload and not revisit else None,
        }


def read_archives(archives: DataFrame, keep_payload: bool = True) -> DataFrame:
    """Every record of the archives whose paths are in column `archive`.

    Each archive is read by one task, front to back. An archive cut short or
    damaged fails the job; a payload that doesn't match its digest is returned
    with `digest_ok` false.
    """
    names = [field.split()[0] for field in RECORDS.split(",")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("archive", pa.string()), ("offset", pa.int64()), *[(n, pa.string()) for n in names[2:7]],
            ("payload_bytes", pa.int64()), ("digest_ok", pa.bool_()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                store, inner = fs.FileSystem.from_uri(path)
                with store.open_input_stream(inner, compression=None) as source:
                    rows, held = [], 0
                    for record in read_records(source, keep_payload):
                        rows.append({"archive": path} | record)
                        held += len(record["payload"] or b"") + 500
                        if held > 4_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("archive").mapInArrow(read, RECORDS)


def new_archive_folder(spark: SparkSession) -> str:
    """A new folder for archives under the session's shared checkpoint folder, as a URI."""
    path = new_workspace(spark, "archives")
    return path if "://" in path else "file://" + os.path.abspath(path)
