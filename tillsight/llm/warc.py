"""Web archives (WARC 1.1): write pages, give every record a gzip member of its own, read by offset.

Many tools compress an archive as one stream, which can only be read from its start.
``normalised`` inflates such files once, writes each record as its own gzip member and puts
an index of offsets beside the file.  ``read_pages`` then reads any records it is asked for.

Files are written under a temporary name and renamed when whole, so a repeated task puts the
same file in the same place.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import written

#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_SHARED = 100
#: Pages with one payload meet in so many tasks.
SALTS = 32
_LEVEL = 1
_DATE = "2000-01-01T00:00:00Z"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 20


def _record_id(page_id: int) -> str:
    """A UUID of version 8, which is free to hold the page's id."""
    bits = page_id & (2**64 - 1)
    return f"<urn:uuid:{UUID(int=(8 << 76) | (bits >> 62 << 64) | (2 << 62) | bits & (2**62 - 1))}>"


def _page_id(record_id: str) -> int:
    bits = UUID(record_id.strip("<>")).int
    return int.from_bytes(((bits >> 64 & 3) << 62 | bits & (2**62 - 1)).to_bytes(8, "big"), "big", signed=True)


def _file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path)


@contextmanager
def _new_file(path: str):
    """A file to write to that gets its name once it is whole."""
    fs, path = _file_system(path)
    part = f"{path}.{uuid4().hex}.part"
    with fs.open_output_stream(part, compression=None) as out:
        yield out
    fs.move(part, path)


def _record(page: dict) -> bytes:
    """One page as a response, or as a reference to the page with the same payload."""
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    # Blanks, line ends and characters beyond ASCII can't stand in a header.
    target = quote(page["url"] or "about:blank", safe="!#$%&'()*+,/:;=?@[]~")
    fields = {"WARC-Type": "response", "WARC-Record-ID": _record_id(page["page_id"]), "WARC-Date": _DATE, "WARC-Target-URI": target}
    fields |= {"WARC-Payload-Digest": f"sha256:{page['digest']}", "Content-Type": "application/http; msgtype=response"}
    if page["refers_to"] is not None:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": _record_id(page["refers_to"])}
        payload = b""
    fields["Content-Length"] = str(len(http) + len(payload))
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + http + payload + b"\r\n\r\n"


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` into archives, each compressed as one stream.

    Of the pages with the same payload of at least ``LEAST_SHARED`` bytes, the one with the
    smallest id is a response; the others refer to it.  Null ``html`` is an empty payload, a
    null ``url`` is written as ``about:blank``, rows without id are left out, repeated rows
    are written as often as they occur, and other columns are ignored.  Returns the ``file`` names.
    """
    pages = pages.where("page_id is not null").select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    pages = pages.withColumn("digest", F.sha2(F.coalesce("html", F.lit("")), 256))
    shared = pages.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    salt = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    shared = shared.where("first < last").select("digest", "first", salt)
    own = pages.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    linked = own.join(shared, ["digest", "salt"], "left").withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        fs, path = _file_system(folder)
        fs.create_dir(path)
        with _new_file(file) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=_LEVEL, mtime=0, filename="") as stream:
            for batch in batches:
                for page in batch.to_pylist():
                    stream.write(_record(page))
        yield pa.RecordBatch.from_pydict({"file": [file]})

    return written(linked.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, "file string"), "archives")


def _fields(stream) -> dict[str, str] | None:
    """Read the header lines of a record or a response; ``None`` at the end of the stream."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    fields = {"": line.decode().strip()}
    while (line := stream.readline()).strip():
        if line[:1] in b" \t":  # a folded line continues the one before
            fields[name] += " " + line.decode().strip()
            continue
        name, _, value = line.decode().partition(":")
        name = name.strip().lower()
        fields[name] = value.strip()
    return fields


class _Counted:
    """A stream to write to that knows how far it got."""

    def __init__(self, out) -> None:
        self.out, self.at = out, 0

    def write(self, data) -> int:
        self.out.write(data)
        self.at += len(data)
        return len(data)

    def flush(self) -> None:
        self.out.flush()


def _copy(source, target, length: int) -> None:
    while length:
        data = source.read(min(length, _CHUNK))
        if not data:
            raise EOFError("an archive ends inside a record")
        target.write(data)
        length -= len(data)


def split_members(source, target) -> Iterator[tuple[int, int, str, str]]:
    """Write each record of a compressed archive as a gzip member of its own.

    Yields offset, length, type and record id.  The archive may be one gzip member or many.
    """
    out = _Counted(target)
    with gzip.GzipFile(fileobj=source) as stream:
        while (fields := _fields(stream)) is not None:
            start = out.at
            with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=_LEVEL, mtime=0, filename="") as member:
                names = {"warc": "WARC", "uri": "URI", "id": "ID"}
                lines = [f"{'-'.join(names.get(w, w.capitalize()) for w in k.split('-'))}: {v}\r\n" for k, v in fields.items() if k]
                member.write("".join([fields[""] + "\r\n", *lines, "\r\n"]).encode())
                _copy(stream, member, int(fields["content-length"]))
                member.write(b"\r\n\r\n")
            yield start, out.at - start, fields.get("warc-type", ""), fields.get("warc-record-id", "")


def normalised(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives into ``folder`` with one gzip member a record, and an index beside each.

    ``files`` names the archives in ``file``; names without their folders must differ.
    Returns the indexes: ``file``, ``offset``, ``length``, ``type`` and ``record_id``.
    """
    n = files.count()
    if not n:
        return files.sparkSession.createDataFrame([], _INDEX)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out_fs, out_path = _file_system(folder)
        out_fs.create_dir(out_path)
        for file in (f for batch in batches for f in batch["file"].to_pylist()):
            fs, path = _file_system(file)
            new = f"{folder}/{path.rsplit('/', 1)[-1]}"
            with fs.open_input_stream(path, compression=None, buffer_size=_CHUNK) as source, _new_file(new) as target, _new_file(f"{new}.idx") as index:
                for entry in split_members(source, target):
                    index.write(("\t".join(map(str, (new, *entry))) + "\n").encode())
            yield pa.RecordBatch.from_pydict({"file": [new]})

    written(files.select("file").repartition(n, "file").mapInArrow(rewrite, "file string"), "normalised_archives")
    return files.sparkSession.read.csv(f"{folder}/*.idx", schema=_INDEX, sep="\t", quote="")


_INDEX = "file string, offset long, length long, type string, record_id string"


def read_pages(index: DataFrame) -> DataFrame:
    """Read the pages that ``write_pages`` wrote, each by its offset in an index.

    Returns ``page_id``, ``url``, ``html`` (null where the record refers to another),
    ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type`` and ``refers_to``.
    """
    schema = "page_id long, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            pages, size = [], 0
            for entry in batch.to_pylist():
                if entry["file"] != name:
                    name = entry["file"]
                    fs, path = _file_system(name)
                    file = fs.open_input_file(path)
                member = pa.BufferReader(file.read_at(entry["length"], entry["offset"]))
                with gzip.GzipFile(fileobj=member) as stream:
                    fields, http = _fields(stream), _fields(stream)
                    payload = stream.read(int(http["content-length"]))
                refers, digest = fields.get("warc-refers-to"), fields["warc-payload-digest"].partition(":")[2]
                page = {"page_id": _page_id(fields["warc-record-id"]), "url": fields["warc-target-uri"], "record_type": fields["warc-type"]}
                if refers:
                    page |= {"html": None, "payload_bytes": int(http["content-length"]), "payload_digest": digest, "refers_to": _page_id(refers)}
                else:
                    if hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: the payload at {entry['offset']} differs from its digest")
                    page |= {"html": payload.decode(), "payload_bytes": len(payload), "payload_digest": digest, "refers_to": None}
                pages.append(page)
                size += len(payload)
                if size > 32 * _CHUNK:
                    yield pa.RecordBatch.from_pylist(pages, _PAGES)
                    pages, size = [], 0
            yield pa.RecordBatch.from_pylist(pages, _PAGES)

    index = index.where(F.col("type").isin("response", "revisit"))
    n = max(1, index.select("file").distinct().count())
    return index.repartition(n, "file").sortWithinPartitions("file", "offset").mapInArrow(read, schema)


_PAGES = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string()), ("payload_bytes", pa.int64()),
     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
)
