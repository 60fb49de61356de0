"""Web pages as WARC archives: sharded files that come out the same in every run.

Pages are sorted by id and cut into ranges where the hash of an id says so, so the cuts
depend on the rows alone.  A task writes the records of whole ranges, each compressed by
itself, and starts a new file once the last one is large enough.  A file gets its name when
it is complete, and counts once the manifest, written last, lists it.  A task that runs again
writes the same bytes under the same name.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import urllib.parse
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.stored import stored
from tablewright.sources.sinks import open_folder

RANGE_BYTES = 128 << 20  # payload in a range of ids, on average
FILE_BYTES = 64 << 20  # a file ends with the record that takes it beyond this size
MOST_TASKS = 20_000
HEADER_BYTES = 512  # what a record without payload counts for
MANIFEST = "range long, file string, first_id long, last_id long, records long, bytes long, sha256 string"
RECORDS = "file string, record_type string, id long, url string, payload_digest string, payload_bytes long, refers_to long"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"


def sha1(data: bytes) -> str:
    """The digest of ``data`` as archives write it: SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, fields: list[tuple[str, object]], block: bytes) -> bytes:
    """One compressed record; fields with the value None are left out."""
    fields = [("WARC-Type", kind), *fields, ("WARC-Block-Digest", f"sha1:{sha1(block)}"), ("Content-Length", len(block))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", mtime=0)


def record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def page_record(row_id: int | None, url: str | None, payload: bytes, date: str, copy: int, refers_to: int | None) -> bytes:
    """The record of one page: its response, or where ``refers_to`` is given, a revisit of the
    response with that id and the same payload.  ``copy`` counts the equal rows before it."""
    digest = sha1(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    fields = [
        ("WARC-Record-ID", record_id(row_id, digest, copy)), ("WARC-Date", date),
        ("WARC-Target-URI", urllib.parse.quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else NO_URL),
        ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"),
        ("WARC-Profile", REVISIT if revisit else None), ("WARC-Refers-To", record_id(refers_to, digest, 0) if revisit else None),
        ("Row-ID", row_id), ("Refers-To-Row-ID", refers_to),
    ]
    return record("revisit" if revisit else "response", fields, http if revisit else http + payload)


class ArchiveFile:
    """A file that is written under a temporary name until it is complete."""

    def __init__(self, folder: str, name: str, number: int, date: str):
        self.system, root = open_folder(folder)
        self.name, self.range, self.path = name, number, f"{root}/{name}"
        self.temporary = f"{self.path}.{TaskContext.get().taskAttemptId()}.tmp"
        self.out = self.system.open_output_stream(self.temporary, compression=None)
        self.hash, self.bytes, self.records, self.first, self.last = hashlib.sha256(), 0, 0, None, None
        about = f"format: WARC File Format 1.1\r\nrange: {number}\r\n".encode()
        fields = [("WARC-Record-ID", record_id(name)), ("WARC-Date", date), ("WARC-Filename", name), ("Content-Type", "application/warc-fields")]
        self._write(record("warcinfo", fields, about))

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.hash.update(data)
        self.bytes += len(data)

    def add(self, row_id: int | None, data: bytes) -> None:
        self._write(data)
        self.first = row_id if self.records == 0 else self.first
        self.last = row_id
        self.records += 1

    def finish(self) -> pa.RecordBatch:
        """Give the file its name and return its row of the manifest."""
        self.out.close()
        self.system.move(self.temporary, self.path)
        row = [self.range, self.name, self.first, self.last, self.records, self.bytes, self.hash.hexdigest()]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=[c.split()[0] for c in MANIFEST.split(", ")])


def write_warc(
    df: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    date: str = "1970-01-01T00:00:00Z", revisit_from: int = 0, range_bytes: int = RANGE_BYTES, file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record for each row of ``df`` below the new folder ``path``, which all
    executors reach, and return the manifest: one row per file.

    Of rows with equal payloads of at least ``revisit_from`` bytes, that with the largest id is
    written in full and the others refer to it; so do all but one of the rows that share that
    id too.  A null payload is empty, a null URL becomes about:blank, and a row with a null id
    is written in full.  ``date`` is the capture time that all records give.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    pages = df.select(F.col(id_col).cast("long").alias("id"), F.unhex(F.sha2(payload, 256)).alias("digest"), F.col(url_col).alias("url"), payload.alias("payload"))
    known = stored(pages.select("id", "digest", F.octet_length("payload").alias("size")).filter("id IS NOT NULL"))
    equal = known.filter(F.col("size") >= revisit_from).groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    # a row of its own just before the pages that it is about, so that pages move only once
    marks = known.join(equal, "digest").select("id", "digest", "refers_to").distinct()
    # longer payloads start a range more often: one start for each range_bytes, on average
    starts = known.filter(F.pmod(F.xxhash64("id"), F.lit(range_bytes)) < F.col("size") + HEADER_BYTES).select("id").distinct().orderBy("id")
    bounds = np.array([r.id for r in starts.toLocalIterator()], np.int64)
    tasks = min(len(bounds) + 1, MOST_TASKS)

    @F.pandas_udf("long")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(bounds, ids.fillna(0).astype("int64"), side="right")))

    system, root = open_folder(path)
    if system.get_file_info(root).type != FileType.NotFound:
        raise FileExistsError(path)
    system.create_dir(root)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, rolled, mark, before, copy = None, 0, None, None, 0
        for batch in batches:
            for number, row_id, digest, refers_to, url, data in zip(*(batch.column(c) for c in ("range", "id", "digest", "refers_to", "url", "payload"))):
                number, row_id, digest, refers_to = number.as_py(), row_id.as_py(), digest.as_py(), refers_to.as_py()
                if refers_to is not None:
                    mark = (row_id, digest, refers_to)
                    continue
                copy = copy + 1 if before == (row_id, digest) else 0
                before = (row_id, digest)
                target = mark[2] if mark and mark[:2] == before and (mark[2] != row_id or copy) else None
                if file and (file.range != number or file.bytes >= file_bytes):
                    rolled = rolled + 1 if file.range == number else 0
                    yield file.finish()
                    file = None
                file = file or ArchiveFile(path, f"pages-{number:07d}-{rolled:04d}.warc.gz", number, date)
                file.add(row_id, page_record(row_id, url.as_py(), data.as_py(), date, copy, target))
        if file:
            yield file.finish()

    rows = pages.withColumn("refers_to", F.lit(None).cast("long")).unionByName(marks, allowMissingColumns=True).withColumn("range", range_of("id"))
    task = F.floor(F.col("range") * tasks / (len(bounds) + 1)).cast("int")
    ordered = rows.repartitionById(tasks, task).sortWithinPartitions("range", "id", "digest", F.desc_nulls_last("refers_to"), "url")
    ordered.mapInArrow(run, MANIFEST).write.parquet(f"{path}/manifest")
    return read_manifest(df.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The complete files of an archive folder."""
    return spark.read.schema(MANIFEST).parquet(f"{path}/manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and the block of each record of a compressed archive."""
    with gzip.open(stream) as lines:
        while line := lines.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"a record can't start with {line[:40]!r}")
            fields = {}
            while (line := lines.readline()) != b"\r\n":
                name, _, value = line.decode().partition(": ")
                fields[name] = value.removesuffix("\r\n")
            block = lines.read(int(fields["Content-Length"]))
            if f"sha1:{sha1(block)}" != fields["WARC-Block-Digest"] or lines.read(4) != b"\r\n\r\n":
                raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
            yield fields, block


def read_warc(spark: SparkSession, path: str, payload: bool = False) -> DataFrame:
    """The page records of all files that the manifest in ``path`` lists: file, record_type,
    id, url, payload_digest, payload_bytes, refers_to and, on request, the payload (null for
    revisits).  A record that doesn't fit its digests stops the job."""
    schema = RECORDS + ", payload binary" * payload
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds[: len(names)])], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(path)
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            rows, size = [], 0
            for fields, block in read_records(system.open_input_stream(f"{root}/{name}", compression=None)):
                if fields["WARC-Type"] == "warcinfo":
                    continue
                http, _, body = block.partition(b"\r\n\r\n")
                length = int(http.rpartition(b"Content-Length: ")[2])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                full = fields["WARC-Type"] == "response"
                if full and (len(body) != length or sha1(body) != digest):
                    raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
                ids = (int(fields[f]) if f in fields else None for f in ("Row-ID", "Refers-To-Row-ID"))
                row_id, refers_to = ids
                row = (name, fields["WARC-Type"], row_id, fields["WARC-Target-URI"], digest, length, refers_to)
                rows.append((*row, body if full else None) if payload else row)
                size += len(body) if payload else 0
                if len(rows) == 10_000 or size > 16 << 20:
                    yield pack(rows)
                    rows, size = [], 0
            if rows:
                yield pack(rows)

    files = read_manifest(spark, path).select("file")
    return files.repartition(min(max(files.count(), 1), MOST_TASKS)).mapInArrow(run, schema)
