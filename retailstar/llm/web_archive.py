"""WARC archives of web pages, with an index of byte ranges.

Each task writes its records, one gzip member each, to a file of its own and gives one
index row per record: file, offset, length, url and digest.  The index is the commit: a
file from an attempt that was lost is in no index, so it is never read.  Reading starts
from selected index rows, sorts them by place and joins neighbouring byte ranges into
few large reads.

Of pages with equal payloads, the one with the smallest page id is stored as a response
and the others as revisits that point to it; payloads below a least size are all stored.

Defined results for odd input: null html is an empty payload; a null url gives a record
without a target; a row without page id is always a response; rows that share both page
id and payload have the same record type.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.storage import stored
from retailstar.session import run_dir

INDEX = ("file string, offset long, length long, page_id long, url string, payload_digest string, "
         "record_type string, refers_to long")
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"
GAP = 1 << 16
LONGEST_READ = 8 << 20


def mark_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  least_bytes: int = 100) -> DataFrame:
    """Pages with their payload digest and, for copies of an earlier payload, the page they refer to."""
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload")) \
        .withColumn("payload_digest", F.sha2("payload", 256))
    firsts = rows.filter(F.octet_length("payload") >= least_bytes).groupBy("payload_digest") \
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).filter("first < last").drop("last")
    return rows.join(firsts, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to"))


def _record(row: dict, date: str) -> bytes:
    payload, revisit = row["payload"], row["refers_to"] is not None
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{row['page_id']} {row['payload_digest']}")
    head = [b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Content-Length: %d" % len(payload)]
    block = b"\r\n".join(head) + b"\r\n\r\n" + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:uuid:{name}>", "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"]),
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Page-ID": row["page_id"], "Page-Refers-To": row["refers_to"],
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = ["WARC/1.1", *[f"{k}: {v}" for k, v in fields.items() if v is not None]]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(marked: DataFrame, folder: str, date: str = "2027-01-01T00:00:00Z") -> DataFrame:
    """Writes the records below ``folder`` and returns the stored index."""
    files, root = pa.fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pa.fs.FileSystem.from_uri(folder)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                index = []
                for k in range(batch.num_rows):
                    row = batch.slice(k, 1).to_pylist()[0]
                    record = _record(row, date)
                    out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(record)
                    index.append({"file": name, "offset": offset, "length": len(record), "page_id": row["page_id"],
                                  "url": row["url"], "payload_digest": row["payload_digest"],
                                  "record_type": "response" if row["refers_to"] is None else "revisit",
                                  "refers_to": row["refers_to"]})
                    offset += len(record)
                yield pa.RecordBatch.from_pylist(index, _INDEX_SCHEMA)
        finally:
            if out:
                out.close()

    return stored(marked.mapInArrow(write, INDEX))


_INDEX_SCHEMA = pa.schema([(f.split()[0], {"string": pa.string(), "long": pa.int64()}[f.split()[1]]) for f in INDEX.split(", ")])


def _parsed(member: bytes) -> dict:
    head, _, block = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    ids = {k: int(fields[k]) if k in fields else None for k in ("Page-ID", "Page-Refers-To")}
    found = {"page_id": ids["Page-ID"], "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
             "refers_to": ids["Page-Refers-To"], "payload": payload}
    if found["record_type"] == "revisit":
        size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
        return found | {"payload": None, "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2], "payload_bytes": size}
    return found | {"payload_digest": hashlib.sha256(payload).hexdigest(), "payload_bytes": len(payload)}


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the given index rows, with digest and size taken from what was read.

    Ranges of one file that lie at most ``GAP`` bytes apart are read together, up to
    ``LONGEST_READ`` bytes at a time.
    """
    names = [f.split()[0] for f in RECORDS.split(", ")] + ["payload"] * payloads
    types = [pa.int64() if f.endswith("long") else pa.string() for f in RECORDS.split(", ")] + [pa.binary()] * payloads
    schema = pa.schema(list(zip(names, types, strict=True)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pa.fs.FileSystem.from_uri(folder)
        for batch in batches:
            run: list[dict] = []
            for row in [*batch.to_pylist(), None]:
                joined = run and row and row["file"] == run[0]["file"] and row["offset"] - run[-1]["offset"] - run[-1]["length"] <= GAP \
                    and row["offset"] + row["length"] - run[0]["offset"] <= LONGEST_READ
                if run and not joined:
                    start = run[0]["offset"]
                    with files.open_input_file(f"{root}/{run[0]['file']}") as source:
                        data = source.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
                    found = [_parsed(data[r["offset"] - start:r["offset"] - start + r["length"]]) for r in run]
                    yield pa.RecordBatch.from_pylist([{k: r[k] for k in names} for r in found], schema)
                    run = []
                if row:
                    run.append(row)

    places = index.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, RECORDS + ", payload binary" * payloads)


def archive_pages(pages: DataFrame) -> tuple[DataFrame, str]:
    """Writes all pages to a new folder below the shared one; returns the index and the folder."""
    folder = run_dir(pages.sparkSession, "archive")
    return write_archives(mark_revisits(pages), folder), folder
