"""Web archives (WARC): writing pages, an index of the records, and reading by it.

Every task writes one archive of its pages, a gzip member per record, and
returns an index row for each: file, offset, length, URL and digest. Readers pick
rows from the index, sort them by place and fetch neighbours in one byte range.

Equal payloads of at least ``LEAST_SHARED`` bytes are stored once: the smallest
page id's record is the response, the others revisit it. If rows repeat that id,
each is a response. Pages without an id can revisit but are never revisited. Null
payloads and URLs count as empty. Files that a failed task left behind are in no
index.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.expressions import plain
from vitrine.session import fresh_dir, stored

LEAST_SHARED = 100
INDEX = "page_id long, file string, offset long, length long, url string, digest string, record_type string"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record(page_id: int | None, url: str, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A WARC record; ``first``: the page that holds the same payload, for a revisit."""
    name = lambda page: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page))}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first is None else b"")
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if first is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields |= {"WARC-Refers-To": name(first), "Refers-To-Page-ID": first}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, the HTTP fields and the payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    read = lambda text: dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])
    fields = read(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, read(http), payload


def _writer(folder: str, date: str):
    """Arrow batches (page_id, url, payload, digest, first) to index rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        file = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.warc.gz"
        offset = 0
        with store.open_output_stream(f"{root}/{file}", compression=None) as out:
            for batch in batches:
                rows = []
                for page, url, payload, digest, first in zip(*batch.columns):
                    page, url, digest, first = page.as_py(), url.as_py(), digest.as_py(), first.as_py()
                    made = record(page, url, payload.as_py().encode(), digest, first, date)
                    made = gzip.compress(made, 3, mtime=0)
                    out.write(made)
                    kind = "response" if first is None else "revisit"
                    rows.append((page, file, offset, len(made), url, digest, kind))
                    offset += len(made)
                yield _batch(rows, INDEX)

    return run


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    types = [pa.int64() if kind == "long" else pa.string() for kind in kinds]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=list(names))


def write(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
) -> DataFrame:
    """Write archives of all pages under ``folder`` (a path or URI that all
    executors share) and return their index, stored. ``date``: of the crawl."""
    hashed = pages.select(
        F.col(f"`{page_id}`").cast("long").alias("page_id"),
        plain(f"`{url}`").alias("url"),
        plain(f"`{payload}`").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    shared = stored(
        hashed.filter(F.octet_length("payload") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.count("*").alias("n"), F.min("page_id").alias("first"))
        .filter("n > 1")
        .select("digest", "first"),
        "shared-payloads",
    )
    linked = hashed.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.expr("if(page_id = first, null, first)").alias("first")
    )
    return stored(linked.mapInArrow(_writer(folder, date), INDEX), "archive-index")


def _reader(folder: str, most_bytes: int, most_gap: int):
    """Arrow batches of index rows, sorted by file and offset, to the records there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            places = list(zip(*(batch.column(n).to_pylist() for n in ("file", "offset", "length"))))
            start = 0
            while start < len(places):
                file, first, size = places[start]
                stop, end = start + 1, first + size
                while stop < len(places) and places[stop][0] == file:
                    _, offset, size = places[stop]
                    if offset - end > most_gap or offset + size - first > most_bytes:
                        break
                    stop, end = stop + 1, offset + size
                with store.open_input_file(f"{root}/{file}") as source:
                    data = source.read_at(end - first, first)
                rows = []
                for _, offset, size in places[start:stop]:
                    rows.append(_row(gzip.decompress(data[offset - first : offset - first + size])))
                yield _batch(rows, RECORD)
                start = stop

    return run


def _row(data: bytes) -> tuple:
    fields, http, payload = parse(data)
    number = lambda name: int(fields[name]) if name in fields else None
    digest = re.sub("^sha256:", "", fields["WARC-Payload-Digest"])
    if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    size = int(http["Content-Length"])
    return number("Page-ID"), fields["WARC-Target-URI"], size, digest, fields["WARC-Type"], number("Refers-To-Page-ID")


def read(index: DataFrame, folder: str, most_bytes: int = 8 << 20, most_gap: int = 64 << 10) -> DataFrame:
    """The records of the given index rows.

    Records up to ``most_gap`` bytes apart are fetched together, up to
    ``most_bytes`` at once. Fails if a payload does not match its digest.
    """
    block = (F.col("offset") / (64 << 20)).cast("long")
    sorted_places = index.repartition("file", block).sortWithinPartitions("file", "offset")
    return sorted_places.select("file", "offset", "length").mapInArrow(_reader(folder, most_bytes, most_gap), RECORD)


def archive(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the shared folder and read every record back."""
    folder = fresh_dir(pages.sparkSession, "archives")
    return read(write(pages, folder), folder)
